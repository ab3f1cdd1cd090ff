"""Customer rules: quarantine, clean layer, rejection audit and normalisation.

A raw customer row is clean when all four fields are filled in and its id text
occurs on exactly one raw row (every copy of a repeated id is dropped, whether an
exact re-send or a changed version). A row with a blank field is quarantined with
the first missing field as its reason; the audit also names the duplicates, so
raw rows = clean rows + rejected rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_blank, not_blank
from tidemark.functions import sqltext as q
from tidemark.operators.keys import ROWS, drop_keys, flag_keys, hot_keys, key_counts
from tidemark.schemas import CUSTOMER_COLUMNS

ID = "customer_id"
COMPLETE = "_complete"


def quarantine_reason() -> Column:
    """First missing field, in order id, name, city, segment; NULL if none."""
    return (
        F.when(is_blank("customer_id"), "MISSING_CUSTOMER_ID")
        .when(is_blank("customer_name"), "MISSING_CUSTOMER_NAME")
        .when(is_blank("city"), "MISSING_CITY")
        .when(is_blank("segment"), "MISSING_SEGMENT")
    )


def is_complete() -> Column:
    return not_blank("customer_id") & not_blank("customer_name") & not_blank("city") & not_blank("segment")


def quarantine_customers(raw: DataFrame) -> DataFrame:
    """Raw rows with a blank field, raw text kept, plus ``quarantine_reason``."""
    return raw.select(*CUSTOMER_COLUMNS, quarantine_reason().alias("quarantine_reason")).where(
        F.col("quarantine_reason").isNotNull()
    )


def customer_keys(raw: DataFrame) -> DataFrame:
    """One row per raw customer id: ``_rows`` and whether that id is a clean customer.

    An id is clean when it sits on exactly one raw row and that row is complete.
    Parents are matched by existence only, so children never multiply.
    """
    return (
        raw.where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(F.count(F.lit(1)).alias(ROWS), F.bool_or(is_complete()).alias(COMPLETE))
        .select(ID, ROWS, ((F.col(ROWS) == 1) & F.col(COMPLETE)).alias("_clean_customer"))
    )


def _trimmed(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("customer_id"),
        F.trim("customer_name").alias("customer_name"),
        F.trim("city").alias("city"),
        F.trim("segment").alias("segment"),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Complete rows whose id occurs once in raw; name, city, segment trimmed, id kept."""
    counts = key_counts(raw.select(ID), ID)
    repeated = counts.where(F.col(ROWS) > 1)
    complete = raw.where(is_complete())
    return _trimmed(drop_keys(complete, repeated, ID, hot_keys(counts, ID)))


def classify_customers(raw: DataFrame) -> DataFrame:
    """Raw rows with ``_repeated`` (the id is on more than one raw row) and ``_is_clean``."""
    counts = key_counts(raw.select(ID), ID).where(F.col(ID).isNotNull())
    repeated = counts.where(F.col(ROWS) > 1).select(ID, F.lit(True).alias("_repeated"))
    joined = flag_keys(raw.select(*CUSTOMER_COLUMNS), repeated, ID, hot_keys(counts, ID))
    flagged = joined.withColumn("_repeated", F.coalesce(F.col("_repeated"), F.lit(False)))
    return flagged.withColumn("_is_clean", is_complete() & ~F.col("_repeated"))


def customer_rejection_audit(raw: DataFrame) -> DataFrame:
    """Every raw row that is not clean, with one reason: the quarantine reason, else a duplicate id."""
    rows = classify_customers(raw).where(~F.col("_is_clean"))
    reason = F.coalesce(quarantine_reason(), F.lit("DUPLICATE_CUSTOMER_ID"))
    return rows.select(*CUSTOMER_COLUMNS, reason.alias("rejection_reason"))


def normalize_customers(clean: DataFrame) -> DataFrame:
    """Trim every customer column, the key included, before joining on it."""
    return clean.select(*[F.trim(c).alias(c) for c in CUSTOMER_COLUMNS])


# Reference statements (DuckDB) over the raw extracts, used by tests.

QUARANTINE_CUSTOMERS_SQL = f"""
SELECT * FROM (
    SELECT customer_id, customer_name, city, segment,
           {q.quarantine_reason_sql()["customers"]} AS quarantine_reason
    FROM customers_raw
) WHERE quarantine_reason IS NOT NULL"""

CLEAN_CUSTOMERS_SQL = f"WITH {q.clean_ctes()} SELECT * FROM clean_customers"

CUSTOMER_REJECTION_AUDIT_SQL = f"""
WITH {q.clean_ctes()}
SELECT customer_id, customer_name, city, segment,
       COALESCE({q.quarantine_reason_sql()["customers"]}, 'DUPLICATE_CUSTOMER_ID') AS rejection_reason
FROM customers_raw
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM clean_customers)"""
