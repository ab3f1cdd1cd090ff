"""Account rules: quarantine, clean layer, rejection audit and normalisation.

An account is clean when its id, owner and balance are filled in, the balance
parses to a number of at least 0, and the owner is a clean customer. Account ids
are not checked for repeats. Quarantine judges owners against the *raw* customer
extract, cleaning against the *clean* one, so the audit adds two reasons of its
own: a malformed balance, and an owner that exists but was rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_blank, not_blank, parse_number
from tidemark.functions import sqltext as q
from tidemark.operators import customers
from tidemark.operators.keys import flag_keys, heavy_keys, keep_keys
from tidemark.schemas import ACCOUNT_COLUMNS

ID = "account_id"
OWNER = "customer_id"


def quarantine_reason(owner_known: Column) -> Column:
    """First applicable reason; ``owner_known`` says the owner id exists in raw customers."""
    return (
        F.when(is_blank("account_id"), "MISSING_ACCOUNT_ID")
        .when(is_blank("customer_id"), "MISSING_CUSTOMER_ID")
        .when(is_blank("balance"), "MISSING_BALANCE")
        .when(parse_number("balance") < 0, "NEGATIVE_BALANCE")
        .when(~owner_known, "ORPHAN_CUSTOMER_ID")
    )


def is_valid_row() -> Column:
    """Row-level part of the clean rule (everything but the owner check)."""
    rule = (
        not_blank("account_id")
        & not_blank("customer_id")
        & not_blank("balance")
        & (parse_number("balance") >= 0)
    )
    return F.coalesce(rule, F.lit(False))


def with_owner_flags(raw_accounts: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Raw accounts plus ``_owner_known`` (owner id in raw customers) and ``_owner_clean``.

    One row out per row in: the parent side is one row per customer id.
    """
    keys = customers.customer_keys(raw_customers).select(
        OWNER, F.lit(True).alias("_owner_known"), F.col("_clean_customer").alias("_owner_clean")
    )
    accounts = raw_accounts.select(*ACCOUNT_COLUMNS)
    joined = flag_keys(accounts, keys, OWNER, heavy_keys(accounts, OWNER))
    return joined.select(
        *ACCOUNT_COLUMNS,
        F.coalesce(F.col("_owner_known"), F.lit(False)).alias("_owner_known"),
        F.coalesce(F.col("_owner_clean"), F.lit(False)).alias("_owner_clean"),
    )


def classify_accounts(raw_accounts: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Raw accounts with owner flags, ``_is_clean`` and ``_quarantine_reason``."""
    flagged = with_owner_flags(raw_accounts, raw_customers)
    return flagged.withColumn("_is_clean", is_valid_row() & F.col("_owner_clean")).withColumn(
        "_quarantine_reason", quarantine_reason(F.col("_owner_known"))
    )


def quarantine_accounts(raw_accounts: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Rows with a missing field, a negative balance or an unknown owner, first reason each."""
    flagged = with_owner_flags(raw_accounts, raw_customers)
    return flagged.select(
        *ACCOUNT_COLUMNS, quarantine_reason(F.col("_owner_known")).alias("quarantine_reason")
    ).where(F.col("quarantine_reason").isNotNull())


def _clean_projection(df: DataFrame) -> DataFrame:
    return df.select(
        "account_id",
        "customer_id",
        "account_type",
        parse_number("balance").alias("balance"),
        "status",
    )


def clean_accounts(raw_accounts: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Valid rows whose owner id is exactly a clean customer's id; balance parsed."""
    owners = customers.customer_keys(raw_customers).where(F.col("_clean_customer")).select(OWNER)
    return clean_accounts_of_owners(raw_accounts, owners)


def clean_accounts_of_owners(raw_accounts: DataFrame, owner_ids: DataFrame) -> DataFrame:
    """Valid rows whose owner id is in ``owner_ids`` (e.g. a stored clean customer table)."""
    owners = owner_ids.select(OWNER).where(F.col(OWNER).isNotNull()).distinct()
    valid = raw_accounts.select(*ACCOUNT_COLUMNS).where(is_valid_row())
    kept = keep_keys(valid, owners, OWNER, heavy_keys(raw_accounts.select(OWNER), OWNER))
    return _clean_projection(kept)


def account_keys(raw_accounts: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """One row per raw account id with ``_account_clean``: some row with that id is clean."""
    return (
        classify_accounts(raw_accounts, raw_customers)
        .where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(F.bool_or("_is_clean").alias("_account_clean"))
    )


def account_rejection_audit(raw_accounts: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Every raw row that is not clean, with exactly one reason."""
    rows = classify_accounts(raw_accounts, raw_customers).where(~F.col("_is_clean"))
    reason = F.coalesce(
        F.col("_quarantine_reason"),
        F.when(parse_number("balance").isNull(), "MALFORMED_BALANCE"),
        F.lit("REJECTED_CUSTOMER"),
    )
    return rows.select(*ACCOUNT_COLUMNS, reason.alias("rejection_reason"))


def normalize_accounts(clean: DataFrame) -> DataFrame:
    """Trim the account's text columns (not the balance) before joining on them."""
    return clean.select(
        F.trim("account_id").alias("account_id"),
        F.trim("customer_id").alias("customer_id"),
        F.trim("account_type").alias("account_type"),
        "balance",
        F.trim("status").alias("status"),
    )


# Reference statements (DuckDB) over the raw extracts, used by tests.

QUARANTINE_ACCOUNTS_SQL = f"""
SELECT * FROM (
    SELECT account_id, customer_id, account_type, balance, status,
           {q.quarantine_reason_sql()["accounts"]} AS quarantine_reason
    FROM accounts_raw
) WHERE quarantine_reason IS NOT NULL"""

CLEAN_ACCOUNTS_SQL = f"WITH {q.clean_ctes()} SELECT * FROM clean_accounts"

ACCOUNT_REJECTION_AUDIT_SQL = f"""
WITH {q.clean_ctes()},
flagged AS (
    SELECT *, COALESCE({q.filled('account_id')} AND {q.filled('customer_id')} AND {q.filled('balance')}
                       AND {q.num('balance')} >= 0
                       AND customer_id IN (SELECT customer_id FROM customer_keys WHERE n = 1 AND complete), FALSE)
              AS is_clean
    FROM accounts_raw
)
SELECT account_id, customer_id, account_type, balance, status,
       COALESCE({q.quarantine_reason_sql()["accounts"]},
                CASE WHEN {q.num('balance')} IS NULL THEN 'MALFORMED_BALANCE' END,
                'REJECTED_CUSTOMER') AS rejection_reason
FROM flagged WHERE NOT is_clean"""
