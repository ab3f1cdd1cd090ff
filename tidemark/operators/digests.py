"""Comparing two layers by stored digests, so that only ranges that changed are read row by row.

A digest of a month and id range adds up a hash of each row, so it doesn't depend on their order. Where
the digests of both layers agree, so do the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import month_start
from tidemark.functions import sqltext as q
from tidemark.operators import reconcile
from tidemark.operators.keys import heavy_keys, keep_keys

KEY = "transaction_id"
COMPARE = ["account_id", "transaction_date", "transaction_type", "amount"]
RANGE_LENGTH = 11
STATUSES = ("missing", "extra", "duplicated", "changed")


def _with_range(rows: DataFrame) -> DataFrame:
    return rows.select(KEY, *COMPARE, F.left(KEY, F.lit(RANGE_LENGTH)).alias("id_range"))


def layer_digests(source: DataFrame, target: DataFrame) -> DataFrame:
    """(layer, month, id_range, row_count, digest) of both sides; a range has the ids that start alike."""
    tagged = _with_range(source).withColumn("layer", F.lit("source")).unionByName(
        _with_range(target).withColumn("layer", F.lit("target"))
    )
    return tagged.groupBy("layer", month_start("transaction_date").alias("month"), "id_range").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.xxhash64(KEY, *COMPARE).cast("decimal(38,0)")).alias("digest")
    )


def _unpaired(first: DataFrame, second: DataFrame, columns: list[str]) -> DataFrame:
    """Id ranges with a digest that only one of two lists has."""
    both = first.select(*columns, F.lit(1).alias("_side")).unionByName(second.select(*columns, F.lit(-1).alias("_side")))
    return both.groupBy(*columns).agg(F.sum("_side").alias("_left")).where("_left != 0").select("id_range").distinct()


def unequal_ranges(digests: DataFrame) -> DataFrame:
    """Id ranges in which the two layers differ."""
    source, target = (digests.where(F.col("layer") == layer) for layer in ("source", "target"))
    return _unpaired(source, target, ["month", "id_range", "row_count", "digest"])


def changed_ranges(digests: DataFrame, earlier: DataFrame) -> DataFrame:
    """Id ranges in which either layer changed since the ``earlier`` digests."""
    return _unpaired(digests, earlier, ["layer", "month", "id_range", "row_count", "digest"])


def differences_in(source: DataFrame, target: DataFrame, ranges: DataFrame) -> DataFrame:
    """Ids per month and id range that are missing, extra, duplicated or changed, looked for in ``ranges`` only."""
    source, target = (
        keep_keys(side, ranges, "id_range", heavy_keys(side, "id_range")) for side in (_with_range(source), _with_range(target))
    )
    found = reconcile.reconcile_rows(source, target, KEY, COMPARE, show="transaction_date")
    counts = [F.count_if(F.col("status") == status).alias(f"{status}_count") for status in STATUSES]
    return found.groupBy(month_start("transaction_date").alias("month"), F.left(KEY, F.lit(RANGE_LENGTH)).alias("id_range")).agg(*counts)


# Reference statement (DuckDB) over the raw extracts and the warehouse copy, used by tests.

INCREMENTAL_RECONCILIATION_SQL = f"""
WITH {q.clean_ctes()},
t AS (
    SELECT TRANSACTION_ID AS id, COUNT(*) AS n, MIN(ACCOUNT_ID) AS account, MIN(TRANSACTION_DATE) AS day,
           MIN(TRANSACTION_TYPE) AS type, MIN(AMOUNT) AS amount
    FROM warehouse_transactions GROUP BY TRANSACTION_ID
),
judged AS (
    SELECT COALESCE(s.transaction_id, t.id) AS id, COALESCE(s.transaction_date, t.day) AS day,
           CASE WHEN s.transaction_id IS NULL THEN 'extra' WHEN t.id IS NULL THEN 'missing' WHEN t.n > 1 THEN 'duplicated'
                WHEN s.account_id IS DISTINCT FROM t.account OR s.transaction_date IS DISTINCT FROM t.day
                  OR s.transaction_type IS DISTINCT FROM t.type OR s.amount IS DISTINCT FROM t.amount THEN 'changed' END AS status
    FROM clean_transactions s FULL JOIN t ON s.transaction_id = t.id
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, substr(id, 1, {RANGE_LENGTH}) AS id_range,
       {", ".join(f"COUNT(CASE WHEN status = '{s}' THEN 1 END) AS {s}_count" for s in STATUSES)}
FROM judged WHERE status IS NOT NULL GROUP BY 1, 2"""
