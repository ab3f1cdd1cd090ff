"""Cheap estimates for routine profiling at scale.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both merge small per-task
sketches, so no value list is shuffled. Heavy keys are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_distinct_profile(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """(table_name, column_name, exact_rows, estimated_distinct) for the named key columns."""
    frames = []
    for name, (df, columns) in tables.items():
        one = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.approx_count_distinct(c, DISTINCT_RSD).alias(c) for c in columns],
        )
        cells = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("estimated_distinct"))
                for c in columns
            ]
        )
        frames.append(
            one.select(F.lit(name).alias("table_name"), F.col("_rows").alias("exact_rows"), F.inline(cells)).select(
                "table_name", "column_name", "exact_rows", "estimated_distinct"
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def approx_amount_quantiles(clean_txn: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Per type: exact row count and estimated amount quantiles (values taken from the data)."""
    est = F.percentile_approx("amount", list(quantiles), QUANTILE_ACCURACY)
    names = [f"p{round(q * 100)}" for q in quantiles]
    per_type = clean_txn.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("row_count"), est.alias("_q"))
    return per_type.select(
        "transaction_type",
        "row_count",
        *[F.element_at("_q", i + 1).cast("double").alias(n) for i, n in enumerate(names)],
    ).orderBy("transaction_type")


def approx_daily_active_accounts(loaded: DataFrame) -> DataFrame:
    """Per date: exact row count and estimated distinct accounts."""
    return (
        loaded.groupBy("transaction_date")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.approx_count_distinct("account_id", DISTINCT_RSD).cast("double").alias("estimated_active_accounts"),
        )
        .orderBy("transaction_date")
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys held by at least ``share`` of the rows, with their row counts. NULL is a key too.

    A grouped count combines map-side, so a heavy key costs one row per task; the counts are
    exact.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("rows"))
    n = df.count()
    return (
        counts.where(F.col("rows") >= share * n)
        .select(key, F.col("rows").cast("double").alias("estimated_rows"), (F.col("rows") / n).alias("estimated_share"))
        .orderBy(F.desc("estimated_rows"))
    )
