"""Monthly summaries that answer for any span of months.

Each month is stored once as a count and two sketches: one of its accounts, which gives
the number of different ones, and one of its amounts, which gives quantiles. Sketches of
several months merge into that of the whole span, so long histories are never read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import month_start

# Sketch sizes: about 0.4 % error in the place of a quantile, and 0.8 % in the number of accounts.
QUANTILE_SIZE = 800
DISTINCT_SIZE = 14
SPANS = (1, 3, 12)


def monthly_summaries(rows: DataFrame, date: str, account: str, amount: str) -> DataFrame:
    """One row per month that has rows: ``month``, ``n``, and the sketches ``accounts`` and ``amounts`` (NULL without any)."""
    return rows.groupBy(month_start(date).alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.theta_sketch_agg(account, DISTINCT_SIZE).alias("accounts"),
        F.when(F.count(amount) > 0, F.kll_sketch_agg_double(amount, QUANTILE_SIZE)).alias("amounts"),
    )


def rolling_activity(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """Activity of the last 1, 3 and 12 months (``spans``) at the end of each month, from ``monthly_summaries`` alone.

    Months without rows are included, between the first month and the last.
    """
    ends = summaries.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    length = F.explode(F.array(*[F.lit(n) for n in spans])).alias("month_count")
    covered = summaries.select("*", length)
    until = F.add_months("month", F.col("month_count") - 1)
    covered = covered.select("*", F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("end_month"))
    merged = covered.groupBy("end_month", "month_count").agg(
        F.sum("n").alias("n"),
        F.theta_union_agg("accounts", DISTINCT_SIZE).alias("accounts"),
        F.kll_merge_agg_double("amounts", QUANTILE_SIZE).alias("amounts"),
        F.count("amounts").alias("filled"),
    )
    every = ends.where("first is not null").select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("end_month"), length)

    def quantile(rank: float) -> F.Column:
        return F.when(F.col("filled") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(rank)))

    return every.join(merged, ["end_month", "month_count"], "left").select(
        "end_month",
        "month_count",
        F.coalesce("n", F.lit(0)).alias("transaction_count"),
        F.coalesce(F.theta_sketch_estimate("accounts"), F.lit(0)).cast("double").alias("active_accounts"),
        quantile(0.5).alias("median_amount"),
        quantile(0.9).alias("p90_amount"),
    )
