"""Reconciling one stage against the next, and merging by key.

Totals are compared metric by metric. Row-level reconciliation and the merge both
put the two sides into one union and group it by id, so each costs a single
shuffle (no join pair, no per-side de-duplication pass).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import money_sum, not_blank


def stage_metrics(df: DataFrame, key: str = "transaction_id", amount: str = "amount", by: tuple[str, ...] = ()) -> DataFrame:
    """(*by, metric, value) rows: row count, distinct non-NULL ids, exact total amount."""
    grouped = df.groupBy(*by) if by else df
    one = grouped.agg(
        F.count(F.lit(1)).cast("double").alias("row_count"),
        F.count_distinct(key).cast("double").alias("distinct_transaction_ids"),
        money_sum(amount).alias("total_amount"),
    )
    names = ["row_count", "distinct_transaction_ids", "total_amount"]
    cells = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])
    return one.select(*by, F.inline(cells))


def reconcile_totals(
    source: DataFrame,
    target: DataFrame,
    key: str = "transaction_id",
    amount: str = "amount",
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Per metric (and per ``by`` group): source value, target value, agreement to the cent.

    Both sides are aggregated first, so the comparison joins a handful of rows per
    group; groups present on one side only show a NULL on the other.
    """
    s = stage_metrics(source, key, amount, by).withColumnRenamed("value", "source_value")
    t = stage_metrics(target, key, amount, by).select(
        *[F.col(c).alias(f"_t_{c}") for c in by], F.col("metric").alias("_t_metric"), F.col("value").alias("target_value")
    )
    cond = s["metric"] == t["_t_metric"]
    for c in by:
        cond = cond & s[c].eqNullSafe(t[f"_t_{c}"])
    both = s.join(t, cond, "full_outer")
    same = F.when(
        F.col("source_value").isNull() & F.col("target_value").isNull(), F.lit(True)
    ).otherwise(
        F.coalesce(F.round(F.col("source_value") * 100) == F.round(F.col("target_value") * 100), F.lit(False))
    )
    keys = [F.coalesce(F.col(c), F.col(f"_t_{c}")).alias(c) for c in by]
    return both.select(
        *keys, F.coalesce(F.col("metric"), F.col("_t_metric")).alias("metric"), "source_value", "target_value", same.alias("matches")
    )


def reconcile_rows(
    source: DataFrame, target: DataFrame, key: str, compare: list[str], show: str | None = None
) -> DataFrame:
    """Ids that do not match: extra, missing, duplicated (several target rows) or changed.

    ``compare`` columns are compared NULL-safely and exactly; ids with one equal row
    on each side are left out. The compared column ``show`` is added, from the source if it has the id.
    """
    cols = [key, *compare]
    tagged = source.select(*cols, F.lit(True).alias("_source")).unionByName(
        target.select(*cols, F.lit(False).alias("_source"))
    )
    values = F.struct(*[F.col(c) for c in compare])
    per_id = tagged.repartition(key).groupBy(key).agg(
        F.count_if(F.col("_source")).alias("source_rows"),
        F.count_if(~F.col("_source")).alias("target_rows"),
        F.first(F.when(F.col("_source"), values), ignorenulls=True).alias("_s"),
        F.first(F.when(~F.col("_source"), values), ignorenulls=True).alias("_t"),
    )
    equal = reduce(lambda a, b: a & b, [F.col(f"_s.{c}").eqNullSafe(F.col(f"_t.{c}")) for c in compare])
    status = (
        F.when(F.col("source_rows") == 0, "extra")
        .when(F.col("target_rows") == 0, "missing")
        .when(F.col("target_rows") > 1, "duplicated")
        .when((F.col("source_rows") == 1) & ~equal, "changed")
    )
    shown = [F.coalesce(F.col(f"_s.{show}"), F.col(f"_t.{show}")).alias(show)] if show else []
    return per_id.select(key, status.alias("status"), "source_rows", "target_rows", *shown).where(
        F.col("status").isNotNull()
    )


def audit_trail(rejected: DataFrame, clean: DataFrame, loaded: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row per id of three layers: its outcome, the reasons of its rejected rows, and its rows before and after.

    Blank ids share the row of the empty text. Everything is counted in one grouped pass over the ids.
    """
    none = F.lit(None).cast("string")
    sides = rejected.select(key, F.col("rejection_reason").alias("reason"), F.lit("rejected").alias("side"))
    for side, rows in (("clean", clean), ("loaded", loaded)):
        sides = sides.union(rows.select(key, none, F.lit(side)))
    found = sides.groupBy(F.when(not_blank(key), F.col(key)).otherwise("").alias(key)).agg(
        F.count_if(F.col("side") != "loaded").alias("raw_rows"),
        F.count_if(F.col("side") == "loaded").alias("warehouse_rows"),
        F.bool_or(F.col("side") == "clean").alias("clean"),
        F.collect_set("reason").alias("reasons"),
    )
    there = F.col("warehouse_rows") > 0
    outcome = (
        F.when(F.col("clean"), F.when(there, "loaded").otherwise("not_loaded"))
        .when(F.col("raw_rows") == 0, "unknown")
        .otherwise(F.when(there, "loaded_though_rejected").otherwise("rejected"))
    )
    reasons = F.when(F.size("reasons") > 0, F.concat_ws(",", F.sort_array("reasons")))
    return found.select(key, outcome.alias("outcome"), reasons.alias("rejection_reasons"), "raw_rows", "warehouse_rows")


def merge_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert ``source`` into ``target`` by ``key``: one row per distinct key.

    A key on exactly one source row takes that row; a key on several source rows
    keeps its target row (or is dropped if the target lacks it); other keys keep
    their target row. Target rows sharing a key must be identical. Re-merging the
    same source gives the same table.
    """
    names = target.columns
    row = F.struct(*[F.col(c) for c in names])
    tagged = source.select(*names, F.lit(True).alias("_source")).unionByName(
        target.select(*names, F.lit(False).alias("_source"))
    )
    per_key = tagged.repartition(key).groupBy(key).agg(
        F.count_if(F.col("_source")).alias("_ns"),
        F.first(F.when(F.col("_source"), row), ignorenulls=True).alias("_s"),
        F.first(F.when(~F.col("_source"), row), ignorenulls=True).alias("_t"),
    )
    chosen = F.when(F.col("_ns") == 1, F.col("_s")).otherwise(F.col("_t"))
    return per_key.select(chosen.alias("_row")).where(F.col("_row").isNotNull()).select("_row.*")
