"""Seeded defect injection: damage a table on an exact quota of rows, repeatably.

Used to test the quality rules on tables of any size. The quota is
``min(max(lo, floor(n * rate)), hi, n)`` rows for an input of n rows. Rows are
chosen without replacement as the k smallest values of a seeded hash of the
row's identity, so the choice is the same for the same seed and input however the
data is partitioned, and no random generator has to run in sequence. The k chosen
keys (k is at most ``hi``) are broadcast back, so injection is one map-side pass.

Row identity is the ``_row_key`` column: a digest of the row's content before any damage
(``with_row_key``), plus a suffix for appended copies.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROW_KEY = "_row_key"
_HIT = "_hit"
_HASH = "_pick"


@dataclass(frozen=True)
class Quota:
    """How many rows a defect hits: ``rate`` of the rows, at least ``lo``, at most ``hi``."""

    rate: float
    lo: int
    hi: int

    def rows(self, n: int) -> int:
        return min(max(self.lo, math.floor(n * self.rate)), self.hi, n)


# Quotas of the standard defect plan (rate, at least, at most).
BLANK_QUOTA = Quota(0.001, 20, 100)
BAD_BALANCE_QUOTA = Quota(0.0005, 10, 50)
BAD_VALUE_QUOTA = Quota(0.0005, 20, 75)
CUSTOMER_ORPHAN_QUOTA = Quota(0.0002, 5, 20)
ACCOUNT_ORPHAN_QUOTA = Quota(0.0002, 10, 30)
FUTURE_DATE_QUOTA = Quota(0.0003, 10, 50)
DUPLICATE_QUOTA = Quota(0.001, 50, 100)
CONFLICT_QUOTA = Quota(0.0005, 10, 50)
MOST_HIT = max(
    quota.hi
    for quota in (
        BLANK_QUOTA, BAD_BALANCE_QUOTA, BAD_VALUE_QUOTA, CUSTOMER_ORPHAN_QUOTA,
        ACCOUNT_ORPHAN_QUOTA, FUTURE_DATE_QUOTA, DUPLICATE_QUOTA, CONFLICT_QUOTA,
    )
)

# Replacement values of the standard plan.
BAD_AMOUNTS = ("-100.00", "-5000.00", "0", "-1.00")
BAD_BALANCES = ("-5000.00", "-100000.00", "0", "-1.00")
BAD_TYPES = ("UNKNOWN", "CashDeposit", "INVALID", "TransferX")
ORPHAN_CUSTOMER = "C99999_ORPHAN"
ORPHAN_ACCOUNT = "A99999_ORPHAN"


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``_row_key``, a digest of the row's content; equal rows share it."""
    return df.select("*", F.md5(F.to_json(F.struct("*")).cast("binary")).alias(ROW_KEY))


def _pick_hash(seed: int, issue: Column | str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(issue), F.col(ROW_KEY))


def low_keys(df: DataFrame, issues: tuple[str, ...], seed: int, share: float) -> DataFrame:
    """Row keys in the lowest ``share`` of all hashes for an issue: (issue, _row_key, _rows), read in one pass for all issues.

    Every issue takes the rows with the smallest hashes, so it finds all of its rows under these keys
    if they have as many rows as it needs.
    """
    limit = int(share * 2**64) - 2**63 - 1
    keys = df.select(ROW_KEY, F.explode(F.array(*[F.lit(i) for i in issues])).alias("issue"))
    low = keys.where(_pick_hash(seed, F.col("issue")) <= F.lit(limit))
    return low.groupBy("issue", ROW_KEY).agg(F.count(F.lit(1)).alias("_rows"))


def mark_rows(df: DataFrame, k: int, seed: int, issue: str, keys: DataFrame | None = None) -> DataFrame:
    """``df`` plus ``_hit`` (true on the k chosen rows) and ``_pick`` (their seeded hash).

    The choice depends only on the rows' content, however they are stored: the k smallest
    hashes win, and of equal rows as many are marked as were chosen. So a chain of injections can pass the
    key set it started from (``keys``) instead of re-reading every earlier step. All rows of a chain are
    numbered, in one shuffle by row key that its steps share; apart from a chain, only rows with a chosen key are.
    """
    source = keys if keys is not None else df
    chosen = (
        source.select(ROW_KEY, _pick_hash(seed, issue).alias(_HASH))
        .orderBy(_HASH, ROW_KEY)
        .limit(k)
        .groupBy(ROW_KEY, _HASH)
        .agg(F.count("*").alias("_wanted"))
    )
    marked = df.join(F.broadcast(chosen), ROW_KEY, "left")
    copy = F.row_number().over(Window.partitionBy(ROW_KEY).orderBy(F.xxhash64(*df.columns)))
    if keys is not None:
        # two branches, as below, would read the step before twice, so each step would double the work
        return marked.withColumn(_HIT, F.coalesce(copy <= F.col("_wanted"), F.lit(False))).drop("_wanted")
    # only the few rows with a chosen key are numbered; the others keep their place
    hit = marked.where("_wanted is not null").withColumn(_HIT, copy <= F.col("_wanted"))
    return marked.where("_wanted is null").withColumn(_HIT, F.lit(False)).unionByName(hit).drop("_wanted")


def _replace(
    df: DataFrame, k: int, seed: int, issue: str, column: str, value: Column, keys: DataFrame | None = None
) -> DataFrame:
    marked = mark_rows(df, k, seed, issue, keys)
    out = marked.withColumn(column, F.when(F.col(_HIT), value).otherwise(F.col(column)))
    return out.select(*df.columns)


def inject_blanks(
    df: DataFrame, column: str, k: int, seed: int = 42, issue: str | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """Set ``column`` to '' on exactly k rows."""
    return _replace(df, k, seed, issue or f"blank_{column}", column, F.lit(""), keys)


def inject_bad_values(
    df: DataFrame,
    column: str,
    values: tuple[str, ...],
    k: int,
    seed: int = 42,
    issue: str | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Set ``column`` to one of ``values`` (chosen by the row's hash) on exactly k rows."""
    choices = F.array(*[F.lit(v) for v in values])
    pick = F.element_at(choices, (F.pmod(F.col(_HASH), F.lit(len(values))) + 1).cast("int"))
    return _replace(df, k, seed, issue or f"bad_{column}", column, pick, keys)


def inject_orphans(
    df: DataFrame,
    column: str,
    sentinel: str,
    k: int,
    seed: int = 42,
    issue: str | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Point exactly k rows at a parent key that does not exist."""
    return _replace(df, k, seed, issue or f"orphan_{column}", column, F.lit(sentinel), keys)


def inject_future_dates(
    df: DataFrame,
    as_of: dt.date,
    k: int,
    seed: int = 42,
    column: str = "transaction_date",
    issue: str = "future_date",
    keys: DataFrame | None = None,
) -> DataFrame:
    """Move exactly k rows to ``as_of`` + 30 + d days (d from 1 to 365), written yyyy-MM-dd."""
    days = F.pmod(F.col(_HASH), F.lit(365)).cast("int") + 31
    value = F.date_format(F.date_add(F.lit(as_of), days), "yyyy-MM-dd")
    return _replace(df, k, seed, issue, column, value, keys)


def _chosen_rows(df: DataFrame, k: int, seed: int, issue: str) -> DataFrame:
    return (
        df.select("*", _pick_hash(seed, issue).alias(_HASH))
        .orderBy(_HASH, ROW_KEY)
        .limit(k)
    )


def inject_duplicates(df: DataFrame, k: int, seed: int = 42, issue: str = "duplicate") -> DataFrame:
    """Append exact copies of k different rows (their row key gets a copy suffix)."""
    copies = _chosen_rows(df, k, seed, issue).withColumn(ROW_KEY, F.concat(F.col(ROW_KEY), F.lit(f"#{issue}")))
    return df.unionByName(copies.select(*df.columns))


def inject_conflicting_customers(df: DataFrame, k: int, seed: int = 42, issue: str = "conflict") -> DataFrame:
    """Append k re-sent customers: same id, name + ' UPDATED', empty city -> 'Unknown', segment flipped."""
    chosen = _chosen_rows(df, k, seed, issue)
    changed = chosen.select(
        "customer_id",
        F.concat(F.coalesce(F.col("customer_name"), F.lit("")), F.lit(" UPDATED")).alias("customer_name"),
        F.when(F.col("city").isNull() | (F.col("city") == ""), F.lit("Unknown")).otherwise(F.col("city")).alias("city"),
        F.when(F.col("segment") == "Premium", F.lit("Basic")).otherwise(F.lit("Premium")).alias("segment"),
        F.concat(F.col(ROW_KEY), F.lit(f"#{issue}")).alias(ROW_KEY),
    )
    return df.unionByName(changed.select(*df.columns))
