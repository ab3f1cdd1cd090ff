"""Key counting and skew-safe joins.

Banking keys are skewed: a settlement account can carry a tenth (or a third) of all
transactions, and blank or NULL keys pile up too. A plain shuffle join sends every
row of such a key to one task. Here a key is *hot* when it carries at least
``rows_per_task`` rows. The hot set is small by construction (at most
``n / rows_per_task`` keys), so it can always be broadcast, and it is used to

* spread a hot key's rows over several salted shuffle partitions (``skew_join``), or
* drop a hot key's rows map-side before a shuffle (``drop_keys``) when those rows
  would be thrown away anyway.

Key tables are written to a new folder and read back before a join (``stored_keys``), so
Spark knows their size in bytes. One within ``spark.sql.autoBroadcastJoinThreshold`` is
broadcast by Spark itself; a larger one takes the salted shuffle path. Nothing stays
cached, so a later run sees refreshed extracts.

Adaptive execution's skew-join splitting stays on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_folder

ROWS_PER_TASK_CONF = "tidemark.skew.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

ROWS = "_rows"
BUCKETS = "_buckets"
_HOT_KEY = "_hot_key"
_SALT = "_salt"


def rows_per_task_setting(df: DataFrame) -> int:
    """Rows from which a key counts as hot, from the session."""
    return max(int(df.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK))), 2)


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (NULL forms its own group); aggregated map-side first."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(ROWS))


def hot_keys(counts: DataFrame, key: str, rows_per_task: int | None = None) -> DataFrame:
    """Keys of ``counts`` holding at least ``rows_per_task`` rows, with a salt bucket count.

    Because every returned key holds ``rows_per_task`` rows or more, the result has
    at most ``n / rows_per_task`` rows: a proven bound that makes it safe to broadcast.
    """
    rows = max(int(rows_per_task or rows_per_task_setting(counts)), 2)
    return counts.where(F.col(ROWS) >= rows).select(
        F.col(key),
        (F.ceil(F.col(ROWS) / F.lit(rows)) + F.lit(1)).cast("int").alias(BUCKETS),
    )


def heavy_keys(df: DataFrame, key: str, rows_per_task: int | None = None) -> DataFrame:
    """Hot values of ``df[key]`` (see ``hot_keys``)."""
    return hot_keys(key_counts(df, key), key, rows_per_task)


def _flag_hot(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    small = F.broadcast(hot.select(F.col(key).alias(_HOT_KEY), F.col(BUCKETS)))
    return df.join(small, df[key].eqNullSafe(small[_HOT_KEY]), "left").drop(_HOT_KEY)


def _row_hash(df: DataFrame, exclude: set[str]) -> Column:
    cols = [F.col(c) for c in df.columns if c not in exclude]
    return F.xxhash64(*cols) if cols else F.lit(0)


def skew_join(left: DataFrame, right: DataFrame, key: str, how: str, hot: DataFrame) -> DataFrame:
    """Equi-join on ``key`` with hot keys salted.

    ``how`` is one of inner, left, left_semi, left_anti (the probe side is ``left``).
    A hot key's left rows are spread over its ``_buckets`` salts by a hash of the
    row (deterministic, so a retried task rebuilds the same partitions); its right
    rows are repeated once per salt, so every left row still meets every match.
    Left rows with a NULL key, which match nothing, are spread the same way.
    Right rows with a NULL key can never match and are dropped before the shuffle.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"skew_join does not support how={how!r}")
    lf = _flag_hot(left, key, hot)
    spread = F.pmod(_row_hash(lf, {BUCKETS}), F.coalesce(F.col(BUCKETS), F.lit(64)))
    lf = lf.withColumn(
        _SALT,
        F.when(F.col(BUCKETS).isNotNull() | F.col(key).isNull(), spread).otherwise(F.lit(0)).cast("int"),
    ).drop(BUCKETS)
    rf = _flag_hot(right.where(F.col(key).isNotNull()), key, hot)
    rf = rf.withColumn(
        _SALT,
        F.explode(
            F.when(F.col(BUCKETS).isNotNull(), F.sequence(F.lit(0), F.col(BUCKETS) - 1)).otherwise(
                F.array(F.lit(0))
            )
        ),
    ).drop(BUCKETS)
    return lf.join(rf, [key, _SALT], how).drop(_SALT)


def stored_keys(keys: DataFrame) -> tuple[DataFrame, bool]:
    """``keys`` written to a new folder and read back, and whether Spark will broadcast it."""
    spark = keys.sparkSession
    path = run_folder(spark, "keys")
    keys.write.parquet(path)
    stored = spark.read.schema(keys.schema).parquet(path)
    size = int(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return stored, size <= spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def drop_keys(df: DataFrame, keys: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key is not in ``keys`` (a left anti join).

    With a small key set, ``df`` is not shuffled at all. Otherwise ``hot`` (which must be a
    subset of ``keys``) is removed map-side by a broadcast anti join first, so the shuffle anti
    join that follows sees no hot key.
    """
    stored, small = stored_keys(keys.select(key))
    cold = df if small else df.join(F.broadcast(hot.select(key)), key, "left_anti")
    return cold.join(stored, key, "left_anti")


def sized_join(df: DataFrame, other: DataFrame, key: str, how: str, hot: DataFrame) -> DataFrame:
    """Join ``df`` (the large side) to ``other`` on ``key``.

    A small ``other`` is broadcast by Spark and ``df`` is not shuffled; otherwise the join
    shuffles both sides with ``df``'s hot keys salted (``skew_join``). ``how`` is left, inner,
    left_semi or left_anti.
    """
    stored, small = stored_keys(other)
    return df.join(stored, key, how) if small else skew_join(df, stored, key, how, hot)


def flag_keys(df: DataFrame, keys: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Left join ``df`` to a key table (one row per key, with payload columns)."""
    return sized_join(df, keys, key, "left", hot)


def keep_keys(df: DataFrame, keys: DataFrame, key: str, hot: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (a left semi join).

    With ``counts`` of every key that ``df`` may have, the keys missing from ``keys`` are found first and their
    rows dropped: where most keys are kept, ``df`` is then not shuffled.
    """
    if counts is None:
        return sized_join(df, keys.select(key), key, "left_semi", hot)
    missing = counts.where(F.col(key).isNotNull()).join(keys.select(key), key, "left_anti")
    return drop_keys(df.where(F.col(key).isNotNull()), missing, key, hot_keys(missing, key))
