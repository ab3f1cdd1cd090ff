"""Reading corpus tables, storing intermediate ones, and expressions several jobs share."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_folder

# A bit set of 2 MB tells apart most texts that a job leaves as they are.
BITS = 1 << 24
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet`` (a file or a directory of part files)."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder and read back.

    This cuts the lineage in a way that survives lost executors, and gives Spark the
    table's true size, from which it decides by itself whether a join may broadcast it.
    """
    spark = df.sparkSession
    path = os.path.join(run_folder(spark, name), "part")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def parted(rows: DataFrame, hashes: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be among the 64-bit ``hashes`` (one column), and those whose key surely is not.

    The hashes become bits in a table that is small for any corpus and so can be broadcast.
    """
    place = F.pmod(F.col(hashes.columns[0]), F.lit(BITS))
    bits = hashes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    place = F.pmod(key, F.lit(BITS))
    bits = F.broadcast(bits.select(F.struct("bucket", "bits").alias("_set")))
    found = rows.join(bits, F.bitmap_bucket_number(place) == F.col("_set.bucket"), "left")
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("_set.bits"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    known = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return found.where(known).drop("_set"), found.where(~known).drop("_set")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]
