"""Writing layers: full-refresh tables, month-partitioned datasets, verified Parquet.

Every layer is a Parquet dataset at a location (any Hadoop URI). Writes go
through Spark's commit protocol, so a failed or killed job leaves no partial
output behind, and each write replaces what was there ("overwrite"), so re-running
a step never appends twice. Reading a layer back cuts the lineage: later stages
start from stored files instead of recomputing earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources.tables import read_layer, read_raw, read_raw_csv


# The columns of a partitioned dataset, needed to read one without files.
PARTITIONED = (
    "transaction_id string, account_id string, transaction_date date, transaction_type string, "
    "amount double, year int, month int"
)


def replace_table(df: DataFrame, location: str, partition_by: list[str] | None = None) -> DataFrame:
    """Full refresh of the dataset at ``location``; returns the stored rows.

    A bare or dotted name (``lake.accounts_clean``) is a catalog table, as in ``read_layer``.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if "/" in location or ":" in location:
        writer.parquet(location)
    else:
        writer.format("parquet").saveAsTable(location)
    return read_layer(df.sparkSession, location)


def append_table(df: DataFrame, location: str) -> None:
    df.write.mode("append").parquet(location)


def create_empty(spark: SparkSession, schema: StructType, location: str) -> None:
    """Create an empty dataset with a fixed schema (a table with no rows yet)."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(location)


def load_raw(spark: SparkSession, source: str, name: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Store one raw extract unchanged under its fixed all-text schema, replacing earlier content.

    ``source`` is a folder of Parquet tables (``fmt='parquet'``) or a CSV file with
    a header line (``fmt='csv'``).
    """
    df = read_raw(spark, source, name) if fmt == "parquet" else read_raw_csv(spark, source, name)
    return replace_table(df, target)


def with_year_month(clean_txn: DataFrame) -> DataFrame:
    """Clean transactions plus integer ``year`` and ``month`` of the transaction date."""
    return clean_txn.withColumns(
        {"year": F.year("transaction_date").cast("int"), "month": F.month("transaction_date").cast("int")}
    )


def write_partitioned(clean_txn: DataFrame, location: str) -> DataFrame:
    """Write clean transactions into one directory per year and month (full refresh).

    Rows are rebalanced on the partition columns first; adaptive execution splits a
    large month over several tasks, so no task writes an oversized file and no
    directory gets a file from every task.
    """
    df = with_year_month(clean_txn).hint("rebalance", "year", "month")
    df.write.mode("overwrite").partitionBy("year", "month").parquet(location)
    return read_partitioned(clean_txn.sparkSession, location)


def read_partitioned(spark: SparkSession, location: str) -> DataFrame:
    """A year/month-partitioned dataset of clean transactions, which may hold no rows at all."""
    return spark.read.schema(PARTITIONED).parquet(location)


def read_month(spark: SparkSession, location: str, year: int, month: int) -> DataFrame:
    """One month of a year/month-partitioned dataset; only that directory is read."""
    return read_partitioned(spark, location).where((F.col("year") == year) & (F.col("month") == month))


def write_parquet_verified(df: DataFrame, location: str) -> tuple[DataFrame, int, StructType]:
    """Overwrite a Parquet dataset, read it back, and return (rows, row count, schema)."""
    stored = replace_table(df, location)
    return stored, stored.count(), stored.schema
