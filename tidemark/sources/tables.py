"""Reading the raw extracts, the warehouse copy and stored layers.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``, a
file or a directory). Raw extracts are read with their fixed all-text schema,
never inferred; CSV extracts with a header line are supported too.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import parse_decimal
from tidemark.schemas import RAW_SCHEMAS, WAREHOUSE

WAREHOUSE_TABLE = "warehouse_transactions"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw extract (``customers_raw``, ``accounts_raw`` or ``transactions_raw``), all text."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_raw_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(customers, accounts, transactions) raw extracts."""
    return (
        read_raw(spark, folder, "customers_raw"),
        read_raw(spark, folder, "accounts_raw"),
        read_raw(spark, folder, "transactions_raw"),
    )


def read_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse copy with its upper-case column names and fixed types."""
    return spark.read.schema(WAREHOUSE).parquet(table_path(folder, WAREHOUSE_TABLE))


def _csv(spark: SparkSession, path: str, name: str, header: bool, multi_line: bool = False) -> DataFrame:
    """CSV text with doubled quotes inside quoted fields, every field as text."""
    reader = spark.read.schema(RAW_SCHEMAS[name]).option("header", header).option("mode", "PERMISSIVE")
    return reader.option("escape", '"').option("multiLine", multi_line).csv(path)


def read_raw_csv(
    spark: SparkSession, path: str, name: str, multi_line: bool = False, header: bool = True
) -> DataFrame:
    """A comma-separated raw extract, by default with one header line, every field as text.

    ``multi_line`` allows line breaks inside quoted fields; each file is then read by one task.

    Spark's CSV reader turns empty fields into NULL; the extracts write a missing
    value as an empty field and a real NULL as ``\\N``, so empty text is restored
    and ``\\N`` becomes NULL.
    """
    schema = RAW_SCHEMAS[name]
    df = _csv(spark, path, name, header, multi_line)
    return df.select(
        *[
            F.when(F.coalesce(F.col(c), F.lit("")) == "\\N", F.lit(None))
            .otherwise(F.coalesce(F.col(c), F.lit("")))
            .alias(c)
            for c in schema.names
        ]
    )


def read_typed_transactions_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """A transaction extract in CSV text read into the typed landing layer.

    Every field is read as text first (so nothing is lost to the reader), then the
    amount becomes DECIMAL(15,2) by ``typed_landing``; unreadable amounts are NULL.
    """
    return typed_landing(read_raw_csv(spark, path, "transactions_raw", header=header))


def read_typed_accounts_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """An account extract in CSV text with its balance as DECIMAL(15,2); unreadable ones are NULL."""
    return typed_accounts(read_raw_csv(spark, path, "accounts_raw", header=header))


def read_layer(spark: SparkSession, location: str) -> DataFrame:
    """A stored layer: a Parquet location (schema from its files) or a catalog table name.

    Anything with a path separator or a URI scheme is read as files; a bare or
    dotted name (``lake.transactions_clean``) is looked up in the catalog.
    """
    if "/" in location or ":" in location:
        return spark.read.parquet(location)
    return spark.table(location)


def typed_landing(raw_txn: DataFrame) -> DataFrame:
    """The typed landing layer: text kept, amount as DECIMAL(15,2), unreadable amounts NULL.

    The amount is the trimmed numeral rounded half up to cents; blank text,
    non-numerals and values beyond 13 integer digits become NULL.
    """
    return raw_txn.select(
        "transaction_id",
        "account_id",
        "transaction_date",
        "transaction_type",
        parse_decimal("amount", 15, 2).alias("amount"),
    )


def typed_accounts(raw_accounts: DataFrame) -> DataFrame:
    """Accounts in the typed landing layer: text kept, balance as DECIMAL(15,2) by the same rules."""
    return raw_accounts.withColumn("balance", parse_decimal("balance", 15, 2))


# Reference statements (DuckDB) over the raw extracts, used by tests.

_CENTS = r"""CASE WHEN regexp_full_match(trim({0}), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim({0}) AS DECIMAL(15,2)) END AS {0}"""

TYPED_LANDING_SQL = f"""
SELECT transaction_id, account_id, transaction_date, transaction_type,
       {_CENTS.format("amount")}
FROM transactions_raw"""

TYPED_ACCOUNTS_SQL = f"""
SELECT account_id, customer_id, account_type,
       {_CENTS.format("balance")}, status
FROM accounts_raw"""
