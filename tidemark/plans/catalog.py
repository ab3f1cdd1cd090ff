"""Publishing every migration layer as a named table, for people who query with SQL."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import accounts, customers, transactions
from tidemark.plans.migration import INTEGRATED_CTE, LAYERS, AsOf, build_layers
from tidemark.operators.transactions import DEFAULT_AS_OF
from tidemark.session import run_folder
from tidemark.sources.sinks import with_year_month

DATABASE = "tidemark"


def publish_layers(spark: SparkSession, folder: str, database: str, as_of: AsOf = None) -> None:
    """Build all layers and publish each as a table of ``database``, in place of an earlier one.

    The rows of each run lie in a folder of their own, and tables move to them once all layers are
    written, so a run that stops while it builds them leaves the earlier tables as they are.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    root = run_folder(spark, f"catalog-{database}")

    def store(name: str, rows: Callable[[], DataFrame], partition_by: str | None = None) -> DataFrame:
        df = with_year_month(rows()).hint("rebalance", "year", "month") if partition_by else rows()
        writer = df.write.partitionBy("year", "month") if partition_by else df.write
        path = os.path.join(root, name)
        writer.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    for name, layer in build_layers(spark, folder, as_of or DEFAULT_AS_OF, store).items():
        table = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        parts = {"partitioned by (year, month)": name == "transactions_partitioned"}
        columns = ", ".join(f"`{column}` {kind}" for column, kind in layer.dtypes)
        spark.sql(
            f"CREATE TABLE {table} ({columns}) USING parquet {' '.join(x for x, use in parts.items() if use)} "
            f"LOCATION '{os.path.join(root, name)}'"
        )
        if any(parts.values()):
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def published_columns(spark: SparkSession, database: str, tables: tuple[str, ...] = LAYERS) -> DataFrame:
    """Every column of the named tables with its type, and how many rows have a value there. Each table is read once."""
    found = []
    for name in tables:
        table = spark.table(f"`{database}`.`{name}`")
        counts = table.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in table.columns])
        cells = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.lit(kind).alias("column_type"),
                F.col("_rows").alias("row_count"),
                F.col(f"`{column}`").alias("filled_count"),
            )
            for position, (column, kind) in enumerate(table.dtypes, start=1)
        ]
        found.append(counts.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells))))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def layer_catalog_publish(spark: SparkSession, folder: str, database: str = DATABASE, as_of: AsOf = None) -> DataFrame:
    """Publish the layers in ``database``, read them back by name, and list their columns."""
    publish_layers(spark, folder, database, as_of)
    return published_columns(spark, database)


# Reference statement (DuckDB) over the raw extracts, used by tests: each layer and its columns.

_RAW = {
    "customers": "customer_id, customer_name, city, segment",
    "accounts": "account_id, customer_id, account_type, balance, status",
    "transactions": "transaction_id, account_id, transaction_date, transaction_type, amount",
}
_TYPES = {"amount": "double", "balance": "double", "net_transaction_amount": "double", "transaction_date": "date"}
_WHOLE = ("year", "month", "transaction_year", "transaction_month", "transaction_day", "transaction_quarter")
_INTEGRATED = (
    "transaction_id, account_id, transaction_date, transaction_type, amount, transaction_year, transaction_month, "
    "customer_id, account_type, balance, status, customer_name, city, segment"
)
_MART = (
    "transaction_id, account_id, customer_id, customer_name, transaction_date, transaction_type, amount, transaction_year, "
    "transaction_month, transaction_day, transaction_month_name, transaction_quarter, amount_category, "
    "transaction_direction, net_transaction_amount"
)


def _columns_sql(layer: str, source: str, columns: str) -> str:
    typed = not layer.endswith(("_raw", "_quarantine"))
    rows = []
    for position, column in enumerate(columns.split(", "), start=1):
        kind = "int" if column in _WHOLE else _TYPES.get(column, "string") if typed else "string"
        # columns of the mart derived from others that are always filled here
        filled = f"COUNT({column})" if column not in _MART.split(", ")[9:] or layer != "mart" else "COUNT(transaction_date)"
        rows.append(
            f"SELECT '{layer}' AS table_name, '{column}' AS column_name, {position} AS column_position, "
            f"'{kind}' AS column_type, COUNT(*) AS row_count, {filled} AS filled_count FROM {source}"
        )
    return "\nUNION ALL ".join(rows)


LAYER_CATALOG_PUBLISH_SQL = f"""
WITH {INTEGRATED_CTE},
customers_quarantine AS ({customers.QUARANTINE_CUSTOMERS_SQL}),
accounts_quarantine AS ({accounts.QUARANTINE_ACCOUNTS_SQL}),
transactions_quarantine AS ({transactions.QUARANTINE_TRANSACTIONS_SQL}),
transactions_partitioned AS (SELECT *, year(transaction_date) AS year, month(transaction_date) AS month FROM clean_transactions)
""" + "\nUNION ALL ".join(
    [_columns_sql(f"{entity}_raw", f"{entity}_raw", columns) for entity, columns in _RAW.items()]
    + [_columns_sql(f"{entity}_quarantine", f"{entity}_quarantine", f"{columns}, quarantine_reason") for entity, columns in _RAW.items()]
    + [_columns_sql(f"{entity}_clean", f"clean_{entity}", columns) for entity, columns in _RAW.items()]
    + [
        _columns_sql("transactions_partitioned", "transactions_partitioned", f"{_RAW['transactions']}, year, month"),
        _columns_sql("integrated", "integrated", _INTEGRATED),
        _columns_sql("mart", "integrated", _MART),
    ]
)
