"""The warehouse copy and the 15-column analytical transaction mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import amount_category, direction, net_amount
from tidemark.functions import sqltext as q
from tidemark.schemas import INTEGRATED


def lower_columns(warehouse: DataFrame) -> DataFrame:
    """The warehouse table under the integrated layout's lower-case names and types.

    Columns are matched by name ignoring case; a column the table lacks is NULL.
    """
    by_lower = {c.lower(): c for c in warehouse.columns}
    cols = []
    for field in INTEGRATED.fields:
        source = by_lower.get(field.name)
        value = F.col(source) if source is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return warehouse.select(*cols)


def with_date_parts(df: DataFrame) -> DataFrame:
    """Day of month, three-letter month name and quarter of ``transaction_date``."""
    d = F.col("transaction_date")
    return df.withColumns(
        {
            "transaction_day": F.dayofmonth(d),
            "transaction_month_name": F.date_format(d, "MMM"),
            "transaction_quarter": F.quarter(d),
        }
    )


def transaction_mart(loaded: DataFrame) -> DataFrame:
    """One mart row per loaded row: 9 columns kept, 6 derived."""
    d = F.col("transaction_date")
    return loaded.select(
        "transaction_id",
        "account_id",
        "customer_id",
        "customer_name",
        "transaction_date",
        "transaction_type",
        "amount",
        F.col("transaction_year").cast("int").alias("transaction_year"),
        F.col("transaction_month").cast("int").alias("transaction_month"),
        F.dayofmonth(d).alias("transaction_day"),
        F.date_format(d, "MMM").alias("transaction_month_name"),
        F.quarter(d).alias("transaction_quarter"),
        amount_category("amount").alias("amount_category"),
        direction("transaction_type").alias("transaction_direction"),
        net_amount("transaction_type", "amount").alias("net_transaction_amount"),
    )


def mart_from_warehouse(warehouse: DataFrame) -> DataFrame:
    return transaction_mart(lower_columns(warehouse))


# Reference statement (DuckDB) over the warehouse copy, used by tests.

TRANSACTION_MART_SQL = f"WITH {q.mart_cte()} SELECT * FROM mart"
