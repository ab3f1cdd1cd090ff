"""Checks on later layers: the clean tables and the loaded warehouse copy.

Each entity is checked in one two-level aggregation: the first level groups by id
(map-side combined, so a hot id is one row per task) and carries the row-level
counts along; the second level adds everything up and counts the ids on more than
one row. All checks of an entity thus cost one shuffle of its id column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_valid_type
from tidemark.functions import sqltext as q
from tidemark.operators.profile import as_rows


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def id_checks(df: DataFrame, key: str, row_checks: dict[str, Column], duplicated_name: str, null_name: str) -> DataFrame:
    """One row: NULL keys, keys on more than one row, and each row-level check."""
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(_flag(cond)).alias(name) for name, cond in row_checks.items()],
    )
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias(null_name),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias(duplicated_name),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in row_checks],
    )


def validate_customers(clean: DataFrame) -> DataFrame:
    return id_checks(clean, "customer_id", {}, "duplicated_customer_ids", "null_customer_id").select(
        "null_customer_id", "duplicated_customer_ids"
    )


def validate_accounts(clean: DataFrame) -> DataFrame:
    checks = {
        "null_customer_id": F.col("customer_id").isNull(),
        "null_balance": F.col("balance").isNull(),
    }
    return id_checks(clean, "account_id", checks, "duplicated_account_ids", "null_account_id").select(
        "null_account_id", "duplicated_account_ids", "null_customer_id", "null_balance"
    )


def validate_transactions(clean: DataFrame) -> DataFrame:
    checks = {
        "null_account_id": F.col("account_id").isNull(),
        "empty_account_id": F.col("account_id").isNotNull() & (F.trim("account_id") == ""),
        "invalid_transaction_type": ~_flag(is_valid_type("transaction_type")),
        "non_positive_amount": F.col("amount") <= 0,
    }
    return id_checks(clean, "transaction_id", checks, "duplicated_transaction_ids", "null_transaction_id").select(
        "null_transaction_id",
        "duplicated_transaction_ids",
        "null_account_id",
        "empty_account_id",
        "invalid_transaction_type",
        "non_positive_amount",
    )


def clean_layer_validation(clean_customers: DataFrame, clean_accounts: DataFrame, clean_txn: DataFrame) -> DataFrame:
    """(entity, check, failing_count) for the three clean tables; 0 means nothing fails."""
    parts = [
        ("customers", validate_customers(clean_customers)),
        ("accounts", validate_accounts(clean_accounts)),
        ("transactions", validate_transactions(clean_txn)),
    ]
    frames = [as_rows(df, df.columns, "check", "failing_count", entity=name) for name, df in parts]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


LOADED_NULL_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_date",
    "transaction_type",
    "amount",
    "customer_id",
    "customer_name",
)


def loaded_null_counts(loaded: DataFrame) -> DataFrame:
    """One row of ``null_<column>`` counts over key warehouse columns."""
    return loaded.agg(*[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in LOADED_NULL_COLUMNS])


def warehouse_validation_report(loaded: DataFrame) -> DataFrame:
    """(metric, value): row count, NULLs in key columns and duplicated transaction ids."""
    checks = {f"null_{c}": F.col(c).isNull() for c in LOADED_NULL_COLUMNS if c != "transaction_id"}
    per_key = loaded.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(cond).alias(name) for name, cond in checks.items()]
    )
    summary = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("transaction_id").isNull(), F.col("_n"))), F.lit(0)).alias("null_transaction_id"),
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in checks],
        F.count_if(F.col("transaction_id").isNotNull() & (F.col("_n") > 1)).alias("duplicated_transaction_ids"),
    )
    names = ["total_rows"] + [f"null_{c}" for c in LOADED_NULL_COLUMNS] + ["duplicated_transaction_ids"]
    return as_rows(summary.select(*names), names, "metric", "value")


# Reference statements (DuckDB), used by tests.


def _checks_sql(entity: str, table: str, key: str, checks: dict[str, str], dup_name: str, null_name: str) -> str:
    counts = ", ".join(f"{q.count_if(cond)} AS {name}" for name, cond in checks.items())
    head = f"SELECT {q.count_if(f'{key} IS NULL')} AS {null_name}"
    one = f"{head}{', ' + counts if counts else ''} FROM {table}"
    dup = f"SELECT COUNT(*) AS {dup_name} FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING COUNT(*) > 1)"
    names = [null_name, dup_name, *checks]
    rows = [
        f"SELECT '{entity}' AS entity, '{n}' AS \"check\", CAST({n} AS BIGINT) AS failing_count FROM one, dup"
        for n in names
    ]
    return f"(WITH one AS ({one}), dup AS ({dup}) " + " UNION ALL ".join(rows) + ")"


CLEAN_LAYER_VALIDATION_SQL = f"""
WITH {q.clean_ctes()}
SELECT * FROM (
{_checks_sql("customers", "clean_customers", "customer_id", {}, "duplicated_customer_ids", "null_customer_id")}
UNION ALL
{_checks_sql("accounts", "clean_accounts", "account_id", {"null_customer_id": "customer_id IS NULL", "null_balance": "balance IS NULL"}, "duplicated_account_ids", "null_account_id")}
UNION ALL
{_checks_sql("transactions", "clean_transactions", "transaction_id", {
    "null_account_id": "account_id IS NULL",
    "empty_account_id": "account_id IS NOT NULL AND trim(account_id) = ''",
    "invalid_transaction_type": f"transaction_type IS NULL OR transaction_type NOT IN {q.TYPES}",
    "non_positive_amount": "amount <= 0",
}, "duplicated_transaction_ids", "null_transaction_id")}
)"""

WAREHOUSE_VALIDATION_REPORT_SQL = "WITH one AS (SELECT COUNT(*) AS total_rows, " + ", ".join(
    f"{q.count_if(f'{c.upper()} IS NULL')} AS null_{c}" for c in LOADED_NULL_COLUMNS
) + """ FROM warehouse_transactions),
dup AS (SELECT COUNT(*) AS duplicated_transaction_ids FROM (
    SELECT TRANSACTION_ID FROM warehouse_transactions WHERE TRANSACTION_ID IS NOT NULL
    GROUP BY TRANSACTION_ID HAVING COUNT(*) > 1))
""" + " UNION ALL ".join(
    f"SELECT '{n}' AS metric, CAST({n} AS BIGINT) AS value FROM one, dup"
    for n in ["total_rows", *[f"null_{c}" for c in LOADED_NULL_COLUMNS], "duplicated_transaction_ids"]
)
