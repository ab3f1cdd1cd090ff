"""Jobs over the warehouse copy: the mart, reports, post-load checks, loads and reconciliation."""

from __future__ import annotations

import datetime as dt
import os
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import sqltext as q
from tidemark.operators import accounts, mart, reconcile, reports, transactions, validate
from tidemark.plans.migration import INTEGRATED_CTE, committed, integrated_from_raw
from tidemark.schemas import INTEGRATED
from tidemark.session import run_folder
from tidemark.sources import staging
from tidemark.sources.sinks import replace_table
from tidemark.sources.tables import WAREHOUSE_TABLE, read_raw, read_raw_tables, read_warehouse, table_path

AsOf = dt.date | str | None


def _loaded(spark: SparkSession, folder: str) -> DataFrame:
    return mart.lower_columns(read_warehouse(spark, folder))


def _mart(spark: SparkSession, folder: str) -> DataFrame:
    return mart.transaction_mart(_loaded(spark, folder))


def transaction_mart_build(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Derive the mart from the warehouse copy and store it (full refresh)."""
    location = location or os.path.join(run_folder(spark, "transaction_mart_build"), "mart")
    return replace_table(_mart(spark, folder), location)


# Business reports over the mart.


def overall_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_summary(_mart(spark, folder))


def summary_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.summary_by_type(_mart(spark, folder))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_trend(_mart(spark, folder))


def direction_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.direction_analysis(_mart(spark, folder))


def monthly_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_analysis(_mart(spark, folder))


def category_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_analysis(_mart(spark, folder))


def direction_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.direction_totals(_mart(spark, folder))


def category_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_totals(_mart(spark, folder))


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_customers(_mart(spark, folder), k)


def top_accounts(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_accounts(_mart(spark, folder), k)


def high_value_transactions(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return reports.high_value_transactions(_mart(spark, folder), k)


def largest_transactions(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.largest_transactions(_mart(spark, folder), k)


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_summary(_loaded(spark, folder))


def monthly_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_net_flow(_mart(spark, folder))


# Post-load checks of the warehouse copy.


def loaded_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loaded_type_distribution(_loaded(spark, folder))


def loaded_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loaded_date_range(_loaded(spark, folder))


def loaded_amount_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loaded_amount_stats(_loaded(spark, folder))


def loaded_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return reports.loaded_duplicate_ids(_loaded(spark, folder))


def yearly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_totals(_loaded(spark, folder))


def year_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_month_totals(_loaded(spark, folder))


def warehouse_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return validate.warehouse_validation_report(_loaded(spark, folder))


# Staging and loading.


def staged_file_inventory(spark: SparkSession, folder: str, staging_folder: str | None = None) -> DataFrame:
    """Files waiting in the staging folder (by default the data folder itself)."""
    return staging.list_staged_files(spark, staging_folder or folder)


def staged_schema_inference(spark: SparkSession, folder: str, staged: str | None = None) -> DataFrame:
    return staging.infer_staged_schema(spark, staged or table_path(folder, WAREHOUSE_TABLE))


def warehouse_copy_into(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the staged warehouse file into a fresh 14-column table, then load it again.

    The second load finds the file already loaded and adds nothing.
    """
    target = target or os.path.join(run_folder(spark, "warehouse_copy_into"), "warehouse")
    staged = table_path(folder, WAREHOUSE_TABLE)
    staging.copy_into(spark, staged, target)
    return staging.copy_into(spark, staged, target)


def warehouse_merge_load(
    spark: SparkSession, folder: str, as_of: AsOf = None, location: str | None = None
) -> DataFrame:
    """Upsert the integrated clean transactions into the warehouse table by transaction id.

    The rows are merged in one grouped pass with the latest version of the table stored at
    ``location`` (the folder's warehouse copy if there is none yet) and stored as its next
    version, so daily loads add up and repeating one changes nothing.
    """
    root = location or run_folder(spark, "warehouse_merge_load")
    versions = count(1)
    at = next(p for v in versions if not committed(spark, p := os.path.join(root, f"version-{v}")))
    before = os.path.join(root, f"version-{int(at.rpartition('-')[2]) - 1}")
    table = spark.read.parquet(before) if committed(spark, before) else _loaded(spark, folder)
    merged = reconcile.merge_by_key(table, integrated_from_raw(spark, folder, root, as_of), "transaction_id")
    return replace_table(merged, at)


# Reconciliation between the clean layer and the warehouse copy.


def _clean_txn(spark: SparkSession, folder: str, as_of: AsOf) -> DataFrame:
    c, a, t = read_raw_tables(spark, folder)
    return transactions.clean_transactions(t, a, c, as_of)


def reconcile_stage_totals(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return reconcile.reconcile_totals(_clean_txn(spark, folder, as_of), _loaded(spark, folder))


def reconcile_stage_rows(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    compare = ["account_id", "transaction_date", "transaction_type", "amount"]
    return reconcile.reconcile_rows(_clean_txn(spark, folder, as_of), _loaded(spark, folder), "transaction_id", compare)


def migration_audit_trail(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Where every transaction id of the extract and the warehouse copy ended, and why."""
    c, a, t = read_raw_tables(spark, folder)
    rejected = transactions.transaction_rejection_audit(t, a, c, as_of)
    return reconcile.audit_trail(rejected, _clean_txn(spark, folder, as_of), _loaded(spark, folder))


# Reference statements (DuckDB), used by tests.

MIGRATION_AUDIT_TRAIL_SQL = f"""
WITH {q.clean_ctes()},
rejected AS ({transactions.TRANSACTION_REJECTION_AUDIT_SQL}),
sides AS (
    SELECT transaction_id, NULL AS reason, 0 AS clean, 1 AS raw, 0 AS loaded FROM transactions_raw
    UNION ALL SELECT transaction_id, rejection_reason, 0, 0, 0 FROM rejected
    UNION ALL SELECT transaction_id, NULL, 1, 0, 0 FROM clean_transactions
    UNION ALL SELECT TRANSACTION_ID, NULL, 0, 0, 1 FROM warehouse_transactions
),
ids AS (
    SELECT CASE WHEN {q.blank('transaction_id')} THEN '' ELSE transaction_id END AS id, SUM(raw) AS raw, SUM(loaded) AS loaded,
           MAX(clean) AS clean, string_agg(DISTINCT reason, ',' ORDER BY reason) AS reasons
    FROM sides GROUP BY 1
)
SELECT id AS transaction_id,
       CASE WHEN clean = 1 AND loaded > 0 THEN 'loaded' WHEN clean = 1 THEN 'not_loaded' WHEN raw = 0 THEN 'unknown'
            WHEN loaded > 0 THEN 'loaded_though_rejected' ELSE 'rejected' END AS outcome,
       reasons AS rejection_reasons, CAST(raw AS BIGINT) AS raw_rows, CAST(loaded AS BIGINT) AS warehouse_rows
FROM ids"""

_WAREHOUSE_LOWER = ", ".join(f"{f.name.upper()} AS {f.name}" for f in INTEGRATED.fields)

WAREHOUSE_COPY_INTO_SQL = f"SELECT {_WAREHOUSE_LOWER} FROM warehouse_transactions"

RECONCILE_STAGE_TOTALS_SQL = f"""
WITH {q.clean_ctes()},
s AS (SELECT CAST(COUNT(*) AS DOUBLE) AS row_count, CAST(COUNT(DISTINCT transaction_id) AS DOUBLE) AS ids,
             {q.money_sum('amount')} AS total FROM clean_transactions),
t AS (SELECT CAST(COUNT(*) AS DOUBLE) AS row_count, CAST(COUNT(DISTINCT TRANSACTION_ID) AS DOUBLE) AS ids,
             {q.money_sum('AMOUNT')} AS total FROM warehouse_transactions),
m AS (
    SELECT 'row_count' AS metric, s.row_count AS source_value, t.row_count AS target_value FROM s, t
    UNION ALL SELECT 'distinct_transaction_ids', s.ids, t.ids FROM s, t
    UNION ALL SELECT 'total_amount', s.total, t.total FROM s, t
)
SELECT metric, source_value, target_value,
       CASE WHEN source_value IS NULL AND target_value IS NULL THEN TRUE
            ELSE COALESCE(round(source_value * 100) = round(target_value * 100), FALSE) END AS matches
FROM m"""

RECONCILE_STAGE_ROWS_SQL = f"""
WITH {q.clean_ctes()},
s AS (SELECT transaction_id, COUNT(*) AS n, any_value(account_id) AS a, any_value(transaction_date) AS d,
             any_value(transaction_type) AS ty, any_value(amount) AS am
      FROM clean_transactions GROUP BY transaction_id),
t AS (SELECT TRANSACTION_ID AS transaction_id, COUNT(*) AS n, any_value(ACCOUNT_ID) AS a,
             any_value(TRANSACTION_DATE) AS d, any_value(TRANSACTION_TYPE) AS ty, any_value(AMOUNT) AS am
      FROM warehouse_transactions GROUP BY TRANSACTION_ID),
j AS (
    SELECT COALESCE(s.transaction_id, t.transaction_id) AS transaction_id,
           COALESCE(s.n, 0) AS source_rows, COALESCE(t.n, 0) AS target_rows,
           (s.a IS NOT DISTINCT FROM t.a AND s.d IS NOT DISTINCT FROM t.d
            AND s.ty IS NOT DISTINCT FROM t.ty AND s.am IS NOT DISTINCT FROM t.am) AS same
    FROM s FULL OUTER JOIN t ON s.transaction_id = t.transaction_id
)
SELECT transaction_id,
       CASE WHEN source_rows = 0 THEN 'extra' WHEN target_rows = 0 THEN 'missing'
            WHEN target_rows > 1 THEN 'duplicated' ELSE 'changed' END AS status,
       source_rows, target_rows
FROM j WHERE source_rows = 0 OR target_rows = 0 OR target_rows > 1 OR NOT same"""

WAREHOUSE_MERGE_LOAD_SQL = f"""
WITH {INTEGRATED_CTE},
single AS (SELECT * FROM integrated WHERE transaction_id IN (
    SELECT transaction_id FROM integrated GROUP BY transaction_id HAVING COUNT(*) = 1)),
target AS (SELECT DISTINCT {_WAREHOUSE_LOWER} FROM warehouse_transactions)
SELECT * FROM single
UNION ALL
SELECT * FROM target WHERE transaction_id NOT IN (SELECT transaction_id FROM single)"""


def loaded_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in the key columns of the warehouse copy, one count per column (one row)."""
    return validate.loaded_null_counts(_loaded(spark, folder))


LOADED_NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"{q.count_if(f'{c.upper()} IS NULL')} AS null_{c}" for c in validate.LOADED_NULL_COLUMNS
) + " FROM warehouse_transactions"


def account_balance_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose balance in the warehouse copy differs from the clean account layer.

    One row per (account_id, warehouse balance) that disagrees with the account's
    clean balance, with the number of warehouse rows carrying it. Only account ids
    with exactly one clean row are judged. The warehouse side is grouped by
    (account, balance) before the join, so a settlement account costs one row.
    """
    clean = accounts.clean_accounts(read_raw(spark, folder, "accounts_raw"), read_raw(spark, folder, "customers_raw"))
    single = clean.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("balance").alias("clean_balance")
    ).where(F.col("_n") == 1).drop("_n")
    loaded = (
        _loaded(spark, folder)
        .where(F.col("account_id").isNotNull())
        .groupBy("account_id", F.col("balance").alias("warehouse_balance"))
        .agg(F.count(F.lit(1)).alias("warehouse_rows"))
    )
    joined = loaded.join(single, "account_id")
    return joined.where(~F.col("warehouse_balance").eqNullSafe(F.col("clean_balance"))).select(
        "account_id", "clean_balance", "warehouse_balance", "warehouse_rows"
    )


ACCOUNT_BALANCE_DRIFT_SQL = f"""
WITH {q.clean_ctes()},
single AS (SELECT account_id, any_value(balance) AS clean_balance FROM clean_accounts
           GROUP BY account_id HAVING COUNT(*) = 1),
loaded AS (SELECT ACCOUNT_ID AS account_id, BALANCE AS warehouse_balance, COUNT(*) AS warehouse_rows
           FROM warehouse_transactions WHERE ACCOUNT_ID IS NOT NULL GROUP BY 1, 2)
SELECT loaded.account_id, clean_balance, warehouse_balance, warehouse_rows
FROM loaded JOIN single ON loaded.account_id = single.account_id
WHERE warehouse_balance IS DISTINCT FROM clean_balance"""
