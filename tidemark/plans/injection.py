"""Defect injection jobs: damage the raw extracts on seeded, exact quotas.

The standard plan injects twelve defect kinds in a fixed order; each kind's quota
is taken from the row count of its table at that moment (transactions grow by the
appended duplicates first). The run stores the three damaged tables next to a
JSON manifest of what was injected; the inputs are never modified.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidemark.operators import inject
from tidemark.operators.inject import ROW_KEY, Quota
from tidemark.operators.transactions import DEFAULT_AS_OF
from tidemark.session import run_folder
from tidemark.sources.sinks import replace_table
from tidemark.sources.tables import read_raw

MANIFEST_SCHEMA = StructType(
    [
        StructField("entity", StringType()),
        StructField("issue", StringType()),
        StructField("row_count", LongType()),
        StructField("seed", LongType()),
    ]
)


def _keyed(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, int]:
    df = inject.with_row_key(read_raw(spark, folder, table))
    return df, df.count()


def _set_aside(df: DataFrame, n: int, seed: int, *issues: str) -> tuple[DataFrame, DataFrame]:
    """The few of ``n`` rows among which ``issues`` find all rows that they hit, stored, and all other rows.

    The share of hashes looked at gives each issue about three times the rows it needs. If repeated
    rows leave one short, the share grows, up to the whole table.
    """
    root = run_folder(df.sparkSession, "injection")
    share = min(1.0, 3 * inject.MOST_HIT / max(n, 1))
    while True:
        low = replace_table(inject.low_keys(df, issues, seed, share), os.path.join(root, "keys"))
        found = {r.issue: r.found for r in low.groupBy("issue").agg(F.sum("_rows").alias("found")).collect()}
        if share == 1 or all(found.get(issue, 0) >= inject.MOST_HIT for issue in issues):
            break
        share = min(1.0, 8 * share)
    keys = F.broadcast(low.select(ROW_KEY).distinct())
    few, others = (df.join(keys, ROW_KEY, how).select(*df.columns) for how in ("left_semi", "left_anti"))
    return replace_table(few, os.path.join(root, "rows")), others


def _date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def inject_blank_fields(
    spark: SparkSession,
    folder: str,
    table: str = "customers_raw",
    column: str = "city",
    quota: Quota = inject.BLANK_QUOTA,
    seed: int = 42,
) -> DataFrame:
    df, n = _keyed(spark, folder, table)
    return inject.inject_blanks(df, column, quota.rows(n), seed).drop(ROW_KEY)


_BAD_VALUES = {"amount": inject.BAD_AMOUNTS, "transaction_type": inject.BAD_TYPES, "balance": inject.BAD_BALANCES}


def inject_bad_values(
    spark: SparkSession,
    folder: str,
    table: str = "transactions_raw",
    column: str = "amount",
    values: tuple[str, ...] | None = None,
    quota: Quota | None = None,
    seed: int = 42,
) -> DataFrame:
    df, n = _keyed(spark, folder, table)
    values = values or _BAD_VALUES[column]
    quota = quota or (inject.BAD_BALANCE_QUOTA if column == "balance" else inject.BAD_VALUE_QUOTA)
    return inject.inject_bad_values(df, column, values, quota.rows(n), seed).drop(ROW_KEY)


def inject_orphan_keys(
    spark: SparkSession,
    folder: str,
    table: str = "transactions_raw",
    column: str = "account_id",
    sentinel: str | None = None,
    quota: Quota | None = None,
    seed: int = 42,
) -> DataFrame:
    df, n = _keyed(spark, folder, table)
    accounts_side = table == "accounts_raw"
    sentinel = sentinel or (inject.ORPHAN_CUSTOMER if accounts_side else inject.ORPHAN_ACCOUNT)
    quota = quota or (inject.CUSTOMER_ORPHAN_QUOTA if accounts_side else inject.ACCOUNT_ORPHAN_QUOTA)
    return inject.inject_orphans(df, column, sentinel, quota.rows(n), seed).drop(ROW_KEY)


def inject_future_dates(
    spark: SparkSession,
    folder: str,
    as_of: dt.date | str | None = None,
    quota: Quota = inject.FUTURE_DATE_QUOTA,
    seed: int = 42,
) -> DataFrame:
    df, n = _keyed(spark, folder, "transactions_raw")
    return inject.inject_future_dates(df, _date(as_of), quota.rows(n), seed).drop(ROW_KEY)


def inject_duplicate_rows(
    spark: SparkSession, folder: str, quota: Quota = inject.DUPLICATE_QUOTA, seed: int = 42
) -> DataFrame:
    df, n = _keyed(spark, folder, "transactions_raw")
    return inject.inject_duplicates(df, quota.rows(n), seed).drop(ROW_KEY)


def inject_conflicting_customers(
    spark: SparkSession, folder: str, quota: Quota = inject.CONFLICT_QUOTA, seed: int = 42
) -> DataFrame:
    df, n = _keyed(spark, folder, "customers_raw")
    return inject.inject_conflicting_customers(df, quota.rows(n), seed).drop(ROW_KEY)


def defect_injection_run(
    spark: SparkSession,
    folder: str,
    seed: int = 42,
    as_of: dt.date | str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Inject the twelve defect kinds in order, store the damaged tables and a manifest.

    Returns the manifest rows: (entity, issue, row_count, seed), plus ``output_rows``
    per entity with its final row count. The issues of a table are injected into the few rows that they may
    hit; all other rows are only copied.
    """
    root = location or run_folder(spark, "defect_injection_run")
    as_of = _date(as_of)
    manifest: list[tuple[str, str, int, int]] = []

    customers, n = _keyed(spark, folder, "customers_raw")
    customers, other_customers = _set_aside(
        customers, n, seed, "missing_city", "missing_segment", "duplicate_customer"
    )
    keys = customers.select(ROW_KEY)
    for issue, column in (("missing_city", "city"), ("missing_segment", "segment")):
        k = inject.BLANK_QUOTA.rows(n)
        customers = inject.inject_blanks(customers, column, k, seed, issue, keys)
        manifest.append(("customers", issue, k, seed))
    k = inject.CONFLICT_QUOTA.rows(n)
    customers = inject.inject_conflicting_customers(customers, k, seed, "duplicate_customer")
    manifest.append(("customers", "duplicate_customer", k, seed))
    customers_n = n + k

    accounts, n = _keyed(spark, folder, "accounts_raw")
    accounts, other_accounts = _set_aside(
        accounts, n, seed, "missing_customer_id", "invalid_balance", "orphan_customer_reference"
    )
    keys = accounts.select(ROW_KEY)
    k = inject.BLANK_QUOTA.rows(n)
    accounts = inject.inject_blanks(accounts, "customer_id", k, seed, "missing_customer_id", keys)
    manifest.append(("accounts", "missing_customer_id", k, seed))
    k = inject.BAD_BALANCE_QUOTA.rows(n)
    accounts = inject.inject_bad_values(accounts, "balance", inject.BAD_BALANCES, k, seed, "invalid_balance", keys)
    manifest.append(("accounts", "invalid_balance", k, seed))
    k = inject.CUSTOMER_ORPHAN_QUOTA.rows(n)
    accounts = inject.inject_orphans(
        accounts, "customer_id", inject.ORPHAN_CUSTOMER, k, seed, "orphan_customer_reference", keys
    )
    manifest.append(("accounts", "orphan_customer_reference", k, seed))
    accounts_n = n

    txn, n = _keyed(spark, folder, "transactions_raw")
    txn, other_txn = _set_aside(
        txn, n, seed, "duplicate_transaction", "invalid_amount", "missing_account_id",
        "invalid_transaction_type", "future_transaction_date", "orphan_account_reference",
    )
    k = inject.DUPLICATE_QUOTA.rows(n)
    txn = inject.inject_duplicates(txn, k, seed, "duplicate_transaction")
    manifest.append(("transactions", "duplicate_transaction", k, seed))
    n += k
    keys = txn.select(ROW_KEY)
    steps = (
        ("invalid_amount", inject.BAD_VALUE_QUOTA,
         lambda df, k, i: inject.inject_bad_values(df, "amount", inject.BAD_AMOUNTS, k, seed, i, keys)),
        ("missing_account_id", inject.BAD_VALUE_QUOTA,
         lambda df, k, i: inject.inject_blanks(df, "account_id", k, seed, i, keys)),
        ("invalid_transaction_type", inject.BAD_VALUE_QUOTA,
         lambda df, k, i: inject.inject_bad_values(df, "transaction_type", inject.BAD_TYPES, k, seed, i, keys)),
        ("future_transaction_date", inject.FUTURE_DATE_QUOTA,
         lambda df, k, i: inject.inject_future_dates(df, as_of, k, seed, issue=i, keys=keys)),
        ("orphan_account_reference", inject.ACCOUNT_ORPHAN_QUOTA,
         lambda df, k, i: inject.inject_orphans(df, "account_id", inject.ORPHAN_ACCOUNT, k, seed, i, keys)),
    )
    for issue, quota, apply in steps:
        k = quota.rows(n)
        txn = apply(txn, k, issue)
        manifest.append(("transactions", issue, k, seed))

    outputs = {
        "customers": (other_customers.unionByName(customers), customers_n),
        "accounts": (other_accounts.unionByName(accounts), accounts_n),
        "transactions": (other_txn.unionByName(txn), n),
    }
    for entity, (df, rows) in outputs.items():
        replace_table(df.drop(ROW_KEY), os.path.join(root, f"{entity}_raw"))
        manifest.append((entity, "output_rows", rows, seed))

    document = {
        "seed": seed,
        "as_of": as_of.isoformat(),
        "issues": [{"entity": e, "issue": i, "row_count": c} for e, i, c, _ in manifest],
    }
    manifest_df = spark.createDataFrame(manifest, MANIFEST_SCHEMA)
    spark.createDataFrame([(json.dumps(document),)], "value string").coalesce(1).write.mode("overwrite").text(
        os.path.join(root, "manifest.json")
    )
    return manifest_df


# Reference statement (DuckDB): the manifest follows from the row counts alone.


def _quota_sql(quota: Quota, n: str) -> str:
    return f"CAST(least(greatest({quota.lo}, floor({n} * {quota.rate})), {quota.hi}, {n}) AS BIGINT)"


_DUP = _quota_sql(inject.DUPLICATE_QUOTA, "t.n")
_TXN_AFTER = f"(t.n + {_DUP})"

DEFECT_INJECTION_RUN_SQL = f"""
WITH c AS (SELECT COUNT(*) AS n FROM customers_raw),
     a AS (SELECT COUNT(*) AS n FROM accounts_raw),
     t AS (SELECT COUNT(*) AS n FROM transactions_raw)
SELECT 'customers' AS entity, 'missing_city' AS issue, {_quota_sql(inject.BLANK_QUOTA, 'c.n')} AS row_count, 42 AS seed FROM c
UNION ALL SELECT 'customers', 'missing_segment', {_quota_sql(inject.BLANK_QUOTA, 'c.n')}, 42 FROM c
UNION ALL SELECT 'customers', 'duplicate_customer', {_quota_sql(inject.CONFLICT_QUOTA, 'c.n')}, 42 FROM c
UNION ALL SELECT 'customers', 'output_rows', c.n + {_quota_sql(inject.CONFLICT_QUOTA, 'c.n')}, 42 FROM c
UNION ALL SELECT 'accounts', 'missing_customer_id', {_quota_sql(inject.BLANK_QUOTA, 'a.n')}, 42 FROM a
UNION ALL SELECT 'accounts', 'invalid_balance', {_quota_sql(inject.BAD_BALANCE_QUOTA, 'a.n')}, 42 FROM a
UNION ALL SELECT 'accounts', 'orphan_customer_reference', {_quota_sql(inject.CUSTOMER_ORPHAN_QUOTA, 'a.n')}, 42 FROM a
UNION ALL SELECT 'accounts', 'output_rows', a.n, 42 FROM a
UNION ALL SELECT 'transactions', 'duplicate_transaction', {_DUP}, 42 FROM t
UNION ALL SELECT 'transactions', 'invalid_amount', {_quota_sql(inject.BAD_VALUE_QUOTA, _TXN_AFTER)}, 42 FROM t
UNION ALL SELECT 'transactions', 'missing_account_id', {_quota_sql(inject.BAD_VALUE_QUOTA, _TXN_AFTER)}, 42 FROM t
UNION ALL SELECT 'transactions', 'invalid_transaction_type', {_quota_sql(inject.BAD_VALUE_QUOTA, _TXN_AFTER)}, 42 FROM t
UNION ALL SELECT 'transactions', 'future_transaction_date', {_quota_sql(inject.FUTURE_DATE_QUOTA, _TXN_AFTER)}, 42 FROM t
UNION ALL SELECT 'transactions', 'orphan_account_reference', {_quota_sql(inject.ACCOUNT_ORPHAN_QUOTA, _TXN_AFTER)}, 42 FROM t
UNION ALL SELECT 'transactions', 'output_rows', {_TXN_AFTER}, 42 FROM t"""
