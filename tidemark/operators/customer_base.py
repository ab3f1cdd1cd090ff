"""Customers as the business sees them: one master record per id, and a profile of what each one holds and does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import add_totals, is_blank, money_sum, money_total, not_blank, total_value
from tidemark.functions import sqltext as q

_FIELDS = ("customer_name", "city", "segment")


def consolidate_customers(raw: DataFrame) -> DataFrame:
    """One record per customer id that is filled in, each field being what most of the id's rows say.

    Blank fields have no say, and of equally frequent values the first in code-point order stands,
    so the order of the rows doesn't matter. ``copy_count`` counts the rows and ``version_count`` the
    different ones among them, spaces at both ends aside.
    """
    trimmed = raw.where(not_blank("customer_id")).select(
        "customer_id", *[F.when(~is_blank(c), F.trim(c)).alias(c) for c in _FIELDS]
    )
    return trimmed.groupBy("customer_id").agg(
        *[F.mode(c, deterministic=True).alias(c) for c in _FIELDS],
        F.count(F.lit(1)).alias("copy_count"),
        F.count_distinct(*[F.coalesce(F.col(c), F.lit("")) for c in _FIELDS]).alias("version_count"),
    )


def customer_profiles(clean_customers: DataFrame, clean_accounts: DataFrame, clean_txn: DataFrame) -> DataFrame:
    """One row per clean customer: accounts, balance, and the transactions on them.

    Accounts that share an id are separate accounts, unless they are equal in all columns. A
    transaction on such an id counts for each of its owners, and once for each. Transactions
    shrink to one row per account id before they meet the owners.
    """
    held = clean_accounts.distinct()
    accounts = held.groupBy("customer_id").agg(F.count(F.lit(1)).alias("account_count"), money_sum("balance").alias("total_balance"))
    activity = clean_txn.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        money_total("amount").alias("amount"),
        F.min("transaction_date").alias("first"),
        F.max("transaction_date").alias("last"),
    )
    owners = held.select("customer_id", "account_id").distinct()
    activity = owners.join(activity, "account_id").groupBy("customer_id").agg(
        F.sum("n").alias("transaction_count"),
        total_value(add_totals("amount")).alias("total_amount"),
        F.min("first").alias("first_transaction_date"),
        F.max("last").alias("last_transaction_date"),
    )
    return clean_customers.join(accounts, "customer_id", "left").join(activity, "customer_id", "left").select(
        *clean_customers.columns,
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("account_count",)],
        F.coalesce("total_balance", F.lit(0.0)).alias("total_balance"),
        F.coalesce("transaction_count", F.lit(0)).alias("transaction_count"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
        "first_transaction_date",
        "last_transaction_date",
    )


# Reference statements (DuckDB) over the raw extracts, used by tests.

_SAID = """(SELECT {c} FROM rows r WHERE r.customer_id = ids.customer_id AND {c} <> ''
            GROUP BY {c} ORDER BY COUNT(*) DESC, {c} LIMIT 1) AS {c}"""

CONSOLIDATE_CUSTOMERS_SQL = f"""
WITH rows AS (
    SELECT customer_id, {", ".join(f"COALESCE(trim({c}), '') AS {c}" for c in _FIELDS)}
    FROM customers_raw WHERE {q.filled('customer_id')}
),
ids AS (
    SELECT customer_id, COUNT(*) AS copy_count, COUNT(DISTINCT (customer_name, city, segment)) AS version_count
    FROM rows GROUP BY customer_id
)
SELECT customer_id, {", ".join(_SAID.format(c=c) for c in _FIELDS)}, copy_count, version_count FROM ids"""

CUSTOMER_PROFILES_SQL = f"""
WITH {q.clean_ctes()},
held AS (SELECT DISTINCT * FROM clean_accounts),
activity AS (
    SELECT o.customer_id, COUNT(*) AS n, SUM(CAST(t.amount AS DECIMAL(38,6))) AS total,
           MIN(t.transaction_date) AS first, MAX(t.transaction_date) AS last
    FROM (SELECT DISTINCT customer_id, account_id FROM held) o JOIN clean_transactions t ON t.account_id = o.account_id
    GROUP BY o.customer_id
)
SELECT c.*, (SELECT COUNT(*) FROM held h WHERE h.customer_id = c.customer_id) AS account_count,
       COALESCE((SELECT CAST(SUM(CAST(balance AS DECIMAL(38,6))) AS DOUBLE) FROM held h WHERE h.customer_id = c.customer_id), 0)
           AS total_balance,
       COALESCE(a.n, 0) AS transaction_count, COALESCE(CAST(a.total AS DOUBLE), 0) AS total_amount, a.first AS first_transaction_date, a.last AS last_transaction_date
FROM clean_customers c LEFT JOIN activity a ON a.customer_id = c.customer_id"""
