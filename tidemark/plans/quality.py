"""Data-quality jobs over the raw extracts: profiles, quarantine, clean layers, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import month_start, parse_date
from tidemark.functions import sqltext as q
from tidemark.operators import accounts, customers, profile, transactions, validate
from tidemark.sources.tables import read_raw, read_raw_tables, typed_accounts, typed_landing

AsOf = dt.date | str | None


# Profiles of the raw extracts.


def raw_quality_profile(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    c, a, t = read_raw_tables(spark, folder)
    return profile.raw_quality_profile(c, a, t, as_of)


def profile_customers(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_customers(read_raw(spark, folder, "customers_raw"))


def duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_customers(read_raw(spark, folder, "customers_raw"))


def profile_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_accounts(read_raw(spark, folder, "accounts_raw"))


def malformed_balances(spark: SparkSession, folder: str) -> DataFrame:
    return profile.malformed_balances(read_raw(spark, folder, "accounts_raw"))


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_transactions(read_raw(spark, folder, "transactions_raw"))


def raw_type_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profile.raw_type_distribution(read_raw(spark, folder, "transactions_raw"))


def amount_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.amount_profile(read_raw(spark, folder, "transactions_raw"))


def invalid_type_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.invalid_type_rows(read_raw(spark, folder, "transactions_raw"))


def invalid_amount_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.invalid_amount_rows(read_raw(spark, folder, "transactions_raw"))


def orphan_customer_refs(spark: SparkSession, folder: str) -> DataFrame:
    return profile.orphan_customer_refs(read_raw(spark, folder, "accounts_raw"), read_raw(spark, folder, "customers_raw"))


def orphan_account_refs(spark: SparkSession, folder: str) -> DataFrame:
    return profile.orphan_account_refs(read_raw(spark, folder, "transactions_raw"), read_raw(spark, folder, "accounts_raw"))


def type_conversion_check(spark: SparkSession, folder: str) -> DataFrame:
    names = ("customers_raw", "accounts_raw", "transactions_raw")
    return profile.type_conversion_check({n: read_raw(spark, folder, n) for n in names})


def preview_rows(spark: SparkSession, folder: str, table: str = "transactions_raw", n: int = 10) -> DataFrame:
    return profile.preview(read_raw(spark, folder, table), n)


def typed_landing_read(spark: SparkSession, folder: str) -> DataFrame:
    return typed_landing(read_raw(spark, folder, "transactions_raw"))


def typed_accounts_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The account extract with the balance as a two-decimal number; unreadable balances become NULL."""
    return typed_accounts(read_raw(spark, folder, "accounts_raw"))


# Quarantine, clean layers and audits.


def quarantine_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.quarantine_customers(read_raw(spark, folder, "customers_raw"))


def quarantine_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.quarantine_accounts(read_raw(spark, folder, "accounts_raw"), read_raw(spark, folder, "customers_raw"))


def quarantine_transactions(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    return transactions.quarantine_transactions(
        read_raw(spark, folder, "transactions_raw"), read_raw(spark, folder, "accounts_raw"), as_of
    )


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.clean_customers(read_raw(spark, folder, "customers_raw"))


def clean_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.clean_accounts(read_raw(spark, folder, "accounts_raw"), read_raw(spark, folder, "customers_raw"))


def clean_transactions(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    c, a, t = read_raw_tables(spark, folder)
    return transactions.clean_transactions(t, a, c, as_of)


def customer_rejection_audit(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_rejection_audit(read_raw(spark, folder, "customers_raw"))


def account_rejection_audit(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_rejection_audit(read_raw(spark, folder, "accounts_raw"), read_raw(spark, folder, "customers_raw"))


def transaction_rejection_audit(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    c, a, t = read_raw_tables(spark, folder)
    return transactions.transaction_rejection_audit(t, a, c, as_of)


def clean_layer_validation(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    c, a, t = read_raw_tables(spark, folder)
    return validate.clean_layer_validation(
        customers.clean_customers(c), accounts.clean_accounts(a, c), transactions.clean_transactions(t, a, c, as_of)
    )


def quarantine_reasons_by_month(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Quarantined transactions per month of their (valid) date and reason; NULL month if undated."""
    quarantined = transactions.quarantine_transactions(
        read_raw(spark, folder, "transactions_raw"), read_raw(spark, folder, "accounts_raw"), as_of
    )
    return (
        quarantined.groupBy(month_start(parse_date("transaction_date")).alias("month"), "quarantine_reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.asc_nulls_first("month"), "quarantine_reason")
    )


# Reference statement (DuckDB) over the raw extracts, used by tests.

QUARANTINE_REASONS_BY_MONTH_SQL = f"""
WITH quarantined AS ({transactions.QUARANTINE_TRANSACTIONS_SQL})
SELECT CAST(date_trunc('month', {q.dt('transaction_date')}) AS DATE) AS month, quarantine_reason, COUNT(*) AS row_count
FROM quarantined GROUP BY 1, 2"""


# Single checks, each one aggregation over one raw or clean table.


def missing_account_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transactions with a blank account id (one count)."""
    return profile.missing_account_ids(read_raw(spark, folder, "transactions_raw"))


def future_transactions(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Raw transactions dated after ``as_of`` (one count)."""
    return profile.future_transactions(read_raw(spark, folder, "transactions_raw"), as_of)


def validate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and repeated ids of the clean customer table (one row)."""
    return validate.validate_customers(customers.clean_customers(read_raw(spark, folder, "customers_raw")))


def validate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and repeated ids, missing owners and balances of the clean account table (one row)."""
    c, a, _ = read_raw_tables(spark, folder)
    return validate.validate_accounts(accounts.clean_accounts(a, c))


def validate_transactions(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """Id, account, type and amount checks of the clean transaction table (one row)."""
    c, a, t = read_raw_tables(spark, folder)
    return validate.validate_transactions(transactions.clean_transactions(t, a, c, as_of))


MISSING_ACCOUNT_IDS_SQL = f"SELECT {q.count_if(q.blank('account_id'))} AS missing_account_id FROM transactions_raw"

FUTURE_TRANSACTIONS_SQL = (
    f"SELECT {q.count_if(q.dt('transaction_date') + ' > ' + q.AS_OF)} AS future_transactions FROM transactions_raw"
)

VALIDATE_CUSTOMERS_SQL = f"""
WITH {q.clean_ctes()}
SELECT {q.count_if('customer_id IS NULL')} AS null_customer_id,
       (SELECT COUNT(*) FROM (SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL
                              GROUP BY customer_id HAVING COUNT(*) > 1)) AS duplicated_customer_ids
FROM clean_customers"""

VALIDATE_ACCOUNTS_SQL = f"""
WITH {q.clean_ctes()}
SELECT {q.count_if('account_id IS NULL')} AS null_account_id,
       (SELECT COUNT(*) FROM (SELECT account_id FROM clean_accounts WHERE account_id IS NOT NULL
                              GROUP BY account_id HAVING COUNT(*) > 1)) AS duplicated_account_ids,
       {q.count_if('customer_id IS NULL')} AS null_customer_id,
       {q.count_if('balance IS NULL')} AS null_balance
FROM clean_accounts"""

VALIDATE_TRANSACTIONS_SQL = f"""
WITH {q.clean_ctes()}
SELECT {q.count_if('transaction_id IS NULL')} AS null_transaction_id,
       (SELECT COUNT(*) FROM (SELECT transaction_id FROM clean_transactions WHERE transaction_id IS NOT NULL
                              GROUP BY transaction_id HAVING COUNT(*) > 1)) AS duplicated_transaction_ids,
       {q.count_if('account_id IS NULL')} AS null_account_id,
       {q.count_if("account_id IS NOT NULL AND trim(account_id) = ''")} AS empty_account_id,
       {q.count_if(f'transaction_type IS NULL OR transaction_type NOT IN {q.TYPES}')} AS invalid_transaction_type,
       {q.count_if('amount <= 0')} AS non_positive_amount
FROM clean_transactions"""


def customer_segment_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids sent more than once whose copies disagree on segment or city.

    Per id: the number of raw rows and of distinct segment and city texts (NULL
    not counted). Grouped once by id; map-side combining keeps a much-repeated id
    to one row per task.
    """
    raw = read_raw(spark, folder, "customers_raw").where(F.col("customer_id").isNotNull())
    per_id = raw.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("segment").alias("segment_values"),
        F.count_distinct("city").alias("city_values"),
    )
    return per_id.where((F.col("row_count") > 1) & ((F.col("segment_values") > 1) | (F.col("city_values") > 1)))


CUSTOMER_SEGMENT_CHANGES_SQL = """
SELECT * FROM (
    SELECT customer_id, COUNT(*) AS row_count, COUNT(DISTINCT segment) AS segment_values,
           COUNT(DISTINCT city) AS city_values
    FROM customers_raw WHERE customer_id IS NOT NULL GROUP BY customer_id
) WHERE row_count > 1 AND (segment_values > 1 OR city_values > 1)"""


def dormant_accounts(spark: SparkSession, folder: str, months: int = 12, as_of: AsOf = None) -> DataFrame:
    """Clean accounts marked ``Active`` with no clean transaction in the ``months`` before ``as_of``.

    Transactions are first reduced to one row per account (last date, count), so
    the join with the accounts is key to key and a settlement account costs one row.
    Accounts without any clean transaction are dormant too (NULL last date, count 0).
    """
    c, a, t = read_raw_tables(spark, folder)
    as_of_date = transactions.as_of_literal(as_of)
    activity = (
        transactions.clean_transactions(t, a, c, as_of)
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_transaction_date"), F.count(F.lit(1)).alias("transaction_count"))
    )
    active = accounts.clean_accounts(a, c).where(F.col("status") == "Active").select("account_id", "customer_id", "status")
    joined = active.join(activity, "account_id", "left")
    cutoff = F.add_months(as_of_date, -months)
    return joined.where(F.col("last_transaction_date").isNull() | (F.col("last_transaction_date") < cutoff)).select(
        "account_id",
        "customer_id",
        "status",
        "last_transaction_date",
        F.coalesce(F.col("transaction_count"), F.lit(0)).cast("long").alias("transaction_count"),
    )


DORMANT_ACCOUNTS_SQL = f"""
WITH {q.clean_ctes()},
activity AS (SELECT account_id, MAX(transaction_date) AS last_transaction_date, COUNT(*) AS transaction_count
             FROM clean_transactions GROUP BY account_id)
SELECT a.account_id, a.customer_id, a.status, activity.last_transaction_date,
       CAST(COALESCE(activity.transaction_count, 0) AS BIGINT) AS transaction_count
FROM clean_accounts a LEFT JOIN activity ON a.account_id = activity.account_id
WHERE a.status = 'Active'
  AND (activity.last_transaction_date IS NULL OR activity.last_transaction_date < {q.AS_OF} - INTERVAL 12 MONTH)"""
