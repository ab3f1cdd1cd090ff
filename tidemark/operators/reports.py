"""Business reports and post-load statistics over the mart and the warehouse copy.

Every report is one grouped aggregation (partial aggregation runs map-side, so a
hot key costs one row per task in the shuffle) or a top-k, which Spark runs as a
per-partition bounded heap (``TakeOrderedAndProject``) rather than a full sort.
Money totals are exact cent sums (see ``money_sum``); averages divide that total by
the number of non-NULL amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import money_avg, money_sum, month_start
from tidemark.functions import sqltext as q


def _totals(df: DataFrame, keys: list, with_avg: bool = True, amount: str = "amount") -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("transaction_count"), money_sum(amount).alias("total_amount")]
    if with_avg:
        aggs.append(money_avg(amount).alias("avg_amount"))
    return df.groupBy(*keys).agg(*aggs)


def overall_summary(mart: DataFrame) -> DataFrame:
    """Count, exact total, average, smallest and largest amount over all rows."""
    return mart.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum("amount").alias("total_transaction_amount"),
        money_avg("amount").alias("avg_transaction_amount"),
        F.min("amount").alias("min_transaction_amount"),
        F.max("amount").alias("max_transaction_amount"),
    )


def summary_by_type(mart: DataFrame) -> DataFrame:
    return _totals(mart, ["transaction_type"]).orderBy(F.desc_nulls_last("total_amount"), "transaction_type")


def daily_trend(mart: DataFrame) -> DataFrame:
    return _totals(mart, ["transaction_date"], with_avg=False).orderBy("transaction_date")


def direction_analysis(mart: DataFrame) -> DataFrame:
    return _totals(mart, ["transaction_direction"]).orderBy(
        F.desc_nulls_last("total_amount"), "transaction_direction"
    )


def monthly_analysis(mart: DataFrame) -> DataFrame:
    """Per calendar month, the month given as its first day (a date)."""
    keyed = mart.withColumn("transaction_month", month_start("transaction_date"))
    return _totals(keyed, ["transaction_month"]).orderBy("transaction_month")


def category_analysis(mart: DataFrame) -> DataFrame:
    return _totals(mart, ["amount_category"]).orderBy(F.desc_nulls_last("total_amount"), "amount_category")


def direction_totals(mart: DataFrame) -> DataFrame:
    return _totals(mart, ["transaction_direction"], with_avg=False).orderBy(
        F.desc("transaction_count"), "transaction_direction"
    )


def category_totals(mart: DataFrame) -> DataFrame:
    return _totals(mart, ["amount_category"], with_avg=False).orderBy(
        F.desc("transaction_count"), "amount_category"
    )


def top_customers(mart: DataFrame, k: int = 10) -> DataFrame:
    """The k (customer_id, customer_name) groups with the largest exact total."""
    groups = mart.groupBy("customer_id", "customer_name").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("amount").alias("total_transaction_amount"),
    )
    return groups.orderBy(
        F.desc_nulls_last("total_transaction_amount"),
        F.asc_nulls_last("customer_id"),
        F.asc_nulls_last("customer_name"),
    ).limit(k)


def top_accounts(mart: DataFrame, k: int = 10) -> DataFrame:
    groups = mart.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("amount").alias("total_transaction_amount"),
    )
    return groups.orderBy(F.desc_nulls_last("total_transaction_amount"), F.asc_nulls_last("account_id")).limit(k)


def high_value_transactions(mart: DataFrame, k: int = 20) -> DataFrame:
    """The k largest rows of the HIGH category (NULL amounts last, then by id)."""
    return (
        mart.where(F.col("amount_category") == "HIGH")
        .select(
            "transaction_id",
            "account_id",
            "customer_id",
            "customer_name",
            "transaction_date",
            "transaction_type",
            "amount",
            "amount_category",
        )
        .orderBy(F.desc_nulls_last("amount"), F.asc_nulls_last("transaction_id"))
        .limit(k)
    )


def largest_transactions(mart: DataFrame, k: int = 10) -> DataFrame:
    return (
        mart.select(
            "transaction_id",
            "account_id",
            "customer_id",
            "customer_name",
            "transaction_date",
            "transaction_type",
            "transaction_direction",
            "amount",
        )
        .orderBy(F.desc_nulls_last("amount"), F.asc_nulls_last("transaction_id"))
        .limit(k)
    )


def segment_summary(loaded: DataFrame) -> DataFrame:
    """Per customer segment: rows, distinct customers, exact total and average amount."""
    return (
        loaded.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            money_sum("amount").alias("total_amount"),
            money_avg("amount").alias("avg_amount"),
        )
        .orderBy(F.desc_nulls_last("total_amount"), F.asc_nulls_last("segment"))
    )


def monthly_net_flow(mart: DataFrame) -> DataFrame:
    """Per month: deposits, withdrawals and the net signed amount (0 when absent)."""
    t = F.col("transaction_type")
    return (
        mart.groupBy(month_start("transaction_date").alias("month"))
        .agg(
            F.coalesce(money_sum(F.when(t == "Deposit", F.col("amount"))), F.lit(0.0)).alias("credit_amount"),
            F.coalesce(money_sum(F.when(t == "Withdrawal", F.col("amount"))), F.lit(0.0)).alias("debit_amount"),
            F.coalesce(money_sum("net_transaction_amount"), F.lit(0.0)).alias("net_amount"),
        )
        .orderBy("month")
    )


# Post-load statistics over the warehouse copy (lower-case columns).


def loaded_type_distribution(loaded: DataFrame) -> DataFrame:
    return (
        loaded.groupBy("transaction_type")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .orderBy(F.desc("transaction_count"), "transaction_type")
    )


def loaded_date_range(loaded: DataFrame) -> DataFrame:
    return loaded.agg(
        F.min("transaction_date").alias("min_transaction_date"),
        F.max("transaction_date").alias("max_transaction_date"),
    )


def loaded_amount_stats(loaded: DataFrame) -> DataFrame:
    return loaded.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        money_avg("amount").alias("avg_amount"),
        money_sum("amount").alias("total_amount"),
    )


def loaded_duplicate_ids(loaded: DataFrame) -> DataFrame:
    return (
        loaded.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
        .orderBy(F.desc("duplicate_count"), "transaction_id")
    )


def yearly_totals(loaded: DataFrame) -> DataFrame:
    return _totals(loaded, ["transaction_year"], with_avg=False).orderBy("transaction_year")


def year_month_totals(loaded: DataFrame) -> DataFrame:
    return _totals(loaded, ["transaction_year", "transaction_month"], with_avg=False).orderBy(
        "transaction_year", "transaction_month"
    )


# Reference statements (DuckDB) over the warehouse copy, used by tests.

_MART = f"WITH {q.mart_cte()} "


def _totals_sql(keys: str, with_avg: bool = True, source: str = "mart", amount: str = "amount") -> str:
    avg = f", {q.money_avg(amount)} AS avg_amount" if with_avg else ""
    return (
        f"SELECT {keys}, COUNT(*) AS transaction_count, {q.money_sum(amount)} AS total_amount{avg} "
        f"FROM {source} GROUP BY {keys}"
    )


OVERALL_SUMMARY_SQL = _MART + f"""
SELECT COUNT(*) AS total_transactions, {q.money_sum('amount')} AS total_transaction_amount,
       {q.money_avg('amount')} AS avg_transaction_amount,
       MIN(amount) AS min_transaction_amount, MAX(amount) AS max_transaction_amount
FROM mart"""

SUMMARY_BY_TYPE_SQL = _MART + _totals_sql("transaction_type")
DAILY_TREND_SQL = _MART + _totals_sql("transaction_date", with_avg=False)
DIRECTION_ANALYSIS_SQL = _MART + _totals_sql("transaction_direction")
CATEGORY_ANALYSIS_SQL = _MART + _totals_sql("amount_category")
DIRECTION_TOTALS_SQL = _MART + _totals_sql("transaction_direction", with_avg=False)
CATEGORY_TOTALS_SQL = _MART + _totals_sql("amount_category", with_avg=False)

MONTHLY_ANALYSIS_SQL = _MART + f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month, COUNT(*) AS transaction_count,
       {q.money_sum('amount')} AS total_amount, {q.money_avg('amount')} AS avg_amount
FROM mart GROUP BY 1"""

TOP_CUSTOMERS_SQL = _MART + f"""
SELECT customer_id, customer_name, COUNT(*) AS transaction_count, {q.money_sum('amount')} AS total_transaction_amount
FROM mart GROUP BY customer_id, customer_name
ORDER BY total_transaction_amount DESC NULLS LAST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST
LIMIT 10"""

TOP_ACCOUNTS_SQL = _MART + f"""
SELECT account_id, COUNT(*) AS transaction_count, {q.money_sum('amount')} AS total_transaction_amount
FROM mart GROUP BY account_id
ORDER BY total_transaction_amount DESC NULLS LAST, account_id ASC NULLS LAST
LIMIT 10"""

HIGH_VALUE_TRANSACTIONS_SQL = _MART + """
SELECT transaction_id, account_id, customer_id, customer_name, transaction_date, transaction_type, amount, amount_category
FROM mart WHERE amount_category = 'HIGH'
ORDER BY amount DESC NULLS LAST, transaction_id ASC NULLS LAST LIMIT 20"""

LARGEST_TRANSACTIONS_SQL = _MART + """
SELECT transaction_id, account_id, customer_id, customer_name, transaction_date, transaction_type,
       transaction_direction, amount
FROM mart ORDER BY amount DESC NULLS LAST, transaction_id ASC NULLS LAST LIMIT 10"""

SEGMENT_SUMMARY_SQL = f"""
SELECT SEGMENT AS segment, COUNT(*) AS transaction_count, COUNT(DISTINCT CUSTOMER_ID) AS customer_count,
       {q.money_sum('AMOUNT')} AS total_amount, {q.money_avg('AMOUNT')} AS avg_amount
FROM warehouse_transactions GROUP BY SEGMENT"""

MONTHLY_NET_FLOW_SQL = _MART + f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       COALESCE({q.money_sum("CASE WHEN transaction_type = 'Deposit' THEN amount END")}, 0.0) AS credit_amount,
       COALESCE({q.money_sum("CASE WHEN transaction_type = 'Withdrawal' THEN amount END")}, 0.0) AS debit_amount,
       COALESCE({q.money_sum('net_transaction_amount')}, 0.0) AS net_amount
FROM mart GROUP BY 1"""

LOADED_TYPE_DISTRIBUTION_SQL = """
SELECT TRANSACTION_TYPE AS transaction_type, COUNT(*) AS transaction_count
FROM warehouse_transactions GROUP BY TRANSACTION_TYPE"""

LOADED_DATE_RANGE_SQL = """
SELECT MIN(TRANSACTION_DATE) AS min_transaction_date, MAX(TRANSACTION_DATE) AS max_transaction_date
FROM warehouse_transactions"""

LOADED_AMOUNT_STATS_SQL = f"""
SELECT COUNT(*) AS total_transactions, MIN(AMOUNT) AS min_amount, MAX(AMOUNT) AS max_amount,
       {q.money_avg('AMOUNT')} AS avg_amount, {q.money_sum('AMOUNT')} AS total_amount
FROM warehouse_transactions"""

LOADED_DUPLICATE_IDS_SQL = """
SELECT TRANSACTION_ID AS transaction_id, COUNT(*) AS duplicate_count FROM warehouse_transactions
WHERE TRANSACTION_ID IS NOT NULL GROUP BY TRANSACTION_ID HAVING COUNT(*) > 1"""

YEARLY_TOTALS_SQL = f"""
SELECT CAST(TRANSACTION_YEAR AS INTEGER) AS transaction_year, COUNT(*) AS transaction_count,
       {q.money_sum('AMOUNT')} AS total_amount
FROM warehouse_transactions GROUP BY 1"""

YEAR_MONTH_TOTALS_SQL = f"""
SELECT CAST(TRANSACTION_YEAR AS INTEGER) AS transaction_year, CAST(TRANSACTION_MONTH AS INTEGER) AS transaction_month,
       COUNT(*) AS transaction_count, {q.money_sum('AMOUNT')} AS total_amount
FROM warehouse_transactions GROUP BY 1, 2"""
