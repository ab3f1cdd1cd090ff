"""Estimate jobs: approximate distinct counts, quantiles and heavy keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import approx, mart, transactions
from tidemark.sources.tables import read_raw, read_raw_tables, read_warehouse


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ids per raw extract and key column."""
    return approx.approx_distinct_profile(
        {
            "customers_raw": (read_raw(spark, folder, "customers_raw"), ["customer_id"]),
            "accounts_raw": (read_raw(spark, folder, "accounts_raw"), ["account_id", "customer_id"]),
            "transactions_raw": (read_raw(spark, folder, "transactions_raw"), ["transaction_id", "account_id"]),
        }
    )


def approx_amount_quantiles(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Estimated median, 90th and 99th percentile of clean amounts per type."""
    c, a, t = read_raw_tables(spark, folder)
    return approx.approx_amount_quantiles(transactions.clean_transactions(t, a, c, as_of))


def approx_daily_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts transacting per day in the warehouse copy."""
    return approx.approx_daily_active_accounts(mart.lower_columns(read_warehouse(spark, folder)))


def approx_heavy_accounts(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Accounts carrying at least about ``share`` of raw transactions (skew candidates)."""
    return approx.heavy_hitters(read_raw(spark, folder, "transactions_raw"), "account_id", share)
