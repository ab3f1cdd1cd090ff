"""Customers and accounts over time: laws that hold for any data, and error bounds of the estimates."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from conftest import as_bag
from tidemark.operators import customer_base, masking, summaries
from tidemark.plans import quality
from tidemark.sources.tables import read_raw

TRANSACTIONS = "transaction_id string, account_id string, transaction_date date, transaction_type string, amount double"


def made_up(spark, rows: list[tuple]):
    full = [(f"T{i}", account, dt.date.fromisoformat(day), kind, amount) for i, (account, day, kind, amount) in enumerate(rows)]
    return spark.createDataFrame(full, TRANSACTIONS)


def test_master_records_do_not_depend_on_row_order(spark, odd):
    raw = read_raw(spark, odd, "customers_raw")
    found = as_bag(customer_base.consolidate_customers(raw).collect())
    assert as_bag(customer_base.consolidate_customers(raw.repartition(7, "city").orderBy(F.desc("customer_name"))).collect()) == found
    clean = quality.clean_customers(spark, odd).withColumns({"copy_count": F.lit(1), "version_count": F.lit(1)})
    assert set(as_bag(clean.collect())) <= set(found)


def test_profiles_count_a_transaction_once_for_each_owner(spark):
    # made-up accounts: two owners share an id, and one of them holds it twice
    customers = spark.createDataFrame([("C1", "a", "b", "c"), ("C2", "a", "b", "c"), ("C3", "a", "b", "c")], "customer_id string, customer_name string, city string, segment string")
    accounts = [("A1", "C1", "Loan", 1.0, "x"), ("A1", "C1", "Savings", 2.0, "x"), ("A1", "C1", "Loan", 1.0, "x"), ("A1", "C2", "Loan", 5.0, "x")]
    accounts = spark.createDataFrame(accounts, "account_id string, customer_id string, account_type string, balance double, status string")
    found = customer_base.customer_profiles(customers, accounts, made_up(spark, [("A1", "2024-01-01", "Deposit", 7.0)]))
    numbers = {r.customer_id: (r.account_count, r.total_balance, r.transaction_count, r.total_amount) for r in found.collect()}
    assert numbers == {"C1": (2, 3.0, 1, 7.0), "C2": (1, 5.0, 1, 7.0), "C3": (0, 0.0, 0, 0.0)}


def test_stand_ins_keep_white_space(spark):
    texts = spark.createDataFrame([(x,) for x in (" \tAnn Lee \n", "Ann Lee", "ann lee", " ", "", None)], "customer_name string")
    shown = [r[0] for r in texts.select(masking.stand_in("customer_name", "k")).collect()]
    assert shown[0] == f" \t{shown[1]} \n" and shown[1] != shown[2] and shown[3:] == [" ", "", None]


def test_months_without_rows_are_filled(spark):
    shape = "day date, account string, amount double"
    rows = spark.createDataFrame([(dt.date(2024, 1, 5), "A", None), (dt.date(2024, 4, 5), None, 3.0)], shape)
    months = summaries.monthly_summaries(rows, "day", "account", "amount")
    found = {(r.end_month.month, r.month_count): tuple(r)[2:] for r in summaries.rolling_activity(months).collect()}
    assert len(found) == 12
    assert found[1, 1] == (1, 1.0, None, None) and found[2, 1] == (0, 0.0, None, None)
    assert found[4, 1] == (1, 0.0, 3.0, 3.0) and found[4, 12] == (2, 1.0, 3.0, 3.0)
    assert summaries.rolling_activity(months.where("false")).count() == 0
