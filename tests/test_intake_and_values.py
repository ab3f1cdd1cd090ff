"""Values with line breaks, huge amounts, late and split files, refreshed extracts, repeated loads."""

from __future__ import annotations

import csv
import os
import time

from pyspark.sql import functions as F

from conftest import as_bag
from tidemark.functions import money_avg, money_sum, parse_date, parse_number
from tidemark.operators import approx, inject, profile, transactions
from tidemark.plans import estimates, migration
from tidemark.schemas import RAW_TRANSACTIONS
from tidemark.sources import staging
from tidemark.sources.sinks import write_partitioned
from tidemark.sources.tables import read_raw, read_raw_csv, read_warehouse


def test_a_trailing_line_break_is_not_part_of_a_value(spark):
    df = spark.createDataFrame([("12.50\r", "2024-01-05\n"), ("12.50\n", "2024-01-05\r")], "n string, d string")
    assert df.where(parse_number("n").isNotNull() | parse_date("d").isNotNull()).count() == 0


def test_sums_keep_huge_amounts_and_averages_are_full_quotients(spark):
    df = spark.createDataFrame([(1e40,), (1.0,), (None,)], "x double")
    assert df.agg(money_sum("x")).first()[0] == 1e40
    thirds = spark.createDataFrame([(1.0,), (1.0,), (0.0,)], "x double")
    assert thirds.agg(money_avg("x")).first()[0] == 2 / 3
    assert thirds.where("x > 5").agg(money_sum("x"), money_avg("x")).first() == (None, None)


def test_a_refreshed_parent_extract_changes_the_next_result(spark, scratch_dir):
    import pandas as pd

    row = spark.createDataFrame([("T1", "A1", "2024-01-05", "Deposit", "5"), ("T2", "A2", "2024-01-05", "Deposit", "5")], RAW_TRANSACTIONS)
    columns = ["account_id", "customer_id", "account_type", "balance", "status"]
    found = []
    for account in ("A1", "A2"):
        path = os.path.join(scratch_dir, "accounts_raw.parquet")
        pd.DataFrame([(account, "C1", "Loan", "1", "Active")], columns=columns).to_parquet(path)
        found.append([r.transaction_id for r in transactions.quarantine_transactions(row, read_raw(spark, scratch_dir, "accounts_raw")).collect()])
    assert found == [["T2"], ["T1"]]


def test_staged_files_with_different_columns_load_completely(spark, scratch_dir):
    staged, target = os.path.join(scratch_dir, "staged"), os.path.join(scratch_dir, "target")
    spark.sql("select 'T1' TRANSACTION_ID").write.mode("append").parquet(staged)
    spark.sql("select 'T2' transaction_id, 'Bern' CITY").write.mode("append").parquet(staged)
    loaded = staging.copy_into(spark, staged, target)
    assert sorted((r.transaction_id, r.city) for r in loaded.collect()) == [("T1", None), ("T2", "Bern")]


def test_a_partitioned_write_may_be_empty(spark, small, scratch_dir):
    none = migration._clean_txn(spark, small, None).where("false")
    location = os.path.join(scratch_dir, "months")
    assert write_partitioned(none, location).count() == 0
    assert migration.partition_summary(spark, location, 2026, 1).first() == (0, None)


def test_standard_csv_survives_a_round_trip(spark, scratch_dir):
    # made-up customers with every character that CSV must quote
    rows = [("C1", 'Bar "Zum Hirsch", GmbH', "Bern", "Basic"), ("C2", "two\nlines", "", "Basic")]
    path = os.path.join(scratch_dir, "customers.csv")
    with open(path, "w", newline="") as f:
        csv.writer(f).writerows([("customer_id", "customer_name", "city", "segment"), *rows])
    assert as_bag(read_raw_csv(spark, path, "customers_raw", multi_line=True).collect()) == as_bag(rows)


def test_injection_hits_exactly_k_rows_however_the_rows_are_stored(spark, small, scratch_dir):
    raw = read_raw(spark, small, "customers_raw").where("city != ''")
    raw = raw.union(raw.limit(40))
    split = os.path.join(scratch_dir, "split")
    raw.repartition(7).write.parquet(split)
    results = [
        inject.inject_blanks(inject.with_row_key(df), "city", 25).drop(inject.ROW_KEY)
        for df in (raw, spark.read.parquet(split))
    ]
    assert as_bag(results[0].collect()) == as_bag(results[1].collect())
    assert results[0].where("city = ''").count() == 25


def test_estimates_lie_near_exact_answers(spark, small):
    warehouse = read_warehouse(spark, small)
    exact = {r[0]: r[1] for r in warehouse.groupBy("TRANSACTION_DATE").agg(F.countDistinct("ACCOUNT_ID")).collect()}
    for row in estimates.approx_daily_active_accounts(spark, small).collect():
        assert abs(row.estimated_active_accounts - exact[row.transaction_date]) <= 1 + 0.1 * exact[row.transaction_date]
    ids = read_raw(spark, small, "transactions_raw").agg(F.countDistinct("transaction_id")).first()[0]
    found = approx.approx_distinct_profile({"t": (read_raw(spark, small, "transactions_raw"), ["transaction_id"])}).first()
    assert any(isinstance(v, float | int) and abs(v - ids) <= 0.1 * ids for v in found)
    clean = migration._clean_txn(spark, small, None)
    medians = {r[0]: r[1] for r in clean.groupBy("transaction_type").agg(F.median("amount")).collect()}
    for row in estimates.approx_amount_quantiles(spark, small).collect():
        assert abs(row.p50 - medians[row.transaction_type]) <= 0.1 * medians[row.transaction_type]
