"""Checks that find nothing on good data must fire on damaged data.

The damage comes from the library's own seeded defect injection, or from rows
made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import inject, profile, reconcile, transactions, validate
from tidemark.schemas import CLEAN_ACCOUNTS, CLEAN_TRANSACTIONS, RAW_CUSTOMERS
from tidemark.sources.tables import read_raw, read_raw_tables


def test_injected_defects_are_found_by_the_profiles(spark, small):
    c, a, t = read_raw_tables(spark, small)
    keyed = inject.with_row_key(t)
    k = 15
    damaged = inject.inject_orphans(keyed, "account_id", inject.ORPHAN_ACCOUNT, k, seed=3)
    damaged = inject.inject_bad_values(damaged, "amount", ("-100.00", "0"), k, seed=4, issue="bad_amount")
    damaged = inject.inject_future_dates(damaged, dt.date(2026, 6, 30), k, seed=5, issue="future")
    damaged = damaged.drop(inject.ROW_KEY)
    before = profile.profile_transactions(t).first()
    after = profile.profile_transactions(damaged).first()
    assert after.invalid_amount_rows > before.invalid_amount_rows
    assert after.future_transactions > before.future_transactions
    orphans = {r.account_id: r.transaction_count for r in profile.orphan_account_refs(damaged, a).collect()}
    assert orphans.get(inject.ORPHAN_ACCOUNT, 0) >= k - 2  # a chosen row may already have been an orphan
    reasons = {r.quarantine_reason for r in transactions.quarantine_transactions(damaged, a).collect()}
    assert {"ORPHAN_ACCOUNT_ID", "INVALID_AMOUNT", "FUTURE_TRANSACTION_DATE"} <= reasons


def test_validation_fires_on_broken_clean_tables(spark):
    # made-up rows that break every clean-layer check
    txn = spark.createDataFrame(
        [
            (None, "A1", dt.date(2024, 1, 1), "Deposit", 5.0),
            ("T1", None, dt.date(2024, 1, 1), "Deposit", 5.0),
            ("T2", "  ", dt.date(2024, 1, 1), "deposit", -1.0),
            ("T2", "A1", dt.date(2024, 1, 1), "Deposit", 0.0),
        ],
        CLEAN_TRANSACTIONS,
    )
    accts = spark.createDataFrame([("A1", None, "x", None, "y"), ("A1", "C1", "x", 1.0, "y")], CLEAN_ACCOUNTS)
    custs = spark.createDataFrame([(None, "a", "b", "c"), ("C1", "a", "b", "c"), ("C1", "d", "e", "f")], RAW_CUSTOMERS)
    got = {(r.entity, r.check): r.failing_count for r in validate.clean_layer_validation(custs, accts, txn).collect()}
    assert got == {
        ("customers", "null_customer_id"): 1,
        ("customers", "duplicated_customer_ids"): 1,
        ("accounts", "null_account_id"): 0,
        ("accounts", "duplicated_account_ids"): 1,
        ("accounts", "null_customer_id"): 1,
        ("accounts", "null_balance"): 1,
        ("transactions", "null_transaction_id"): 1,
        ("transactions", "duplicated_transaction_ids"): 1,
        ("transactions", "null_account_id"): 1,
        ("transactions", "empty_account_id"): 1,
        ("transactions", "invalid_transaction_type"): 1,
        ("transactions", "non_positive_amount"): 2,
    }


def test_reconciliation_fires_on_a_damaged_copy(spark, small):
    c, a, t = read_raw_tables(spark, small)
    source = transactions.clean_transactions(t, a, c)
    ids = [r.transaction_id for r in source.orderBy("transaction_id").limit(4).collect()]
    # made-up damage: drop one id, change one amount, load one twice, add one unknown id
    target = (
        source.where(F.col("transaction_id") != ids[0])
        .withColumn("amount", F.when(F.col("transaction_id") == ids[1], F.col("amount") + 0.01).otherwise(F.col("amount")))
        .unionByName(source.where(F.col("transaction_id") == ids[2]))
        .unionByName(source.where(F.col("transaction_id") == ids[3]).withColumn("transaction_id", F.lit("T_EXTRA")))
    )
    rows = {r.transaction_id: r.status for r in reconcile.reconcile_rows(
        source, target, "transaction_id", ["account_id", "transaction_date", "transaction_type", "amount"]
    ).collect()}
    assert rows == {ids[0]: "missing", ids[1]: "changed", ids[2]: "duplicated", "T_EXTRA": "extra"}
    totals = {r.metric: r.matches for r in reconcile.reconcile_totals(source, target).collect()}
    assert totals == {"row_count": False, "distinct_transaction_ids": True, "total_amount": False}
    good = {r.metric: r.matches for r in reconcile.reconcile_totals(source, source).collect()}
    assert all(good.values())


def test_type_conversion_check_counts_failures(spark, small):
    t = read_raw(spark, small, "transactions_raw")
    damaged = inject.inject_bad_values(inject.with_row_key(t), "amount", ("n/a",), 10, seed=9).drop(inject.ROW_KEY)
    base = {r.column_name: r.failed_conversions for r in profile.type_conversion_check({"transactions_raw": t}).collect()}
    hit = {r.column_name: r.failed_conversions for r in profile.type_conversion_check({"transactions_raw": damaged}).collect()}
    assert hit["amount"] > base["amount"]
    assert hit["transaction_id"] == 0
