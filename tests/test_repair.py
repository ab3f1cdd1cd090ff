"""Mending, tracing and comparing layers: what must hold when a job is repeated or its data change."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from tidemark.operators import causes, corrections, profile, suggest, transactions
from tidemark.plans import catalog, quality, repair
from tidemark.plans.migration import LAYERS


def test_corrected_transactions_are_added_once(spark, odd, scratch_dir):
    clean = as_bag(quality.clean_transactions(spark, odd).collect())
    recovered = as_bag(repair.rejected_transaction_reprocessing(spark, odd, location=scratch_dir).collect())
    layer = os.path.join(scratch_dir, "transactions_clean")
    expected = as_bag([*clean, *recovered])
    assert recovered and as_bag(spark.read.parquet(layer).collect()) == expected
    assert as_bag(repair.rejected_transaction_reprocessing(spark, odd, location=scratch_dir).collect()) == recovered
    assert as_bag(spark.read.parquet(layer).collect()) == expected
    # a run that stopped after some of the rows were added: the rest follow, once
    partly = spark.createDataFrame(as_bag([*clean, *recovered[:2]]), spark.read.parquet(layer).schema)
    partly.write.mode("overwrite").parquet(layer)
    repair.rejected_transaction_reprocessing(spark, odd, location=scratch_dir)
    assert as_bag(spark.read.parquet(layer).collect()) == expected


def test_every_rejected_transaction_is_kept_for_audit(spark, odd, scratch_dir):
    recovered = repair.rejected_transaction_reprocessing(spark, odd, location=scratch_dir).count()
    failing = spark.read.parquet(os.path.join(scratch_dir, "still_rejected"))
    audit = quality.transaction_rejection_audit(spark, odd)
    assert failing.count() + recovered == audit.count() and not failing.exceptAll(audit).count()
    received = spark.read.parquet(os.path.join(scratch_dir, "corrected")).select(
        *[F.col(f"raw_{c}").alias(c) for c in transactions.TRANSACTION_COLUMNS], "rejection_reason"
    )
    assert not received.exceptAll(audit).count()


@pytest.mark.parametrize(
    ("account", "date", "kind", "amount", "expected"),
    [
        (" A1\t", "2024/01/05", "dEPOSIT", "$1,250.00", ("A1", "2024-01-05", "Deposit", 1250.0)),
        ("A1", "\n2024-01-05", " Transfer\r\n", "12,345,678", ("A1", "2024-01-05", "Transfer", 12345678.0)),
        ("A1", "31/12/2024", "Deposit", "1", None),
        ("A1", "2024-01-05", "CashDeposit", "1", None),
        ("A1", "2024-01-05", "Deposit", "12.5.0", None),
        ("A1", "2024-01-05", "Deposit", "12,50", None),
        ("A1", "2024-01-05", "Deposit", "$$5", None),
        ("A2", "2024-01-05", "deposit", "5", None),
        ("A1", "2026/07/01", "Deposit", "5", None),
    ],
)
def test_only_clear_slips_are_corrected(spark, account, date, kind, amount, expected):
    # made-up rejected rows
    shape = "transaction_id string, account_id string, transaction_date string, transaction_type string, amount string"
    row = spark.createDataFrame([("T1", account, date, kind, amount)], shape)
    judged = row.select("*", F.lit("X").alias("rejection_reason"), F.lit(False).alias("_repeated"), (F.col("account_id") == "A1").alias("_account_clean"))
    found = corrections.correct_rejected(judged, spark.createDataFrame([("A1",)], "account_id string")).collect()
    assert [(r.account_id, str(r.transaction_date), r.transaction_type, r.amount) for r in found] == ([expected] if expected else [])


def test_causes_of_repeated_accounts_and_customers_count_once(spark):
    # made-up audits: one account id on three rows, its owner on two
    rejected = [("T1", "A1", "5", "REJECTED_ACCOUNT"), ("T2", "A1", "x", "REJECTED_ACCOUNT"), ("T3", "A9", "7", "DUPLICATE_TRANSACTION_ID")]
    accounts = [("A1", "C1", "REJECTED_CUSTOMER"), ("A1", "C1", "REJECTED_CUSTOMER"), ("A1", "C2", "NEGATIVE_BALANCE")]
    customers = [("C1", "MISSING_CITY"), ("C1", "DUPLICATE_CUSTOMER_ID"), ("C1", "MISSING_CITY"), ("C3", "MISSING_SEGMENT")]
    found = causes.rejection_root_causes(
        spark.createDataFrame(rejected, "transaction_id string, account_id string, amount string, rejection_reason string"),
        spark.createDataFrame(accounts, "account_id string, customer_id string, rejection_reason string"),
        spark.createDataFrame(customers, "customer_id string, rejection_reason string"),
    )
    assert as_bag(found.collect()) == as_bag(
        [
            ("transactions", "DUPLICATE_TRANSACTION_ID", 1, 7.0),
            ("accounts", "NEGATIVE_BALANCE", 2, 5.0),
            ("customers", "MISSING_CITY", 2, 5.0),
            ("customers", "DUPLICATE_CUSTOMER_ID", 2, 5.0),
        ]
    )


def test_rejected_transactions_are_traced_in_one_pass(spark):
    # made-up audits: an account without a known cause, no account at all, and no reason
    rejected = [("T1", "A1", "5", "REJECTED_ACCOUNT"), ("T2", None, "6", "REJECTED_ACCOUNT"), ("T3", "A1", "7", None), (None, None, None, "MISSING_ACCOUNT_ID")]
    found = causes.rejection_root_causes(
        spark.createDataFrame(rejected, "transaction_id string, account_id string, amount string, rejection_reason string"),
        spark.createDataFrame([(None, "C1", "MISSING_ACCOUNT_ID")], "account_id string, customer_id string, rejection_reason string"),
        spark.createDataFrame([], "customer_id string, rejection_reason string"),
    )
    assert as_bag(found.collect()) == [("transactions", "MISSING_ACCOUNT_ID", 1, 0.0)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD [transaction_id") == 1


def test_suggestions_are_one_edit_away(spark):
    known = ["A12", "A122", "B12", "A1", "A21", "a12", " A12", "é12", "A", "AA12", ""]
    unknown = spark.createDataFrame([("A12 ", 3), ("AA1", 1), ("12", 2), ("x", 1)], "id string, n long")
    found = suggest.one_edit_suggestions(unknown, spark.createDataFrame([(x,) for x in [*known, None, "A12"]], "id string"), "id", "n")
    pairs = {(r.orphan_id, r.suggested_id) for r in found.collect()}
    expected = {"A12 ": {"A12", "A122"}, "AA1": {"A1", "AA12", "A21"}, "12": {"A12", "B12", "a12", "é12"}, "x": {"A"}}
    assert pairs == {(a, b) for a, near in expected.items() for b in near}
    assert {r.orphan_id: r.suggestion_count for r in found.collect()} == {a: len(near) for a, near in expected.items()}


def test_repeated_reconciliation_reads_changed_ranges_only(spark, small, scratch_dir):
    clean = quality.clean_transactions(spark, small)
    loaded = clean.where("transaction_id not like '%7'")
    first = repair.reconcile_again(spark, clean, loaded, scratch_dir)
    again = repair.reconcile_again(spark, clean, loaded, scratch_dir)
    assert as_bag(again.collect()) == as_bag(first.collect())
    assert spark.read.parquet(os.path.join(scratch_dir, "1", "compared_ranges")).count() == 0
    one = sorted(r[0] for r in loaded.select("transaction_id").collect())[10]
    corrected = loaded.withColumn("amount", F.when(F.col("transaction_id") == one, 0.5).otherwise(F.col("amount")))
    changed = repair.reconcile_again(spark, clean, corrected, scratch_dir)
    assert spark.read.parquet(os.path.join(scratch_dir, "2", "compared_ranges")).collect() == [(one[:11],)]
    assert as_bag(changed.collect()) == as_bag(repair.reconcile_again(spark, clean, corrected, scratch_dir + "-new").collect())
    assert as_bag(changed.collect()) != as_bag(first.collect())


def test_publishing_twice_replaces_every_table(spark, small, odd):
    catalog.publish_layers(spark, odd, "published_twice")
    found = catalog.layer_catalog_publish(spark, small, "published_twice").collect()
    again = catalog.layer_catalog_publish(spark, small, "published_twice").collect()
    assert as_bag(found) == as_bag(again) and {r.table_name for r in found} == set(LAYERS)
    month = spark.sql("select count(*) from published_twice.transactions_partitioned where year = 2026 and month = 1")
    clean = quality.clean_transactions(spark, small).where("transaction_date between '2026-01-01' and '2026-01-31'")
    assert month.first()[0] == clean.count() > 0


def test_ids_are_never_broadcast_in_all_their_spellings(spark):
    # made-up ids
    known = spark.createDataFrame([("A1",), ("A2",), ("B77",), (None,), (" ",)], "account_id string")
    txn = spark.createDataFrame([("A3",), ("A3",), ("A1",), (" ",), (None,)], "account_id string")
    unknown = profile.orphan_account_refs(txn, known)
    found = suggest.one_edit_suggestions(unknown, known, "account_id", "transaction_count")
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("account_id", "A3", "A1", 2, 2), ("account_id", "A3", "A2", 2, 2)]
