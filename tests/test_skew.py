"""Skew handling: salted joins give the plain join's answer, hot sets stay bounded,
and results do not depend on how the input is partitioned.

Rows are made up for the tests: one key carries a third of the rows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from tidemark.operators import approx, transactions
from tidemark.operators.keys import ROWS_PER_TASK_CONF, drop_keys, heavy_keys, key_counts, skew_join
from tidemark.schemas import TRANSACTION_COLUMNS


@pytest.fixture()
def skewed(spark):
    rows = [(f"r{i}", "HOT" if i % 3 == 0 else (None if i % 11 == 0 else f"K{i % 50}"), i) for i in range(3000)]
    left = spark.createDataFrame(rows, "row_id string, key string, v int")
    right = spark.createDataFrame(
        [("HOT", "h1"), ("HOT", "h2"), ("K1", "a"), ("K2", "b"), (None, "n")], "key string, payload string"
    )
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, skewed, how):
    left, right = skewed
    hot = heavy_keys(left, "key", rows_per_task=150)
    assert {r.key for r in hot.collect()} == {"HOT", None}
    salted = skew_join(left, right, "key", how, hot)
    plain = left.join(right, "key", how)
    assert as_bag(salted.select(*plain.columns).collect()) == as_bag(plain.collect())


def test_hot_set_is_bounded_by_rows_over_threshold(spark, skewed):
    left, _ = skewed
    for threshold in (50, 200, 1000):
        hot = heavy_keys(left, "key", rows_per_task=threshold).count()
        assert hot <= 3000 // threshold


def test_salting_spreads_a_hot_key_over_partitions(spark, skewed):
    left, right = skewed
    hot = heavy_keys(left, "key", rows_per_task=100)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = skew_join(left, right, "key", "inner", hot).where(F.col("key") == "HOT")
        per_partition = joined.groupBy(F.spark_partition_id().alias("p")).count().collect()
        plain = left.join(right, "key").where(F.col("key") == "HOT")
        plain_partitions = plain.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(plain_partitions) == 1
    assert len(per_partition) > 1


def test_drop_keys_removes_hot_and_cold_repeats(spark, skewed):
    left, _ = skewed
    counts = key_counts(left.select("key"), "key")
    repeated = counts.where(F.col("_rows") > 1)
    kept = drop_keys(left.where(F.col("key").isNotNull()), repeated, "key", heavy_keys(left, "key", rows_per_task=100))
    assert kept.count() == 0  # every non-null key repeats here


def test_session_threshold_drives_default(spark, skewed):
    left, _ = skewed
    spark.conf.set(ROWS_PER_TASK_CONF, "500")
    try:
        assert {r.key for r in heavy_keys(left, "key").collect()} == {"HOT"}
    finally:
        spark.conf.unset(ROWS_PER_TASK_CONF)


def test_clean_layer_does_not_depend_on_partitioning_or_salting(spark, small):
    from tidemark.operators import transactions
    from tidemark.sources.tables import read_raw_tables

    c, a, t = read_raw_tables(spark, small)
    base = as_bag(transactions.clean_transactions(t, a, c).collect())
    spark.conf.set(ROWS_PER_TASK_CONF, "20")  # makes the settlement account and others hot
    try:
        salted = as_bag(transactions.clean_transactions(t.repartition(7), a.repartition(3), c).collect())
        audit = transactions.transaction_rejection_audit(t.repartition(5), a, c).count()
    finally:
        spark.conf.unset(ROWS_PER_TASK_CONF)
    assert salted == base
    assert audit + len(base) == t.count()


def test_heavy_hitters_meet_their_guarantees(spark, skewed):
    left, _ = skewed
    n = left.count()
    exact = {r.key: r["count"] for r in left.groupBy("key").count().collect()}
    got = {r.key: r.estimated_rows for r in approx.heavy_hitters(left.repartition(4), "key", share=0.05).collect()}
    for key, rows in exact.items():
        if rows >= 0.05 * n:
            assert key in got
        if rows < 0.025 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_repeated_id_sets_take_both_paths(spark, small):
    from tidemark.operators import customers, transactions
    from tidemark.sources.tables import read_raw_tables

    c, a, t = read_raw_tables(spark, small)
    broadcast = as_bag(transactions.transaction_rejection_audit(t, a, c).collect())
    clean = as_bag(customers.clean_customers(c).collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # every key set counts as large: shuffle path
    spark.conf.set(ROWS_PER_TASK_CONF, "3")
    try:
        assert as_bag(transactions.transaction_rejection_audit(t, a, c).collect()) == broadcast
        assert as_bag(customers.clean_customers(c).collect()) == clean
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset(ROWS_PER_TASK_CONF)


def test_transactions_meet_only_accounts_that_fail(spark):
    # made-up ids: account A1 and most others are known, one is not, and some texts are missing
    known = spark.range(20000).select(F.format_string("A%d", "id").alias("account_id"))
    ids = ["A1", "A1", "A2", "A19999", "B7", "B7", " ", None]
    rows = [(f"T{i}", account, "2026-01-05", "Deposit", "5.00") for i, account in enumerate(ids)]
    txn = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TRANSACTION_COLUMNS))
    counts = key_counts(txn.select("account_id"), "account_id")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        for rule, size in (
            (lambda n: transactions.quarantine_against_keys(txn, known, account_counts=n), 4),
            (lambda n: transactions.clean_transactions_of_accounts(txn, known, account_counts=n), 4),
        ):
            plain, found = rule(None), rule(counts)
            assert as_bag(found.collect()) == as_bag(plain.collect()) and found.count() == size
            joins = [df._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin") for df in (plain, found)]
            assert joins == [1, 0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
