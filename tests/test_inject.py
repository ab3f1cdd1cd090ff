"""Defect injection hits exact quotas, repeatably, whatever the partitioning."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from conftest import as_bag
from tidemark.operators import inject
from tidemark.plans import injection
from tidemark.sources.tables import read_raw


def _changed(before, after, columns):
    """Rows of ``after`` that differ from ``before`` (as multisets)."""
    return after.select(*columns).exceptAll(before.select(*columns))


def test_quota_formula():
    q = inject.Quota(0.001, 20, 100)
    assert [q.rows(n) for n in (0, 10, 5000, 50_000, 1_000_000)] == [0, 10, 20, 50, 100]


def test_blank_fields_hit_exactly_k_rows(spark, small):
    raw = read_raw(spark, small, "customers_raw")
    out = injection.inject_blank_fields(spark, small)
    k = inject.BLANK_QUOTA.rows(raw.count())
    assert out.count() == raw.count()
    changed = _changed(raw, out, raw.columns)
    assert changed.count() + raw.where(F.col("city") == "").count() >= k
    assert out.where(F.col("city") == "").count() - raw.where(F.col("city") == "").count() <= k


def test_same_seed_same_choice_any_partitioning(spark, small):
    df = inject.with_row_key(read_raw(spark, small, "transactions_raw"))
    a = inject.inject_bad_values(df, "amount", inject.BAD_AMOUNTS, 30, seed=7)
    b = inject.inject_bad_values(df.repartition(5), "amount", inject.BAD_AMOUNTS, 30, seed=7)
    c = inject.inject_bad_values(df, "amount", inject.BAD_AMOUNTS, 30, seed=8)
    assert as_bag(a.collect()) == as_bag(b.collect())
    assert as_bag(a.collect()) != as_bag(c.collect())
    hits = a.join(df.select(inject.ROW_KEY, F.col("amount").alias("_old")), inject.ROW_KEY)
    assert hits.where(F.col("amount") != F.col("_old")).count() <= 30
    assert hits.where(F.col("amount").isin(*inject.BAD_AMOUNTS) & ~F.col("_old").isin(*inject.BAD_AMOUNTS)).count() <= 30


def test_duplicates_law(spark, small):
    raw = read_raw(spark, small, "transactions_raw")
    out = injection.inject_duplicate_rows(spark, small)
    k = inject.DUPLICATE_QUOTA.rows(raw.count())
    assert out.count() == raw.count() + k
    assert out.exceptAll(raw).count() == k
    assert raw.exceptAll(out).count() == 0


def test_future_dates_stay_in_range(spark, small):
    raw = inject.with_row_key(read_raw(spark, small, "transactions_raw"))
    as_of = dt.date(2026, 6, 30)
    out = inject.inject_future_dates(raw, as_of, 25, seed=42)
    moved = out.join(raw.select(inject.ROW_KEY, F.col("transaction_date").alias("_old")), inject.ROW_KEY).where(
        F.col("transaction_date") != F.col("_old")
    )
    dates = [dt.date.fromisoformat(r.transaction_date) for r in moved.collect()]
    assert 0 < len(dates) <= 25
    assert all(as_of + dt.timedelta(days=31) <= d <= as_of + dt.timedelta(days=395) for d in dates)


def test_conflicting_customers(spark, small):
    raw = read_raw(spark, small, "customers_raw")
    out = injection.inject_conflicting_customers(spark, small)
    k = inject.CONFLICT_QUOTA.rows(raw.count())
    extra = out.exceptAll(raw).collect()
    assert len(extra) == k == out.count() - raw.count()
    ids = {r.customer_id for r in raw.collect()}
    for r in extra:
        assert r.customer_id in ids and r.customer_name.endswith(" UPDATED")
        assert r.segment in ("Basic", "Premium") and r.city not in (None, "")


def test_orphans_point_nowhere(spark, small):
    df = inject.with_row_key(read_raw(spark, small, "transactions_raw"))
    k = inject.ACCOUNT_ORPHAN_QUOTA.rows(df.count())
    chosen = inject.mark_rows(df, k, 42, "orphan_account_id").where("_hit").select(inject.ROW_KEY)
    out = inject.inject_orphans(df, "account_id", inject.ORPHAN_ACCOUNT, k, 42)
    hit = out.join(chosen, inject.ROW_KEY, "left_semi")
    assert hit.count() == k
    assert hit.where(F.col("account_id") == inject.ORPHAN_ACCOUNT).count() == k
    untouched = out.join(chosen, inject.ROW_KEY, "left_anti")
    assert as_bag(untouched.collect()) == as_bag(df.join(chosen, inject.ROW_KEY, "left_anti").collect())


def test_run_writes_tables_and_manifest(spark, small, scratch_dir):
    manifest = injection.defect_injection_run(spark, small, location=scratch_dir)
    rows = {(r.entity, r.issue): r.row_count for r in manifest.collect()}
    assert len(rows) == 15
    stored = spark.read.parquet(os.path.join(scratch_dir, "transactions_raw"))
    assert stored.count() == rows[("transactions", "output_rows")]
    document = json.loads(spark.read.text(os.path.join(scratch_dir, "manifest.json")).first().value)
    assert document["seed"] == 42 and len(document["issues"]) == 15
    again = injection.defect_injection_run(spark, small, location=os.path.join(scratch_dir, "again"))
    assert as_bag(spark.read.parquet(os.path.join(scratch_dir, "again", "transactions_raw")).collect()) == as_bag(
        stored.collect()
    )
    assert as_bag(again.collect()) == as_bag(manifest.collect())


def test_steps_of_a_chain_read_the_rows_once(spark):
    df = inject.with_row_key(spark.createDataFrame([("C1", "Paris"), ("C1", "Paris"), ("C2", None)], "id string, city string"))
    out = df
    for issue in "abcde":
        out = inject.inject_blanks(out, "city", 1, issue=issue, keys=df.select(inject.ROW_KEY))
    # the rows themselves, and their keys for each of the five choices
    assert out._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 6


def test_run_hits_the_same_rows_as_steps_over_whole_tables(spark, small, scratch_dir):
    # made-up accounts: one row comes 3,000 times, others have nulls or empty texts
    rows = [("A1", "C1", "Savings", "5.00", "Active")] * 3000
    rows += [(f"A{i}", None if i % 3 else "", None, str(i), "Active") for i in range(2, 40)] + [(None,) * 5] * 2
    source, target = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    raw = spark.createDataFrame(rows, read_raw(spark, small, "accounts_raw").schema)
    raw.write.parquet(os.path.join(source, "accounts_raw.parquet"))
    read_raw(spark, small, "customers_raw").limit(0).write.parquet(os.path.join(source, "customers_raw.parquet"))
    read_raw(spark, small, "transactions_raw").write.parquet(os.path.join(source, "transactions_raw.parquet"))
    injection.defect_injection_run(spark, source, location=target)

    n = len(rows)
    expected = inject.with_row_key(raw)
    expected = inject.inject_blanks(expected, "customer_id", inject.BLANK_QUOTA.rows(n), issue="missing_customer_id")
    k = inject.BAD_BALANCE_QUOTA.rows(n)
    expected = inject.inject_bad_values(expected, "balance", inject.BAD_BALANCES, k, issue="invalid_balance")
    k = inject.CUSTOMER_ORPHAN_QUOTA.rows(n)
    expected = inject.inject_orphans(
        expected, "customer_id", inject.ORPHAN_CUSTOMER, k, issue="orphan_customer_reference"
    )
    stored = spark.read.parquet(os.path.join(target, "accounts_raw"))
    assert as_bag(stored.collect()) == as_bag(expected.drop(inject.ROW_KEY).collect())
    assert spark.read.parquet(os.path.join(target, "customers_raw")).count() == 0
