"""Laws that hold on any input: row balance, integration, report totals, reruns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import as_bag
from tidemark.operators import accounts, customers, mart, reports, transactions
from tidemark.plans import migration
from tidemark.sources.tables import read_raw_tables, read_warehouse


def test_raw_equals_clean_plus_rejected(spark, odd):
    c, a, t = read_raw_tables(spark, odd)
    assert customers.clean_customers(c).count() + customers.customer_rejection_audit(c).count() == c.count()
    assert accounts.clean_accounts(a, c).count() + accounts.account_rejection_audit(a, c).count() == a.count()
    rejected = transactions.transaction_rejection_audit(t, a, c)
    assert transactions.clean_transactions(t, a, c).count() + rejected.count() == t.count()
    assert rejected.where(F.col("rejection_reason").isNull()).count() == 0


def test_quarantine_is_part_of_the_audit(spark, odd):
    c, a, t = read_raw_tables(spark, odd)
    q = transactions.quarantine_transactions(t, a).withColumnRenamed("quarantine_reason", "reason")
    audit = transactions.transaction_rejection_audit(t, a, c).withColumnRenamed("rejection_reason", "reason")
    assert q.exceptAll(audit).count() == 0


def test_grouped_totals_add_up_to_the_summary(spark, odd):
    m = mart.mart_from_warehouse(read_warehouse(spark, odd))
    overall = reports.overall_summary(m).first()
    for df in (reports.summary_by_type(m), reports.daily_trend(m), reports.category_totals(m)):
        total = df.agg(F.sum("transaction_count"), F.sum("total_amount")).first()
        assert total[0] == overall.total_transactions
        assert round(total[1], 2) == round(overall.total_transaction_amount, 2)
    flow = reports.monthly_net_flow(m).collect()
    for row in flow:
        assert round(row.credit_amount - row.debit_amount, 2) == round(row.net_amount, 2)


def test_rerunning_a_stored_layer_replaces_it(spark, small, scratch_dir):
    first = as_bag(migration.raw_extract_load(spark, small, scratch_dir).collect())
    second = as_bag(migration.raw_extract_load(spark, small, scratch_dir).collect())
    assert first == second
    stored = spark.read.parquet(os.path.join(scratch_dir, "transactions_raw"))
    assert stored.count() == read_raw_tables(spark, small)[2].count()
    assert stored.where(F.col("amount") == "").count() == read_raw_tables(spark, small)[2].where(F.col("amount") == "").count()


def test_end_to_end_resumes_with_the_same_counts(spark, small, scratch_dir):
    full = as_bag(migration.migration_end_to_end(spark, small, location=scratch_dir).collect())
    # a stop after the clean stage: later layers lost their commit marker
    for layer in ("transactions_partitioned", "integrated", "mart"):
        os.remove(os.path.join(scratch_dir, layer, "_SUCCESS"))
    resumed = as_bag(migration.migration_end_to_end(spark, small, location=scratch_dir).collect())
    assert resumed == full
    counts = dict(full)
    assert counts["transactions_partitioned"] == counts["transactions_clean"]
    assert counts["mart"] == counts["integrated"] >= counts["transactions_clean"]


def test_merge_is_idempotent(spark, small, scratch_dir):
    from tidemark.plans import warehouse

    merged = warehouse.warehouse_merge_load(spark, small, location=scratch_dir)
    assert merged.count() == merged.select("transaction_id").distinct().count()
    again = warehouse.warehouse_merge_load(spark, small, location=scratch_dir)
    assert again.inputFiles() != merged.inputFiles()
    assert as_bag(again.collect()) == as_bag(merged.collect())


def test_reconciliation_by_month_adds_up(spark, small):
    from tidemark.operators import reconcile

    c, a, t = read_raw_tables(spark, small)
    source = transactions.clean_transactions(t, a, c).withColumn("ym", F.date_format("transaction_date", "yyyy-MM"))
    target = mart.lower_columns(read_warehouse(spark, small)).withColumn("ym", F.date_format("transaction_date", "yyyy-MM"))
    per_month = reconcile.reconcile_totals(source, target, by=("ym",))
    overall = {r.metric: r for r in reconcile.reconcile_totals(source, target).collect()}
    rows = per_month.where("metric = 'row_count'").agg(F.sum("source_value"), F.sum("target_value")).first()
    assert rows[0] == overall["row_count"].source_value and rows[1] == overall["row_count"].target_value
    assert per_month.where(F.col("matches").isNull()).count() == 0


def test_reports_do_not_depend_on_partitioning(spark, odd):
    loaded = read_warehouse(spark, odd)
    for report in (reports.top_customers, reports.monthly_net_flow, reports.segment_summary, reports.category_analysis):
        one = report(mart.mart_from_warehouse(loaded)) if report is not reports.segment_summary else report(mart.lower_columns(loaded))
        many_input = loaded.repartition(7, "ACCOUNT_ID")
        many = (
            report(mart.mart_from_warehouse(many_input))
            if report is not reports.segment_summary
            else report(mart.lower_columns(many_input))
        )
        assert as_bag(one.collect()) == as_bag(many.collect())
