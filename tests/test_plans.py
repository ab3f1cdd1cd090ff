"""Plan shape: built-in expressions only, bounded top-k, no Cartesian products."""

from __future__ import annotations

import pytest

from tidemark.plans import migration, quality, warehouse

HOT_PATH = {
    "clean_transactions": quality.clean_transactions,
    "transaction_rejection_audit": quality.transaction_rejection_audit,
    "quarantine_transactions": quality.quarantine_transactions,
    "raw_quality_profile": quality.raw_quality_profile,
    "reconcile_stage_rows": warehouse.reconcile_stage_rows,
    "top_customers": warehouse.top_customers,
    "monthly_analysis": warehouse.monthly_analysis,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(HOT_PATH))
def test_no_python_and_no_cartesian_product(spark, small, name):
    text = plan_text(HOT_PATH[name](spark, small))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text, forbidden


@pytest.mark.parametrize("job", [warehouse.top_customers, warehouse.largest_transactions, warehouse.high_value_transactions])
def test_top_k_is_a_bounded_heap(spark, small, job):
    assert "TakeOrderedAndProject" in plan_text(job(spark, small))


def test_reports_aggregate_map_side(spark, small):
    text = plan_text(warehouse.segment_summary(spark, small))
    assert text.count("HashAggregate") >= 2  # partial + final


def test_integration_broadcasts_small_parents_and_salts_large_ones(spark, small):
    root = spark.conf.get("spark.checkpoint.dir") + "/plan-check"
    small_plan = plan_text(migration.integrated_from_raw(spark, small, root))
    assert "BroadcastHashJoin" in small_plan and "_salt" not in small_plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = migration.integrated_from_raw(spark, small, root + "-large")
        large_plan = df._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "_salt" in large_plan and "xxhash64" in large_plan
