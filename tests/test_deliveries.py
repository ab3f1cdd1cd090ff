"""Clean layers brought up to date by deliveries equal those made from all extracts at once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import as_bag
from tidemark.plans import deliveries, quality
from tidemark.schemas import RAW_SCHEMAS
from tidemark.sources.tables import read_raw_tables

CLEAN = {"customers": quality.clean_customers, "accounts": quality.clean_accounts, "transactions": quality.clean_transactions}


@pytest.fixture(scope="module")
def parts(spark, odd):
    """The extracts dealt into three deliveries, so that repeated ids and owners arrive apart."""
    tables = read_raw_tables(spark, odd)
    return [tuple(t.where(F.pmod(F.xxhash64(*t.columns), F.lit(3)) == i) for t in tables) for i in range(3)]


def test_layers_follow_the_deliveries(spark, odd, parts, scratch_dir):
    found: dict[str, list] = {name: [] for name in CLEAN}
    for i, part in enumerate(parts):
        before = {name: deliveries.clean_layer(spark, scratch_dir, name).count() for name in CLEAN}
        changes = deliveries.apply_delivery(spark, scratch_dir, f"part {i}", part).collect()
        for name in CLEAN:
            signed = sum(r.row_count * (1 if r.change == "added" else -1) for r in changes if r.layer == name)
            assert deliveries.clean_layer(spark, scratch_dir, name).count() == before[name] + signed
            found[name] += [r.change for r in changes if r.layer == name]
    for name, job in CLEAN.items():
        assert "removed" in found[name] and "added" in found[name]
        assert as_bag(deliveries.clean_layer(spark, scratch_dir, name).collect()) == as_bag(job(spark, odd).collect())
    assert deliveries.apply_delivery(spark, scratch_dir, "part 2", parts[2]).count() == 0
    assert sorted(os.listdir(scratch_dir)) == ["0", "1", "2"]


def test_a_delivery_that_stopped_is_done_again(spark, parts, scratch_dir):
    deliveries.apply_delivery(spark, scratch_dir, "a", parts[0])
    once = as_bag(deliveries.apply_delivery(spark, scratch_dir, "b", parts[1]).collect())
    os.rename(os.path.join(scratch_dir, "1", "changes"), os.path.join(scratch_dir, "1", "unfinished"))
    assert as_bag(deliveries.apply_delivery(spark, scratch_dir, "b", parts[1]).collect()) == once


def test_the_first_delivery_is_cleaned_without_comparing(spark, parts, scratch_dir):
    changes = deliveries.apply_delivery(spark, scratch_dir, "a", parts[0]).collect()
    raw = {"customers_raw", "accounts_raw", "transactions_raw"}
    assert set(os.listdir(os.path.join(scratch_dir, "0"))) == raw | {f"{name}_clean" for name in CLEAN} | {"name", "changes"}
    for name in CLEAN:
        added = [r for r in changes if r.layer == name]
        assert {r.change for r in added} == {"added"}
        assert sum(r.row_count for r in added) == deliveries.clean_layer(spark, scratch_dir, name).count()


def test_a_transaction_sent_again_by_another_account_is_withdrawn(spark, scratch_dir):
    def delivery(customers, accounts, txn):
        rows = zip((customers, accounts, txn), RAW_SCHEMAS.values(), strict=True)
        return tuple(spark.createDataFrame(found, schema) for found, schema in rows)

    def txn(i, account):
        return (i, account, "2026-01-02", "Deposit", "5")

    people = [("c1", "Ann", "Bern", "RETAIL"), ("c2", "Bo", "Bern", "RETAIL")]
    owned = [("a1", "c1", "SAVINGS", "1", "ACTIVE"), ("a2", "c2", "SAVINGS", "1", "ACTIVE")]
    first = delivery(people[:1], owned, [txn("t1", "a1"), txn("t2", "a1"), txn("t3", "a2"), txn("t2", "a2"), txn("t4", "a1")])
    second = delivery(people[1:], [], [txn("t1", "a2"), txn("t5", "a2"), txn("t5", "a2")])
    deliveries.apply_delivery(spark, scratch_dir, "first", first)
    found = deliveries.apply_delivery(spark, scratch_dir, "second", second).where("layer = 'transactions'").collect()
    assert {(r.record_id, r.change, r.row_count) for r in found} == {("t1", "removed", 1), ("t3", "added", 1)}
