"""Readers and sinks: text extracts, staging folders, warehouse loads, partitions."""

from __future__ import annotations

import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import as_bag
from tidemark.plans import migration
from tidemark.sources import staging
from tidemark.sources.sinks import read_month, write_partitioned
from tidemark.sources.tables import read_raw, read_raw_csv, table_path


def test_csv_keeps_empty_text_apart_from_null(spark, scratch_dir):
    path = os.path.join(scratch_dir, "customers.csv")
    with open(path, "w", encoding="utf-8") as handle:  # a made-up extract
        handle.write('customer_id,customer_name,city,segment\nC1,Ann,,Basic\nC2,\\N,"Oslo, West",\nC3,Bo\n')
    rows = sorted(read_raw_csv(spark, path, "customers_raw").collect())
    assert rows[0] == ("C1", "Ann", "", "Basic")
    assert rows[1] == ("C2", None, "Oslo, West", "")
    assert rows[2] == ("C3", "Bo", "", "")


def test_inventory_skips_hidden_files_and_recurses(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "sub"))
    os.makedirs(os.path.join(scratch_dir, "_tmp"))
    os.makedirs(os.path.join(scratch_dir, "_year=2024"))
    os.makedirs(os.path.join(scratch_dir, "sub", ".year=2024"))
    hidden = [(".hidden", 1), ("_SUCCESS", 0), ("_tmp/x", 2), ("_year=2024/f", 4), ("sub/.year=2024/f", 4)]
    for name, size in [("a.parquet", 3), ("sub/B.parquet", 5), *hidden]:
        with open(os.path.join(scratch_dir, name), "wb") as handle:
            handle.write(b"x" * size)
    got = sorted(tuple(r) for r in staging.list_staged_files(spark, scratch_dir).collect())
    assert got == [("a.parquet", 3), ("sub/B.parquet", 5)]


def test_schema_inference_merges_files(spark, scratch_dir):
    spark.createDataFrame([(1, "a")], "ID int, Name string").write.parquet(os.path.join(scratch_dir, "p1"))
    spark.createDataFrame([(2.5, "b", True)], "ID double, Name string, extra boolean").write.parquet(
        os.path.join(scratch_dir, "p2")
    )
    got = {r.column_name: (r.type, r.nullable, r.ordinal) for r in staging.infer_staged_schema(spark, scratch_dir).collect()}
    assert got == {"ID": ("double", True, 1), "Name": ("string", True, 2), "extra": ("boolean", True, 3)}


def test_copy_into_matches_names_and_skips_loaded_files(spark, small, scratch_dir):
    stage = os.path.join(scratch_dir, "stage")
    os.makedirs(stage)
    shutil.copy(table_path(small, "warehouse_transactions"), os.path.join(stage, "one.parquet"))
    target = os.path.join(scratch_dir, "target")
    first = staging.copy_into(spark, stage, target).count()
    second = staging.copy_into(spark, stage, target).count()
    staged = spark.read.parquet(table_path(small, "warehouse_transactions"))
    assert first == second == staged.count()
    shutil.copy(table_path(small, "warehouse_transactions"), os.path.join(stage, "two.parquet"))
    loaded = staging.copy_into(spark, stage, target)
    assert loaded.count() == 2 * staged.count()
    assert loaded.columns[:3] == ["transaction_id", "account_id", "transaction_date"]
    assert loaded.where(F.col("amount").isNull()).count() == 2 * staged.where(F.col("AMOUNT").isNull()).count()


def test_copy_into_takes_files_with_odd_names(spark, small, scratch_dir):
    stage, target = os.path.join(scratch_dir, "stage 1"), os.path.join(scratch_dir, "target")
    os.makedirs(os.path.join(stage, "_a=1"))
    names = ["daily load 1.parquet", "50%.parquet", "a+b%20c.parquet", "[x]{y}*.parquet", "ü.parquet", "_a=1/hidden.parquet"]
    for name in names:
        shutil.copy(table_path(small, "warehouse_transactions"), os.path.join(stage, name))
    rows = (len(names) - 1) * spark.read.parquet(table_path(small, "warehouse_transactions")).count()
    assert staging.copy_into(spark, stage, target).count() == rows
    assert staging.copy_into(spark, stage, target).count() == rows
    unlogged = os.path.join(scratch_dir, "unlogged")
    shutil.copytree(target, unlogged, ignore=shutil.ignore_patterns(staging.LOAD_LOG))
    assert staging.copy_into(spark, stage, unlogged).count() == rows


def test_month_read_prunes_partitions(spark, small, scratch_dir):
    from tidemark.plans.quality import clean_transactions

    location = os.path.join(scratch_dir, "by_month")
    written = write_partitioned(clean_transactions(spark, small), location)
    assert any(d.startswith("year=") for d in os.listdir(location))
    assert os.path.isdir(os.path.join(location, "year=2026", "month=1"))
    month = read_month(spark, location, 2026, 1)
    plan = month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(month#" in plan
    assert month.count() == written.where("year = 2026 AND month = 1").count()


def test_partitioned_write_replaces_on_rerun(spark, small, scratch_dir):
    location = os.path.join(scratch_dir, "parts")
    once = as_bag(migration.partitioned_transactions_write(spark, small, location=location).collect())
    twice = as_bag(migration.partitioned_transactions_write(spark, small, location=location).collect())
    assert once == twice
    assert sum(r[2] for r in once) == migration._clean_txn(spark, small, None).count()


def test_raw_scan_prunes_columns(spark, small):
    df = read_raw(spark, small, "transactions_raw").where(F.col("account_id") == "A1").select("amount")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<account_id:string,amount:string>" in plan
    assert "PushedFilters: [IsNotNull(account_id), EqualTo(account_id,A1)]" in plan


def test_typed_csv_reader(spark, scratch_dir):
    from tidemark.sources.tables import read_typed_transactions_csv

    path = os.path.join(scratch_dir, "typed.csv")
    with open(path, "w", encoding="utf-8") as handle:  # a made-up header-less extract
        handle.write("T1,A1,2024-01-05,Deposit,12.345\nT2,A1,2024-01-05,Deposit,n/a\nT3,A1,2024-01-05,Deposit,1e3\n")
    rows = {r.transaction_id: r.amount for r in read_typed_transactions_csv(spark, path).collect()}
    assert str(rows["T1"]) == "12.35" and rows["T2"] is None and str(rows["T3"]) == "1000.00"


def test_typed_csv_readers_keep_empty_text_apart_from_null(spark, scratch_dir):
    from tidemark.sources.tables import read_typed_accounts_csv, read_typed_transactions_csv

    accounts, transactions = os.path.join(scratch_dir, "accounts.csv"), os.path.join(scratch_dir, "transactions.csv")
    with open(accounts, "w", encoding="utf-8") as handle:  # made-up extracts without a header line
        handle.write("A1,,Loan,2.005,\\N\n\\N,C1,,,Active\n")
    with open(transactions, "w", encoding="utf-8") as handle:
        handle.write("T1,,\\N,Deposit,\n")
    found = {r.account_id: tuple(r) for r in read_typed_accounts_csv(spark, accounts).collect()}
    assert found["A1"] == ("A1", "", "Loan", Decimal("2.01"), None)
    assert found[None] == (None, "C1", "", None, "Active")
    assert [tuple(r) for r in read_typed_transactions_csv(spark, transactions).collect()] == [("T1", "", None, "Deposit", None)]


def test_copy_into_recovers_a_load_that_was_not_logged(spark, small, scratch_dir):
    stage = os.path.join(scratch_dir, "stage")
    os.makedirs(stage)
    shutil.copy(table_path(small, "warehouse_transactions"), os.path.join(stage, "one.parquet"))
    target = os.path.join(scratch_dir, "target")
    first = staging.copy_into(spark, stage, target).count()
    log = os.path.join(target, staging.LOAD_LOG)
    entries = spark.read.option("recursiveFileLookup", "true").parquet(log)
    assert entries.where("kind = 'staged'").count() == 1
    # the same committed rows without any log entry, as after a stop between the two writes
    unlogged = os.path.join(scratch_dir, "unlogged")
    shutil.copytree(target, unlogged, ignore=shutil.ignore_patterns(staging.LOAD_LOG))
    assert staging.copy_into(spark, stage, unlogged).count() == first


def test_read_layer_takes_paths_and_catalog_names(spark, small):
    from tidemark.sources.tables import read_layer

    by_path = read_layer(spark, table_path(small, "accounts_raw"))
    by_path.createOrReplaceTempView("accounts_layer")
    assert read_layer(spark, "accounts_layer").count() == by_path.count()
