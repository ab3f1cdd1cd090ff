"""Jobs that mend what cleaning rejects, show what it costs, and find where a layer and its copy differ."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import accounts, causes, corrections, customers, digests, mart, suggest, transactions
from tidemark.plans.migration import AsOf, build_clean_layers, committed, store_clean_layers
from tidemark.schemas import RAW_TRANSACTIONS, TRANSACTION_COLUMNS
from tidemark.session import run_folder
from tidemark.sources.sinks import append_table, replace_table
from tidemark.sources.tables import read_raw_tables, read_warehouse


def rejected_transaction_reprocessing(
    spark: SparkSession, folder: str, as_of: AsOf = None, location: str | None = None
) -> DataFrame:
    """Correct badly written rejected transactions, add them to the stored clean layer, and return them.

    Under ``location`` lie the clean layers, ``corrected`` (with the received values, for audit) and
    ``still_rejected`` (with its reasons). Clean layers that are there already are kept. Only
    transactions that the clean layer lacks are added, so a repeated or resumed job adds nothing twice.
    """
    root = location or run_folder(spark, "rejected_transaction_reprocessing")
    c, a, t = read_raw_tables(spark, folder)
    clean = build_clean_layers(spark, c, a, t, root, as_of, resume=True)
    rejected = replace_table(transactions.judge_rejected(t, a, c, as_of), os.path.join(root, "rejected"))
    corrected = replace_table(
        corrections.correct_rejected(rejected, clean["accounts_clean"], as_of), os.path.join(root, "corrected")
    )
    recovered = corrected.select(*TRANSACTION_COLUMNS)
    failing = corrections.missing_from(rejected.where("transaction_id is not null"), corrected)
    failing = failing.unionByName(rejected.where("transaction_id is null"))
    replace_table(failing.select(*RAW_TRANSACTIONS.names, "rejection_reason"), os.path.join(root, "still_rejected"))
    layer = os.path.join(root, "transactions_clean")
    append_table(corrections.missing_from(recovered, clean["transactions_clean"]), layer)
    return recovered


def rejection_root_causes(spark: SparkSession, folder: str, as_of: AsOf = None) -> DataFrame:
    """How many transactions and how much money each original defect costs."""
    c, a, t = read_raw_tables(spark, folder)
    return causes.rejection_root_causes(
        transactions.transaction_rejection_audit(t, a, c, as_of),
        accounts.account_rejection_audit(a, c),
        customers.customer_rejection_audit(c),
    )


def orphan_key_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """For each unknown account or customer id, the existing ones that differ by one typing slip."""
    return suggest.orphan_key_suggestions(*read_raw_tables(spark, folder))


def reconcile_again(spark: SparkSession, source: DataFrame, target: DataFrame, state: str) -> DataFrame:
    """Where two transaction layers differ, by month and id range, looking only at what changed since the last run.

    Each run stores its digests and findings in a new numbered folder under ``state``. Single
    transactions are compared only in id ranges that changed since the last complete run and whose digests differ.
    """
    run = 0
    while committed(spark, os.path.join(state, str(run), "differences")):
        run += 1
    now, before = os.path.join(state, str(run)), os.path.join(state, str(run - 1))
    found = replace_table(digests.layer_digests(source, target), os.path.join(now, "digests"))
    ranges, kept = digests.unequal_ranges(found), None
    if run:
        changed = digests.changed_ranges(found, spark.read.parquet(os.path.join(before, "digests")))
        changed = replace_table(changed, os.path.join(now, "changed_ranges"))
        ranges = ranges.join(changed, "id_range", "left_semi")
        kept = spark.read.parquet(os.path.join(before, "differences")).join(changed, "id_range", "left_anti")
    ranges = replace_table(ranges, os.path.join(now, "compared_ranges"))
    differences = digests.differences_in(source, target, ranges)
    differences = differences.unionByName(kept) if kept is not None else differences
    return replace_table(differences, os.path.join(now, "differences"))


def incremental_reconciliation(
    spark: SparkSession, folder: str, as_of: AsOf = None, state: str | None = None
) -> DataFrame:
    """Months and id ranges in which the clean transactions and the warehouse copy differ."""
    root = run_folder(spark, "incremental_reconciliation")
    clean = store_clean_layers(spark, *read_raw_tables(spark, folder), root, as_of)["transactions_clean"]
    loaded = mart.lower_columns(read_warehouse(spark, folder))
    return reconcile_again(spark, clean, loaded, state or os.path.join(root, "state"))
