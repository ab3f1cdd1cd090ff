"""Keeping the clean layers up to date as further deliveries of the extracts arrive.

A delivery can make rows untrusted that were clean before: a customer sent again drops out, and
takes accounts and transactions along. So each delivery names the ids that it may have changed,
parents first, and only their rows are judged again, over everything received so far. The first
delivery has nothing to compare with, so its rows are simply cleaned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import accounts, customers, transactions
from tidemark.operators.keys import heavy_keys, keep_keys, sized_join
from tidemark.plans.migration import RAW_TABLES, AsOf, committed
from tidemark.schemas import CLEAN_ACCOUNTS, CLEAN_CUSTOMERS, CLEAN_TRANSACTIONS
from tidemark.sources.sinks import replace_table

LAYERS = {"customers": CLEAN_CUSTOMERS, "accounts": CLEAN_ACCOUNTS, "transactions": CLEAN_TRANSACTIONS}
CHANGES = "layer string, record_id string, change string, row_count long"


def _having(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    return keep_keys(df, keys, key, heavy_keys(df, key))


def _ids(df: DataFrame, key: str) -> DataFrame:
    return df.select(key).where(F.col(key).isNotNull()).distinct()


def _flipped(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Ids that only one of two tables has."""
    first, second = _ids(before, key), _ids(after, key)
    return first.join(second, key, "left_anti").union(second.join(first, key, "left_anti"))


def _changes(before: DataFrame, after: DataFrame, layer: str, key: str) -> DataFrame:
    """Rows of one id that were added or removed; equal rows cancel out one by one."""
    columns = before.columns
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    left = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed")
    return left.groupBy(F.lit(layer).alias("layer"), F.col(key).alias("record_id"), change.alias("change")).agg(
        F.sum(F.abs("_n")).alias("row_count")
    )


def clean_layer(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest complete version of a clean layer (``customers``, ``accounts`` or ``transactions``) under ``root``."""
    version = _versions(spark, root) - 1
    if version < 0:
        return spark.createDataFrame([], LAYERS[name])
    return spark.read.schema(LAYERS[name]).parquet(os.path.join(root, str(version), f"{name}_clean"))


def _versions(spark: SparkSession, root: str) -> int:
    count = 0
    while committed(spark, os.path.join(root, str(count), "changes")):
        count += 1
    return count


def apply_delivery(
    spark: SparkSession, root: str, name: str, delivery: tuple[DataFrame, DataFrame, DataFrame], as_of: AsOf = None
) -> DataFrame:
    """Add a ``delivery`` (customers, accounts, transactions) to the layers under ``root`` and list what changed.

    Each delivery makes a numbered version with its raw rows, the clean layers and the changes. A
    delivery whose ``name`` is there already changes nothing. One that stopped half-way is done again.
    """
    count = _versions(spark, root)
    done = [os.path.join(root, str(i)) for i in range(count)]
    if done and not spark.read.text([os.path.join(path, "name") for path in done]).where(F.col("value") == name).isEmpty():
        return spark.createDataFrame([], CHANGES)
    now = os.path.join(root, str(count))
    spark.range(1).select(F.lit(name).alias("value")).write.mode("overwrite").text(os.path.join(now, "name"))
    new = [replace_table(rows, os.path.join(now, table)) for table, rows in zip(RAW_TABLES, delivery, strict=True)]
    changes = _update(spark, root, done, now, new, as_of) if done else _first_layers(now, new, as_of)
    return replace_table(changes, os.path.join(now, "changes"))


def _first_layers(now: str, new: list[DataFrame], as_of: AsOf) -> DataFrame:
    """Store the clean layers of the first delivery; every row of theirs is an added one."""
    new_customers, new_accounts, new_txn = new

    def store(layer: str, rows: DataFrame) -> DataFrame:
        return replace_table(rows, os.path.join(now, f"{layer}_clean"))

    clean_customers = store("customers", customers.clean_customers(new_customers))
    clean_accounts = store("accounts", accounts.clean_accounts_of_owners(new_accounts, clean_customers))
    clean_txn = store("transactions", transactions.clean_transactions_of_accounts(new_txn, clean_accounts, as_of))
    added = [
        rows.groupBy(F.lit(layer).alias("layer"), F.col(key).alias("record_id"), F.lit("added").alias("change")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        for layer, key, rows in (
            ("customers", "customer_id", clean_customers),
            ("accounts", "account_id", clean_accounts),
            ("transactions", "transaction_id", clean_txn),
        )
    ]
    return added[0].unionByName(added[1]).unionByName(added[2])


def _update(spark: SparkSession, root: str, done: list[str], now: str, new: list[DataFrame], as_of: AsOf) -> DataFrame:
    """Store the clean layers with the rows that a further delivery touches judged again; what changed."""
    new_customers, new_accounts, new_txn = new
    old_customers, old_accounts, old_txn = (
        spark.read.schema(rows.schema).parquet(*[os.path.join(path, table) for path in done])
        for table, rows in zip(RAW_TABLES, new, strict=True)
    )
    raw_customers, raw_accounts = old_customers.unionByName(new_customers), old_accounts.unionByName(new_accounts)
    old = {layer: clean_layer(spark, root, layer) for layer in LAYERS}

    def store(rows: DataFrame, name: str) -> DataFrame:
        return replace_table(rows, os.path.join(now, name))

    def update(layer: str, touched: DataFrame, key: str, fresh: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Put ``fresh`` in place of the rows with ``touched`` keys; the old, the new and all rows."""
        fresh = store(fresh, f"{layer}_judged")

        def matched(how: str) -> DataFrame:
            # ids of clean customers and transactions are unique, but one owner may have very many accounts
            if layer == "accounts":
                return sized_join(old[layer], touched, key, how, heavy_keys(old[layer], key))
            return old[layer].join(touched, key, how)

        clean = matched("left_anti").unionByName(fresh)
        return matched("left_semi"), fresh, store(clean, f"{layer}_clean")

    ids = store(_ids(new_customers, "customer_id"), "touched_customers")
    before, after, clean = update("customers", ids, "customer_id", customers.clean_customers(_having(raw_customers, ids, "customer_id")))
    changes = _changes(before, after, "customers", "customer_id")

    owners = _flipped(before, after, "customer_id").union(_ids(new_accounts, "customer_id")).distinct()
    owners = store(owners, "touched_owners")
    judged = accounts.clean_accounts_of_owners(_having(raw_accounts, owners, "customer_id"), clean)
    before, after, clean = update("accounts", owners, "customer_id", judged)
    changes = changes.unionByName(_changes(before, after, "accounts", "account_id"))

    # an account id may stay clean by another owner's row
    seen = _ids(before.unionByName(after), "account_id")
    moved = _flipped(_having(old["accounts"], seen, "account_id"), _having(clean, seen, "account_id"), "account_id")
    # Other rows with the id of one of these are repeats, which are never clean, so they need no judging.
    touched = store(_having(old_txn, moved, "account_id"), "moved_transactions").unionByName(new_txn)
    ids = store(_ids(touched, "transaction_id"), "touched_transactions")
    judged = transactions.clean_transactions_of_accounts(touched, clean, as_of, received=old_txn.unionByName(new_txn))
    before, after, _ = update("transactions", ids, "transaction_id", judged)
    return changes.unionByName(_changes(before, after, "transactions", "transaction_id"))
