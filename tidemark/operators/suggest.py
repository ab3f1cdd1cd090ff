"""Existing ids that differ from an unknown one by a single typing slip.

Two ids one edit apart are equal once the differing character is taken out. So every id is filed
under what it looks like without each of its characters, and near ids meet in an equi-join
instead of being compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import not_blank
from tidemark.functions import sqltext as q
from tidemark.operators import profile


def _filed_under(text: str, extra: str, missing: str) -> Column:
    """``text`` whole, and without each character: at that place, for a replaced one, or at any, for one too many.

    An id with a character too many (``extra``) is to meet one that lacks it (``missing``).
    """
    c = F.col(text)
    places = F.when(F.length(c) > 0, F.sequence(F.lit(1), F.length(c))).otherwise(F.array().cast("array<int>"))

    def without(kind: Column) -> Column:
        return F.transform(
            places, lambda i: F.concat_ws(":", kind(i), F.concat(F.substring(c, 1, i - 1), F.substring(c, i + 1, F.length(c))))
        )

    replaced = without(lambda i: i.cast("string"))
    longer = without(lambda i: F.lit(extra))
    return F.array_distinct(F.concat(replaced, longer, F.array(F.concat_ws(":", F.lit(missing), c))))


def one_edit_suggestions(unknown: DataFrame, known: DataFrame, key: str, count: str) -> DataFrame:
    """(key_column, orphan_id, suggested_id, reference_count, suggestion_count) for all pairs one edit apart.

    ``unknown`` has each ``key`` once, with its references in ``count``; none of them is in ``known``.
    Characters are code points; case, accents and spaces count.
    """
    left = unknown.select(F.col(key).alias("orphan_id"), F.col(count).alias("reference_count"))
    left = left.withColumn("_near", F.explode(_filed_under("orphan_id", "x", "y")))
    right = known.select(F.col(key).alias("suggested_id")).where(not_blank("suggested_id")).distinct()
    right = right.withColumn("_near", F.explode(_filed_under("suggested_id", "y", "x")))
    # an id is filed some 25 times, which Spark's estimate of the table leaves out: it must not be broadcast
    pairs = left.join(right.hint("merge"), "_near").drop("_near").distinct()
    found = F.count(F.lit(1)).over(Window.partitionBy("orphan_id"))
    return pairs.select(F.lit(key).alias("key_column"), "orphan_id", "suggested_id", "reference_count", found.alias("suggestion_count"))


def orphan_key_suggestions(raw_customers: DataFrame, raw_accounts: DataFrame, raw_txn: DataFrame) -> DataFrame:
    """Suggestions for account ids of transactions and customer ids of accounts that don't exist."""
    accounts = profile.orphan_account_refs(raw_txn, raw_accounts)
    owners = profile.orphan_customer_refs(raw_accounts, raw_customers)
    return one_edit_suggestions(accounts, raw_accounts, "account_id", "transaction_count").unionByName(
        one_edit_suggestions(owners, raw_customers, "customer_id", "account_count")
    )


# Reference statement (DuckDB) over the raw extracts, used by tests.


def _suggestions_sql(key: str, child: str, parent: str) -> str:
    return f"""
    SELECT '{key}' AS key_column, o.{key} AS orphan_id, k.{key} AS suggested_id, o.n AS reference_count,
           COUNT(*) OVER (PARTITION BY o.{key}) AS suggestion_count
    FROM (SELECT {key}, COUNT(*) AS n FROM {child}
          WHERE {q.filled(key)} AND {key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL) GROUP BY {key}) o
    JOIN (SELECT DISTINCT {key} FROM {parent} WHERE {q.filled(key)}) k
      ON abs(length(o.{key}) - length(k.{key})) <= 1 AND levenshtein(o.{key}, k.{key}) = 1"""


ORPHAN_KEY_SUGGESTIONS_SQL = (
    _suggestions_sql("account_id", "transactions_raw", "accounts_raw")
    + "\n    UNION ALL"
    + _suggestions_sql("customer_id", "accounts_raw", "customers_raw")
)
