"""Copies of the extracts in which nobody can be recognised, but every defect and every link is as before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import not_blank

MASKED = ("customer_id", "account_id", "transaction_id", "customer_name")


def stand_in(column: str, secret: str) -> Column:
    """The text between white space at both ends as a keyed digest; the white space, NULL and empty text stay.

    Equal texts of one column get equal stand-ins. The key goes in twice, around an inner digest,
    so a stand-in can neither be computed nor extended without it.
    """
    c, key = F.col(column), F.lit(secret)
    text = F.regexp_replace(c, r"^\s+|\s+\z", "")
    inner = F.sha2(F.concat_ws("\0", key, F.lit(column), text), 256)
    digest = F.left(F.sha2(F.concat_ws("\0", key, inner), 256), F.lit(32))
    before, after = F.regexp_extract(c, r"^\s*", 0), F.regexp_extract(c, r"\s*\z", 0)
    return F.when(text != "", F.concat(before, digest, after)).otherwise(c)


def masked(extract: DataFrame, secret: str) -> DataFrame:
    """``extract`` with stand-ins in its id and name columns."""
    return extract.select(*[stand_in(c, secret).alias(c) if c in MASKED else F.col(c) for c in extract.columns])


def linked_rows(customers: DataFrame, accounts: DataFrame, txn: DataFrame) -> DataFrame:
    """Every customer row with ``account_rows`` under its id and ``transaction_rows`` on those accounts, each counted once."""
    held = accounts.where(not_blank("customer_id"))
    owned = held.groupBy("customer_id").agg(F.count(F.lit(1)).alias("account_rows"))
    used = txn.where(not_blank("account_id")).groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    active = held.select("customer_id", "account_id").distinct().join(used, "account_id")
    active = active.groupBy("customer_id").agg(F.sum("n").alias("transaction_rows"))
    found = customers.join(owned, "customer_id", "left").join(active, "customer_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("account_rows", "transaction_rows")]
    return found.select(*customers.columns, *counts)
