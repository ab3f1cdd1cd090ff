"""Splitting documents into shards of nearly equal bytes, equal texts together.

Texts fall into 16,384 groups by hash; a group is never divided. A group larger than an
even share gets a shard of its own. The others are put in some order and cut into
contiguous runs: a binary search finds the smallest capacity for which filling one shard
after the other suffices, and the cuts are then placed as near to even as that capacity
allows. Of ``ORDERS`` random orders, the one with the most even shards is taken. The search reads one number per group, so its input has the same small size for
any corpus; documents themselves are grouped, placed and numbered by Spark.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate, pairwise
from random import Random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored

SHARDS = 16
GROUPS = 1 << 14
CELLS = 1 << 10
ORDERS = 64


def smallest_capacity(ends: list[int], shards: int) -> int:
    """The least capacity with which groups fill at most ``shards`` shards in order.

    ``ends`` are the running totals of the groups' sizes.
    """

    def suffices(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            place = bisect_right(ends, at + capacity)
            if place == len(ends):
                return True
            at = ends[place - 1] if place else 0
        return False

    low, high = 0, ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if suffices(middle) else (middle + 1, high)
    return low


def cut_evenly(ends: list[int], shards: int) -> list[int]:
    """How many groups lie before each of the ``shards - 1`` cuts.

    No shard exceeds the smallest capacity. Going backwards gives the earliest place for
    each cut that leaves the rest feasible; going forwards, each cut takes the place
    nearest to an even share of what is left.
    """
    capacity = smallest_capacity(ends, shards)
    starts = [0, *ends]
    earliest = [ends[-1]]
    for _ in range(shards - 1):
        earliest.append(starts[bisect_left(starts, earliest[-1] - capacity)])
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        first = bisect_left(starts, max(at, earliest[left - 1]))
        last = bisect_right(starts, at + capacity) - 1
        even = at + (ends[-1] - at) / left
        near = bisect_left(starts, even)
        best = min((max(first, min(last, place)) for place in (near - 1, near)), key=lambda p: abs(starts[p] - even))
        cuts.append(best)
        at = starts[best]
    return cuts


def place_groups(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each group. Groups too large to share one come first, each in a shard of its own."""
    rest, placed = dict(sorted(sizes.items())), {}
    for group in sorted(sizes, key=lambda g: (-sizes[g], g)):
        left = shards - len(placed)
        if left == 1 or sizes[group] * left <= sum(rest.values()):
            break
        placed[group] = len(placed)
        del rest[group]
    best, spread = {}, None
    for seed in range(ORDERS):
        order = list(rest)
        Random(seed).shuffle(order)
        ends = list(accumulate(rest[group] for group in order))
        cuts = cut_evenly(ends, shards - len(placed)) if order else []
        parts = [b - a for a, b in pairwise([0, *[ends[cut - 1] if cut else 0 for cut in cuts], *ends[-1:]])]
        if spread is None or max(parts, default=0) - min(parts, default=0) < spread:
            spread = max(parts, default=0) - min(parts, default=0)
            best = {group: len(placed) + bisect_right(cuts, at) for at, group in enumerate(order)}
    return placed | best


def sharded(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    A document's size is its text's UTF-8 bytes plus one (NULL text: empty). Equal texts
    share a shard. Slots number a shard's documents from 0 without gaps. Repeated rows and
    rows without an id get slots of their own; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"),
            F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell"),
        ),
        "document-sizes",
    )
    sizes = {r.group: r.bytes for r in rows.groupBy("group").agg(F.sum("size").alias("bytes")).collect()}
    placed = place_groups(sizes, shards)
    # one number per group, so the list is as short for any corpus
    shard = F.element_at(F.lit([placed.get(group, 0) for group in range(GROUPS)]), F.col("group") + 1)
    rows = rows.withColumn("shard", shard)
    # slots are counted cell by cell, so that no task numbers a whole shard
    cells = rows.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")) - 1
    return (
        rows.withColumn("within", within)
        .join(cells.select("shard", "cell", before.alias("before")), ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within")).alias("slot"))
    )


def sharding_report(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document of ``folder``."""
    return sharded(read_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
