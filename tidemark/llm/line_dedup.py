"""Deleting passages that an earlier document already has, line by line.

Runs of consecutive lines say which documents overlap: each shortest run that holds at least
``MIN_WORDS`` words leads from every document that has it to the first one (by id). Such runs
cover every passage of that many words, so its first holder is always found. Each pair found
so is aligned line by line with patience diff, and blocks of common lines that hold at least
``MIN_WORDS`` words are deleted from the later document. One alignment cannot hold passages
that stand there twice or in another order; common runs find those. The first document with a passage
never loses it, so nothing disappears from the corpus. A short stock line alone is never deleted.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import parted, read_table, stored
from tidemark.llm.words import rolling

MIN_WORDS = 20


def runs(lines: list[int], words: list[int], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the shortest runs of lines with ``min_words`` words, from every start and to every end."""
    before = np.concatenate(([0], np.cumsum(np.asarray(words, np.int64))))
    starts = np.arange(len(before))
    ends = np.searchsorted(before, before + min_words, "left")
    latest = np.searchsorted(before, before - min_words, "right") - 1
    forward, backward = ends < len(before), latest >= 0
    first, last = np.concatenate((starts[forward], latest[backward])), np.concatenate((ends[forward], starts[backward]))
    return first, last, rolling(np.asarray(lines, np.int64).view(np.uint64))(first, last).view(np.int64)


def _anchors(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """The longest series of lines that are unique in both texts and in the same order."""
    once_a, once_b = ({x for x, n in Counter(side).items() if n == 1} for side in (a, b))
    place = {x: j for j, x in enumerate(b) if x in once_b}
    pairs = [(i, place[x]) for i, x in enumerate(a) if x in once_a and x in place]
    ends: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for n, (_, j) in enumerate(pairs):
        at = bisect_left(ends, j)
        before[n] = last[at - 1] if at else -1
        ends[at : at + 1] = [j]
        last[at : at + 1] = [n]
    series, n = [], last[-1] if last else -1
    while n >= 0:
        series.append(pairs[n])
        n = before[n]
    return series[::-1]


def patience(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of places of equal lines in ``a`` and ``b``, ascending in both, by patience diff."""
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            found.append((i_end, j_end))
        if i < i_end and j < j_end and (anchors := _anchors(a[i:i_end], b[j:j_end])):
            stops = [(i + x, j + y) for x, y in anchors] + [(i_end, j_end)]
            for stop_i, stop_j in stops:
                todo.append((i, stop_i, j, stop_j))
                i, j = stop_i, stop_j
    return sorted(found)


def common_lines(later: list[int], earlier: list[int], words: list[int], min_words: int) -> list[int]:
    """Places in ``later`` of all blocks of lines that ``earlier`` has too and that hold at least ``min_words`` words.

    ``words`` has the number of words of each line of ``later``.
    """
    gone: list[int] = []
    block: list[int] = []
    previous = (-2, -2)
    for i, j in [*patience(later, earlier), (-9, -9)]:
        if (i, j) != (previous[0] + 1, previous[1] + 1):
            if sum(words[x] for x in block) >= min_words:
                gone += block
            block = []
        block.append(i)
        previous = (i, j)
    if len(gone) == len(later):
        return gone
    count = dict(zip(later, words, strict=True))
    known = runs(earlier, [count.get(x, 0) for x in earlier], min_words)[2]
    first, last, run = runs(later, words, min_words)
    shared = np.isin(run, known)
    return sorted({*gone, *(i for a, b in zip(first[shared], last[shared], strict=True) for i in range(a, b))})


def _same_document(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.hash") == F.col(f"{b}.hash"))


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to delete: ``doc_id``, ``hash`` (of the text) and ``gone`` (places from 0).

    Only documents that lose lines have a row. A document is an id with a text: repeated
    rows count once, and rows without an id come after all others.
    """
    line = F.transform(
        F.split("text", "\n"),
        lambda x: F.struct(
            F.xxhash64(F.trim(x)).alias("hash"), F.size(F.filter(F.split(x, r"\s+"), lambda word: word != "")).alias("words")
        ),
    )
    lined = stored(
        documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("hash"), line.alias("lines")).distinct(),
        "document-lines",
    )

    def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(runs(x, w, min_words)[2]) for x, w in zip(batch["lines"], batch["words"], strict=True)]
            yield batch[["doc_id", "hash"]].assign(runs=found)

    telling = (
        lined.select("doc_id", "hash", F.col("lines.hash").alias("lines"), F.col("lines.words").alias("words"))
        .mapInPandas(find_runs, "doc_id long, hash long, runs array<long>")
        .select(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "hash").alias("doc"), F.explode("runs").alias("run"))
    )
    telling = stored(telling, "line-runs")
    first = telling.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("other")).where("first != other")
    pairs = (
        telling.join(first.select("run", "first"), "run")
        .where("doc != first")
        .select("doc.doc_id", "doc.hash", "first")
        .distinct()
    )

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["gone"] = [
                common_lines(list(a), list(b), list(w), min_words)
                for a, b, w in zip(batch["later"], batch["earlier"], batch["words"], strict=True)
            ]
            yield batch.loc[batch["gone"].str.len() > 0, ["doc_id", "hash", "gone"]]

    return (
        pairs.alias("p")
        .join(lined.alias("e"), F.col("p.first.doc_id").eqNullSafe(F.col("e.doc_id")) & (F.col("p.first.hash") == F.col("e.hash")))
        .select("p.doc_id", "p.hash", F.col("e.lines.hash").alias("earlier"))
        .alias("p")
        .join(lined.alias("l"), _same_document("p", "l"))
        .select("p.doc_id", "p.hash", "earlier", F.col("l.lines.hash").alias("later"), F.col("l.lines.words").alias("words"))
        .mapInPandas(align, "doc_id long, hash long, gone array<int>")
        .groupBy("doc_id", "hash")
        .agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone"))
    )


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with repeated passages deleted, and ``lines_deleted`` appended.

    Rows that lose nothing keep their text as it is, NULL and empty ones included; ``n_chars``,
    if there is one, follows the text. A document may be left with an empty text.
    """
    gone = stored(repeated_lines(documents, min_words), "repeated-lines")
    # texts that keep all lines are not shuffled
    documents, whole = parted(documents, gone.select("hash"), F.xxhash64(documents["text"]))
    gone = gone.select(F.struct("doc_id", "hash", "gone").alias("_gone"))
    same = documents["doc_id"].eqNullSafe(F.col("_gone.doc_id")) & (F.xxhash64(documents["text"]) == F.col("_gone.hash"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_gone.gone", i))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    cleaned = documents.join(gone, same, "left").withColumn("text", text)
    if "n_chars" in documents.columns:
        n_chars = F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text"))
        cleaned = cleaned.withColumn("n_chars", n_chars.cast(documents.schema["n_chars"].dataType))
    deleted = F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone.gone"))
    return cleaned.withColumn("lines_deleted", deleted).drop("_gone").unionByName(whole.withColumn("lines_deleted", F.lit(0)))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` without the passages that an earlier one has."""
    return without_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "lines_deleted")
