"""Removing passages whose bytes also occur elsewhere, exactly, by anchored suffixes.

A byte goes when a string of ``LENGTH`` bytes that covers it starts anywhere else too, in the
same document or another. Sorting every suffix of a large corpus is out of reach, so only
suffixes at *anchors* are compared: places whose 64-byte gram has the smallest hash of all
grams in some string of that length. Equal strings have equal anchors, so none is missed.
Anchors are grouped by their gram; where it occurs once only, nothing around it repeats. In
the other groups, each distinct surrounding is compared with the others string by string, by
64-bit hashes. The strings around a gram that occurs very often are counted by all tasks
together instead of compared in one. All repeated strings at an anchor contain it, so they cover one stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored
from tidemark.llm.words import mixed, rolling

LENGTH = 200
GRAM = 64
# How far a string that holds the whole gram may begin before it.
BEFORE = LENGTH - GRAM
# A gram with more anchors than this is too much for one task.
CROWD = 10_000


def _sliding(least: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``least`` over every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = least(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return least(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of a text's anchors, hashes of their grams, and hashes of all that surrounds them."""
    n = len(data)
    if n < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    span = rolling(np.frombuffer(data, np.uint8))
    starts = np.arange(n - GRAM + 1)
    hashes = span(starts, starts + GRAM)
    smallest = _sliding(np.minimum, hashes, BEFORE + 1)
    edge = np.zeros(BEFORE, np.uint64)
    places = np.flatnonzero(_sliding(np.maximum, np.concatenate((edge, smallest, edge)), BEFORE + 1) == hashes)
    first, last = np.maximum(places - BEFORE, 0), np.minimum(places + LENGTH, n)
    around = mixed(span(first, last) + (places - first).astype(np.uint64) * np.uint64(1024) + (last - first).astype(np.uint64))
    return places, hashes[places].view(np.int64), around.view(np.int64)


def _strings(gram: int, lead: int, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """How far before the anchor each string of a surrounding starts, and a hash of that, the string and the gram."""
    begins = np.arange(max(0, min(lead, len(data) - LENGTH) + 1))
    strings = rolling(np.frombuffer(data, np.uint8))(begins, begins + LENGTH)
    back = lead - begins
    return back, mixed(strings + back.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(gram & (1 << 64) - 1))


def repeated_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """For surroundings that hold repeated strings, how far the first and the last start before the anchor.

    ``rows`` has all surroundings of each gram that it has: ``gram``, ``around``, ``n`` (how often
    it occurs), ``lead`` (bytes before the anchor) and ``data``.
    """
    where, which, keys = [], [], []
    for i, (gram, lead, data) in enumerate(zip(rows["gram"], rows["lead"], rows["data"], strict=True)):
        back, key = _strings(gram, lead, data)
        where.append(back)
        which.append(np.full(len(back), i))
        keys.append(key)
    back, row, key = (np.concatenate(x) if x else np.empty(0, int) for x in (where, which, keys))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    repeated = np.zeros(len(key), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    repeated |= rows["n"].to_numpy()[row] > 1 if len(row) else False
    found = pd.DataFrame({"row": row[repeated], "back": back[repeated]}).groupby("row")["back"].agg(["max", "min"])
    return pd.DataFrame({"around": rows["around"].to_numpy()[found.index], "most": found["max"], "fewest": found["min"]})


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [anchors((text or "").encode()) for text in batch["text"]]
        yield pd.DataFrame({"text_hash": batch["text_hash"]}).assign(
            **{name: [f[i] for f in found] for i, name in enumerate(("at", "gram", "around"))}
        )


def _cut_surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, wanted in zip(batch["text"], batch["wanted"], strict=True):
            data = text.encode()
            for w in wanted:
                first = max(0, w["at"] - BEFORE)
                rows.append((w["gram"], w["around"], w["n"], w["at"] - first, data[first : w["at"] + LENGTH]))
        yield pd.DataFrame(rows, columns=["gram", "around", "n", "lead", "data"])


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the surroundings of one task, which come sorted by gram, in runs of whole grams."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        open_gram = rows["gram"] == rows["gram"].iloc[-1] if len(rows) else np.zeros(0, bool)
        rest = rows[open_gram]
        if len(whole := rows[~open_gram]):
            yield repeated_strings(whole)
    if rest is not None and len(rest):
        yield repeated_strings(rest)


def _list_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.iloc[start : start + 1000]
            found = [_strings(*x) for x in zip(part["gram"], part["lead"], part["data"], strict=True)]
            sizes = [len(back) for back, _ in found]
            yield pd.DataFrame(
                {
                    "around": np.repeat(part["around"].to_numpy(), sizes),
                    "n": np.repeat(part["n"].to_numpy(), sizes),
                    "back": np.concatenate([back for back, _ in found]),
                    "string": np.concatenate([key for _, key in found]).view(np.int64),
                }
            )


def _counted(surroundings: DataFrame) -> DataFrame:
    """What ``repeated_strings`` finds, by counting each string over all tasks.

    Every string of a surrounding that occurs more than once is repeated, so only those of the others are looked up.
    """
    listed = "around long, n long, back int, string long"
    held = stored(surroundings, "crowded-surroundings")
    repeated = held.mapInPandas(_list_strings, listed).groupBy("string").agg(F.sum("n").alias("times")).where("times > 1")
    repeated = stored(repeated.select("string"), "crowded-strings")
    # a surrounding lists up to 137 strings, which its table's size on disk doesn't tell: they must not be broadcast
    single = held.where("n = 1").mapInPandas(_list_strings, listed).hint("merge").join(repeated, "string")
    found = single.groupBy("around").agg(F.max("back").alias("most"), F.min("back").alias("fewest"))
    fewest = F.greatest(F.lit(0), F.col("lead") + LENGTH - F.octet_length("data")).alias("fewest")
    several = held.where((F.col("n") > 1) & (F.octet_length("data") >= LENGTH))
    return found.unionByName(several.select("around", F.col("lead").alias("most"), fewest))


def repeated_stretches(documents: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Where every text holds repeated strings: ``text_hash`` and ``spans`` (byte ranges ``first`` to before ``end``).

    The strings around grams with more than ``crowd`` anchors are counted by all tasks together.
    """
    texts = documents.where(F.octet_length("text") >= LENGTH).select(F.xxhash64("text").alias("text_hash"), "text")
    marked = texts.mapInPandas(_find_anchors, "text_hash long, at array<int>, gram array<long>, around array<long>")
    marked = stored(marked, "anchors").select("text_hash", F.explode(F.arrays_zip("at", "gram", "around")).alias("a"))
    marked = marked.select("text_hash", "a.*")
    shared = marked.groupBy("gram").count().where("count > 1").select("gram", (F.col("count") > crowd).alias("crowded"))
    marked = stored(marked.join(shared, "gram"), "shared-anchors")
    one = F.min(F.struct("text_hash", "at", "gram", "crowded")).alias("one")
    wanted = marked.groupBy("around").agg(one, F.count("*").alias("n"))
    wanted = wanted.groupBy("one.text_hash", "one.crowded").agg(
        F.collect_list(F.struct("one.at", "one.gram", "around", "n")).alias("wanted")
    )
    wanted = stored(wanted, "surroundings")

    def surroundings(of: DataFrame) -> DataFrame:
        found = texts.join(of, "text_hash").dropDuplicates(["text_hash"]).select("text", "wanted")
        return found.mapInPandas(_cut_surroundings, "gram long, around long, n long, lead int, data binary")

    apart = surroundings(wanted.where("not crowded")).repartition("gram").sortWithinPartitions("gram")
    repeated = apart.mapInPandas(_compare, "around long, most int, fewest int")
    crowded = wanted.where("crowded")
    if not crowded.isEmpty():
        repeated = repeated.unionByName(_counted(surroundings(crowded)))
    span = F.struct((F.col("at") - F.col("most")).alias("first"), (F.col("at") - F.col("fewest") + LENGTH).alias("end"))
    return marked.join(stored(repeated, "repeated-strings"), "around").groupBy("text_hash").agg(F.collect_set(span).alias("spans"))


def without_repeats(documents: DataFrame, crowd: int = CROWD) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` holds the bytes that stay; a cut may part a character. NULL counts as empty, and
    repeated rows repeat each other's bytes.
    """
    spans = stored(repeated_stretches(documents, crowd), "repeated-stretches")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["spans"], strict=True):
                data, kept, at, count = (text or "").encode(), [], 0, 0
                for first, end in sorted((s["first"], s["end"]) for s in (found if found is not None else ())):
                    if first > at or not count:
                        kept.append(data[at:first])
                        count += 1
                    at = max(at, end)
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((len(data), len(data) - len(left), count, left))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").join(spans, "text_hash", "left")
    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "spans").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def repeats_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``folder`` without the bytes that occur elsewhere too."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
