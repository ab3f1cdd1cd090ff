"""Deleting every passage that stands earlier in the corpus, word for word.

Each text is cut into blocks of half as many words that don't overlap, the anchors. Any passage
of ``words`` words holds a whole anchor of its first copy, whatever place it has in the later one,
so every run of that length in any text is looked up among the anchors. Around the places found, runs of
``words`` words are compared with each other, and overlapping ones make up the whole repeat.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.blocks import NO_ID, Block, buckets_for, by_bucket, joined, packed
from tidemark.llm.tables import read_table
from tidemark.llm.words import grams, mixed

WORDS = 20
_LETTERS = np.where(np.isin(np.arange(256), list(b" \t\n\v\f\r")), -1, np.arange(256))
_KEY_BITS = 30
_KEY = np.uint64((1 << _KEY_BITS) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> np.uint64(40)) % np.uint64(buckets)


class _Runs:
    """The runs of a block's words: hashes of short runs, with the bucket and the key that they are sent by, and of whole ones."""

    def __init__(self, row, words: int, buckets: int):
        self.block, self.words, self.buckets = Block(row, _LETTERS), words, buckets
        self.short = (words + 1) // 2
        self.hash = grams(self.block.hash, self.short) if len(self.block.hash) >= self.short else self.block.hash[:0]
        self.within = self._one_text(self.short)
        self.key = (_bucket(self.hash, buckets) << np.uint64(_KEY_BITS)) | (self.hash & _KEY)

    def _one_text(self, length: int) -> np.ndarray:
        """Whether the run of ``length`` words from each word on lies in one text."""
        doc = self.block.doc
        return doc[: max(0, len(doc) - length + 1)] == doc[length - 1 :]

    def anchors(self) -> np.ndarray:
        """Places of the runs that start a text or lie a whole number of runs after its start."""
        doc = self.block.doc
        start = np.searchsorted(doc, np.arange(len(self.block.doc_id)))
        return (np.arange(len(self.within)) - start[doc[: len(self.within)]]) % self.short == 0

    def whole(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the runs of ``words`` words, their hashes, and their buckets by another hash."""
        at = np.flatnonzero(self._one_text(self.words))
        a, b = self.hash[at], self.hash[at + self.words - self.short]
        return at, mixed(a * _ODD + b), _bucket(mixed(b * _ODD ^ a), self.buckets)


def without_repeated_passages(documents: DataFrame, words: int = WORDS) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that stay with a space between.

    A word goes if it lies in a run of ``words`` words that also starts earlier: in a text with a
    smaller id, or before it in the same text. What is deleted elsewhere doesn't matter. Texts
    without an id come last; rows with one id count in a fixed order. NULL has no words.
    """
    blocks = packed(documents)
    buckets = buckets_for(blocks)

    def list_runs(batches):
        for batch in batches:
            for row in batch.itertuples():
                runs = _Runs(row, words, buckets)
                # sorted with anchors first among equal keys
                key = np.sort((runs.key << np.uint64(1) | ~runs.anchors())[runs.within])
                same = np.flatnonzero(np.diff(key >> np.uint64(1), prepend=np.uint64(NO_ID)))
                twice = np.diff(same, append=len(key)) > 1
                key = key[same]
                marks = twice * np.uint64(2) | ~key & np.uint64(1)
                key >>= np.uint64(1)
                keys = ((key & _KEY) << np.uint64(2) | marks).astype(np.uint32)
                yield by_bucket(key >> np.uint64(_KEY_BITS), keys=keys).assign(block=row.block)

    def find_anchors(rows: pd.DataFrame) -> pd.DataFrame:
        """The keys of each block that some anchor has and that occur more than once."""
        keys = np.sort(joined(rows["keys"], np.uint32))
        same = np.flatnonzero(np.diff(keys >> 2, prepend=np.uint32((1 << 32) - 1)))
        times, anchor = np.add.reduceat(1 + (keys >> 1 & 1), same), np.bitwise_or.reduceat(keys & 1, same)
        shared = (keys[same] >> 2)[(times > 1) & (anchor > 0)]
        hits = []
        for own in rows["keys"]:
            own = np.frombuffer(own, np.uint32) >> 2
            hits.append(own[np.isin(own, shared, assume_unique=True)].tobytes())
        return rows[["bucket", "block"]].assign(hits=hits)

    def list_whole_runs(left: pd.DataFrame, hits: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for row in left.itertuples():
            runs = _Runs(row, words, buckets)
            known = [np.frombuffer(x, np.uint32) | np.uint64(b) << np.uint64(_KEY_BITS) for b, x in zip(hits["bucket"], hits["hits"], strict=True)]
            hit = np.isin(runs.key, np.concatenate(known)) & runs.within if known else np.zeros(len(runs.key), bool)
            at, key, bucket = runs.whole()
            before = np.concatenate(([0], np.cumsum(hit)))
            near = before[at + words - runs.short + 1] > before[at]
            at, key, bucket = at[near], key[near], bucket[near]
            order = np.lexsort((at, key, bucket))
            at, key, bucket = at[order], key[order], bucket[order]
            same = np.flatnonzero(np.diff(key, prepend=~key[:1]) | np.diff(bucket, prepend=bucket[:1]))
            twice = np.diff(same, append=len(key)) > 1
            doc_id = runs.block.doc_id[runs.block.doc[at[same]]]
            parts.append(by_bucket(bucket[same], keys=key[same], twice=twice, doc_id=doc_id).assign(block=row.block))
        return pd.concat(parts)

    def find_first(rows: pd.DataFrame) -> pd.DataFrame:
        """The keys of each block whose first run is elsewhere, and those that it holds first and again."""
        rows = rows.sort_values("block")
        key, doc_id, twice = joined(rows["keys"], np.uint64), joined(rows["doc_id"], np.int64), joined(rows["twice"], bool)
        size = rows["keys"].str.len().to_numpy() // 8
        owner = np.repeat(np.arange(len(rows)), size)
        order = np.lexsort((owner, doc_id, key))
        first = np.zeros(len(key), bool)
        first[order[np.diff(key[order], prepend=~key[order[:1]]) != 0]] = True
        ends = np.cumsum(size)[:-1]
        gone = [k[~f].tobytes() for k, f in zip(np.split(key, ends), np.split(first, ends), strict=True)]
        again = [k[m].tobytes() for k, m in zip(np.split(key, ends), np.split(first & twice, ends), strict=True)]
        return rows[["block"]].assign(gone=gone, again=again)

    def delete(left: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for row in left.itertuples():
            runs = _Runs(row, words, buckets)
            block = runs.block
            at, key, _ = runs.whole()
            goes = np.isin(key, joined(found["gone"], np.uint64))
            again = np.flatnonzero(np.isin(key, joined(found["again"], np.uint64)))
            goes[again] = True
            goes[again[np.unique(key[again], return_index=True)[1]]] = False
            change = np.zeros(len(block.doc) + 1, np.int64)
            change[at[goes]] += 1
            change[at[goes] + words] -= 1
            stays = np.cumsum(change)[:-1] == 0
            cuts = np.searchsorted(block.doc, np.arange(len(block.doc_id) + 1))
            texts = [
                b" ".join(compress(block.text(i).split(), stays[a:b])).decode() for i, (a, b) in enumerate(zip(cuts, cuts[1:]))
            ]
            kept = np.diff(np.concatenate(([0], np.cumsum(stays)))[cuts])
            parts.append(
                pd.DataFrame(
                    {
                        "doc_id": pd.array(block.doc_id, "Int64"),
                        "n_words": np.diff(cuts),
                        "n_removed": np.diff(cuts) - kept,
                        "text": texts,
                    }
                )
            )
            parts[-1].loc[block.missing, "doc_id"] = pd.NA
        return pd.concat(parts)

    runs = blocks.mapInPandas(list_runs, "bucket int, block long, keys binary")
    hits = runs.groupBy("bucket").applyInPandas(find_anchors, "bucket int, block long, hits binary")
    whole = (
        blocks.groupBy("block")
        .cogroup(hits.groupBy("block"))
        .applyInPandas(list_whole_runs, "bucket int, block long, keys binary, twice binary, doc_id binary")
    )
    found = whole.groupBy("bucket").applyInPandas(find_first, "block long, gone binary, again binary")
    return (
        blocks.groupBy("block")
        .cogroup(found.groupBy("block"))
        .applyInPandas(delete, "doc_id long, n_words long, n_removed long, text string")
    )


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of ``folder`` without passages that stand earlier."""
    return without_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )
