"""Texts packed into blocks, so that tasks exchange sorted arrays instead of a row for each word.

A block holds the compressed texts of some rows. What a task finds in a block it sends as one
array to each of many buckets, a bucket compares the arrays of all blocks, and the answers meet
their block again. Equal keys of one block are sent once, so no key is too frequent for its bucket.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.words import rolling

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 32 << 20
NO_ID = (1 << 63) - 1
_SLICE = 1 << 20
_GAP = re.compile(rb"[ \n]")
_FIELDS = "missing binary, doc_id binary, size binary, lang string, n_bytes long, texts binary"
_COLUMNS = [field.split()[0] for field in _FIELDS.split(", ")]


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, rows in batch.groupby("lang", sort=False):
            rows = rows.sort_values(["missing", "doc_id"], kind="stable")
            texts = [(text or "").encode() for text in rows["text"]]
            size = np.array([len(x) for x in texts], np.int64)
            cuts = np.flatnonzero(np.diff((np.cumsum(size) - size) // BLOCK_BYTES)) + 1
            for at in np.split(np.arange(len(rows)), cuts):
                part, data = rows.iloc[at], b"".join(texts[i] + b"\n" for i in at)
                arrays = [part["missing"].to_numpy(bool), part["doc_id"].to_numpy(np.int64), size[at]]
                packed = [x.tobytes() for x in arrays]
                yield pd.DataFrame([[*packed, lang, len(data), zstandard.compress(data, 3)]], columns=_COLUMNS)


def packed(documents: DataFrame, by_lang: bool = False) -> DataFrame:
    """The ids and texts of ``documents`` in stored blocks of about ``BLOCK_BYTES``, each with its own number ``block``.

    Rows come in order of their id within a block, those without an id last. NULL texts count as
    empty. With ``by_lang``, a block has texts of one language only, NULL being ``und``.
    """
    lang = F.coalesce(F.col("lang"), F.lit("und")) if by_lang else F.lit("")
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    rows = documents.select(F.col("doc_id").isNull().alias("missing"), doc_id.alias("doc_id"), "text", lang.alias("lang"))
    return stored(rows.mapInPandas(_pack, _FIELDS).withColumn("block", F.monotonically_increasing_id()), "text-blocks")


def buckets_for(blocks: DataFrame) -> int:
    """How many buckets share the words of all blocks, so that each has about ``BUCKET_BYTES`` of text."""
    return -(-(blocks.agg(F.sum("n_bytes")).first()[0] or 1) // BUCKET_BYTES)


class Block:
    """The texts of a block and their words: the first byte and the end of each, a hash, and the place of its text.

    ``letters`` gives each byte's value in a hash, and -1 for bytes that part words. Spaces and
    line feeds always do.
    """

    def __init__(self, row, letters: np.ndarray):
        self.missing = np.frombuffer(row.missing, bool)
        self.doc_id = np.frombuffer(row.doc_id, np.int64)
        self.data = zstandard.decompress(row.texts)
        size = np.frombuffer(row.size, np.int64)
        self.starts = np.cumsum(size + 1) - size - 1
        self.ends = self.starts + size
        self.first, self.last, self.hash = words_of(self.data, letters)
        self.doc = np.searchsorted(self.starts, self.first, "right") - 1

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]]


def words_of(data: bytes, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First bytes, ends and hashes of the words of ``data``, taken in slices of bounded size."""
    found, at = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    while at < len(data):
        cut = _GAP.search(data, at + _SLICE)
        end = cut.start() if cut else len(data)
        values = letters[np.frombuffer(data[at:end], np.uint8)]
        inside = np.concatenate(([False], values >= 0, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        found.append((edges[::2] + at, edges[1::2] + at, rolling(values)(edges[::2], edges[1::2])))
        at = end
    first, last, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    return first, last, hashes


def by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pd.DataFrame:
    """One row per bucket with the stretch of each column that belongs to it; ``bucket`` ascends."""
    found, at = np.unique(bucket, return_index=True)
    parts = {name: [x.tobytes() for x in np.split(values, at[1:])][: len(found)] for name, values in columns.items()}
    return pd.DataFrame({"bucket": found.astype(np.int32), **parts})


def joined(column: pd.Series, kind: type) -> np.ndarray:
    """The arrays that ``column`` holds, one after the other."""
    return np.frombuffer(b"".join(column), kind)
