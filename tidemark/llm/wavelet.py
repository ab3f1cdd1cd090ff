"""Token files that can be searched without unpacking: one wavelet matrix per shard.

A wavelet matrix stores a sequence of ids as one row of bits per binary digit. Level by
level, ids with a 0 at that digit move in front of those with a 1, each group in its old
order; counts of ones before every 512th bit make ranks quick. From these bits alone one can
read any token, count a token in any range, and find its n-th occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table
from tidemark.llm.tokens import Encoder, tokenizer_file
from tidemark.session import run_folder

TOKENIZER = "byte_bpe_50k.json"
END = 0
SHARD_TOKENS = 1 << 21
LEVELS = 16
_BLOCK = 512

_SCHEMA = (
    "part int, part_start long, doc_ids array<long>, doc_tokens array<long>, "
    "length long, zeros array<long>, planes array<binary>, ones_before array<binary>"
)


@dataclass(frozen=True)
class WaveletMatrix:
    length: int
    zeros: list[int]
    planes: list[np.ndarray]
    ones_before: list[np.ndarray]

    @classmethod
    def of(cls, ids: np.ndarray, levels: int = LEVELS) -> WaveletMatrix:
        """The matrix of ``ids``, which must be below 2 to the power ``levels``."""
        if len(ids) and int(ids.max()) >> levels:
            raise ValueError(f"an id has more than {levels} binary digits")
        values = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        zeros, planes, ones_before = [], [], []
        for digit in reversed(range(levels)):
            ones = (values >> digit & 1).astype(bool)
            plane = np.packbits(ones, bitorder="little")
            counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), _BLOCK // 8), dtype=np.uint32)
            planes.append(plane)
            ones_before.append(np.concatenate((np.zeros(1, np.uint32), np.cumsum(counts, dtype=np.uint32))))
            values = np.concatenate((values[~ones], values[ones]))
            zeros.append(len(values) - int(ones_before[-1][-1]))
        return cls(len(ids), zeros, planes, ones_before)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a level."""
        block, plane = end // _BLOCK, self.planes[level]
        ones = int(self.ones_before[level][block]) + int(np.bitwise_count(plane[block * _BLOCK // 8 : end // 8]).sum())
        return ones + (int(plane[end // 8]) & (1 << end % 8) - 1).bit_count() if end % 8 else ones

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at // 8]) >> at % 8 & 1

    def access(self, at: int) -> int:
        """The id at place ``at``."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = self._bit(level, at)
            ones = self._ones(level, at)
            value, at = value << 1 | bit, zeros + ones if bit else at - ones
        return value

    def _narrowed(self, value: int, start: int, end: int) -> tuple[int, int]:
        for level, zeros in enumerate(self.zeros):
            before, through = self._ones(level, start), self._ones(level, end)
            if value >> len(self.zeros) - 1 - level & 1:
                start, end = zeros + before, zeros + through
            else:
                start, end = start - before, end - through
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs from place ``start`` to before ``end``."""
        if value >> len(self.zeros) or not self.length:
            return 0
        first, last = self._narrowed(value, start, self.length if end is None else end)
        return last - first

    def find(self, value: int, n: int) -> int:
        """The place of occurrence ``n`` (from 0) of ``value``."""
        if not 0 <= n < self.count(value):
            raise IndexError(f"no occurrence {n} of {value}")
        at = self._narrowed(value, 0, self.length)[0] + n
        for level in reversed(range(len(self.zeros))):
            bit = value >> len(self.zeros) - 1 - level & 1
            rank = at - self.zeros[level] if bit else at
            low, high = 0, self.length - 1
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                low, high = (low, middle) if (ones if bit else middle + 1 - ones) > rank else (middle + 1, high)
            at = low
        return at

    def ids(self) -> np.ndarray:
        """All ids in order, as unsigned 32-bit integers."""
        values = np.zeros(self.length, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.length, bitorder="little").view(bool)
            above = np.empty_like(values)
            above[~ones] = values[:zeros]
            above[ones] = values[zeros:] | values.dtype.type(1 << digit)
            values = above
        return values.astype("<u4")

    @classmethod
    def from_row(cls, row) -> WaveletMatrix:
        """The matrix stored in a row of a token file."""
        planes = [np.frombuffer(p, np.uint8) for p in row.planes]
        return cls(int(row.length), [int(z) for z in row.zeros], planes, [np.frombuffer(c, np.uint32) for c in row.ones_before])


def write_tokens(
    documents: DataFrame, path: str, tokenizer: str | None = None, end: int = END, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Write the token ids of all documents to a new folder ``path``, in ascending ``doc_id`` order.

    Each file holds one shard of about ``shard_tokens`` tokens: its documents' ids and token
    counts, and the wavelet matrix of all their tokens. Documents never part. Each ends with the
    id ``end``, so NULL and empty texts have one token. Rows without an id come first; rows
    with the same id follow each other in an order that depends on their texts alone.
    """
    tokenizer = tokenizer or tokenizer_file(TOKENIZER)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = Encoder.at(tokenizer), TaskContext.get().partitionId()
        done, doc_ids, texts, filled = 0, [], [], 0

        def shard() -> pd.DataFrame:
            matrix = WaveletMatrix.of(np.frombuffer(b"".join(texts), "<u4"))
            planes, counts = ([x.tobytes() for x in side] for side in (matrix.planes, matrix.ones_before))
            row = [part, done, doc_ids, [len(t) // 4 for t in texts], matrix.length, matrix.zeros, planes, counts]
            return pd.DataFrame([row], columns=_COLUMNS)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                doc_ids.append(None if doc_id is pd.NA else doc_id)
                texts.append(encoder.encode(text, end))
                filled += len(texts[-1]) // 4
                if filled >= shard_tokens:
                    yield shard()
                    done, doc_ids, texts, filled = done + filled, [], [], 0
        if texts:
            yield shard()

    order = ["doc_id", "draw"]
    (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("draw"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(build, _SCHEMA)
        .write.option("maxRecordsPerFile", 1)
        .parquet(path)
    )


_COLUMNS = [field.split()[0] for field in _SCHEMA.split(", ")]


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the token files at ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    files = spark.read.schema(_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("length").alias("length"))
    before = F.sum("length").over(Window.orderBy("part")) - F.col("length")
    placed = files.join(parts.select("part", before.alias("before")), "part").withColumn(
        "part_start", F.col("part_start") + F.col("before")
    )

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = WaveletMatrix.from_row(row).ids()
                ends = np.cumsum(row.doc_tokens)
                starts = ends - row.doc_tokens
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if d is None or d != d else int(d) for d in row.doc_ids], "Int64"),
                        "start": starts + row.part_start,
                        "n_tokens": row.doc_tokens,
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)],
                    }
                )

    return placed.drop("before", "part").mapInPandas(unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents of ``folder`` as token files and read back what each became."""
    path = run_folder(spark, "token-files")
    write_tokens(read_table(spark, folder, "documents"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
