"""Packing documents into training sequences by multiway differencing.

Each task turns its documents into token ids and packs them in blocks of 64 full windows.
Parts that fill a window get one to themselves. The others are spread by Karmarkar-Karp
differencing: every part starts as a partition of its own; the two partitions with the
largest imbalance merge, the fullest windows of one with the emptiest of the other, until one
is left, whose windows are nearly equal. What still exceeds a window's capacity is cut off
and continues in a window with room; when there is none, the number of windows rises.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table
from tidemark.llm.tokens import Encoder, tokenizer_file

WINDOW = 2048
BLOCK_WINDOWS = 64
TOKENIZER = "word_bpe_49k.json"
END = 1
# Text bytes for each task at least, so that small part files do not leave a short window each.
TASK_BYTES = 16 << 20

_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def difference(lengths: list[int], windows: int) -> list[list[int]]:
    """Places of ``lengths`` spread over ``windows`` windows with nearly equal sums."""
    order = count()
    heap = [(-n, next(order), [(n, [i])] + [(0, [])] * (windows - 1)) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, _, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        merged = [(x + y, p + q) for (x, p), (y, q) in zip(a, reversed(b), strict=True)]
        merged.sort(key=lambda w: -w[0])
        heapq.heappush(heap, (merged[-1][0] - merged[0][0], next(order), merged))
    return [parts for _, parts in heap[0][2]] if heap else []


def balanced(lengths: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of at most ``capacity``, each a list of (place in ``lengths``, start, length)."""
    windows = max(1, sum(lengths) // capacity)
    if windows * capacity < sum(lengths):
        windows += 1
    packed, over = [], []
    for parts in difference(lengths, windows):
        window, room = [], capacity
        for i in parts:
            if room:
                window.append((i, 0, min(room, lengths[i])))
            if lengths[i] > room:
                over.append((i, room, lengths[i] - room))
            room = max(0, room - lengths[i])
        packed.append((window, room))
    for window, room in packed:
        while room and over:
            i, start, length = over.pop()
            taken = min(room, length)
            window.append((i, start, taken))
            room -= taken
            if taken < length:
                over.append((i, start + taken, length - taken))
    return [window for window, _ in packed if window]


def pack_block(parts: list[tuple[int, int]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows for one block of (start, length) parts: lists of (place in ``parts``, start, length)."""
    full, rest = [], []
    for i, (start, length) in enumerate(parts):
        whole = length - length % capacity
        full += [[(i, at, capacity)] for at in range(start, start + whole, capacity)]
        if whole < length:
            rest.append((i, start + whole, length - whole))
    shared = balanced([length for *_, length in rest], capacity) if rest else []
    return full + [[(rest[r][0], rest[r][1] + start, length) for r, start, length in window] for window in shared]


def packed(
    documents: DataFrame, tokenizer: str | None = None, end: int = END, window: int = WINDOW, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """The pieces of all documents, placed in sequences of at most ``window`` tokens.

    Each piece has its document's id, its place there (``start``, ``length``, ``doc_tokens``),
    its ``ids`` (little-endian unsigned 32-bit integers), its sequence and its ``offset`` in it.
    Every document ends with the id ``end``, so empty and NULL texts have one token. Each row is
    a document of its own, whether ids repeat or are NULL. An empty table gives no pieces.
    """
    path = tokenizer or tokenizer_file(TOKENIZER)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder.at(path)
        sequences = count(TaskContext.get().partitionId() << 32)
        block: list[tuple] = []
        filled, size = 0, BLOCK_WINDOWS * window

        def placed() -> pd.DataFrame:
            rows = []
            for pieces in pack_block([part[2:] for part in block], window):
                sequence, offset = next(sequences), 0
                for i, start, length in pieces:
                    doc_id, ids, *_ = block[i]
                    piece = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, start, length, piece, len(ids) // 4, sequence, offset))
                    offset += length
            return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids, start = encoder.encode(text, end), 0
                while start < len(ids) // 4:
                    taken = min(len(ids) // 4 - start, size - filled)
                    block.append((None if doc_id is pd.NA else doc_id, ids, start, taken))
                    start, filled = start + taken, filled + taken
                    if filled == size:
                        yield placed()
                        block, filled = [], 0
        if block:
            yield placed()

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return texts.coalesce(-(-total // task_bytes) or 1).mapInPandas(pack, _SCHEMA)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document of ``folder`` lies in the packed sequences."""
    return packed(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
