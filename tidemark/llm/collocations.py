"""Finding phrases whose words occur together far more often than by chance.

Phrases are counted while the corpus goes round in ``SHARDS`` shards, again and again. Counting starts
with single words. As soon as both parts of a longer phrase (without its last and without its
first word) have reached the threshold, it is counted too, from the next shard on, and is done once it has
seen every shard. So lengths are counted side by side instead of one after the other, and
no phrase is counted that cannot reach the threshold.

Tasks know the phrases that have reached it from a bit set of fixed size. A bit that two phrases share
makes tasks count some phrases needlessly, which never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.blocks import buckets_for, by_bucket, joined, packed, words_of
from tidemark.llm.tables import read_table, stored
from tidemark.llm.words import mixed

LONGEST = 5
MIN_COUNT = 100
MOST = 2000
SHARDS = 3
_BITS = 27
_BREAKS = list(b".,;:!?\n\v\f\r")
_LETTERS = np.where(np.isin(np.arange(256), [*_BREAKS, *b" \t"]), -1, np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(int))
_IS_BREAK = np.isin(np.arange(256), _BREAKS)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(1)
_COUNTS = "bucket int, keys binary, counts binary, blocks binary"


class _Known:
    """The phrases that have reached the threshold, as a compressed set of bits."""

    def __init__(self, bits: bytes):
        self.bits = np.frombuffer(zstandard.decompress(bits), np.uint8)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - _BITS)
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Phrases:
    """The phrases within the pieces of ``data``, by the place of their first word.

    A phrase's key is a hash of its words and language. The lowest bit marks the longest phrases.
    """

    def __init__(self, data: bytes, langs: list[str]):
        """``langs`` has the language of each piece, or one for all."""
        self.data = data.lower()
        self.first, self.last, hashes = words_of(data, _LETTERS)
        self.piece = np.searchsorted(np.flatnonzero(_IS_BREAK[np.frombuffer(data, np.uint8)]), self.first)
        seeds = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in set(langs)}
        seed = np.array([seeds[lang] for lang in langs], np.uint64)
        self.words = mixed(hashes ^ (seed[self.piece] if len(seed) > 1 else seed)) & ~_LAST

    def grown(self, known, done=None, longest: int = LONGEST) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length: places and keys of the phrases whose parts are ``known``, and which of them weren't ``done`` yet.

        A part is done only if its own parts are: a bit it shares may have been set before they were known.
        """
        count = len(self.words)
        at, keys, new = np.arange(count), self.words, np.zeros(count, bool)
        yield 1, at, keys, np.ones(count, bool)
        for length in range(2, longest + 1):
            key, part, old = np.zeros(count, np.uint64), np.zeros(count + 1, bool), np.zeros(count + 1, bool)
            key[at], part[at] = keys, known(keys)
            if done is not None:
                old[at] = done(keys) & ~new
            at = np.flatnonzero(part[:-1] & part[1:])
            at = at[at + length <= count]
            at = at[self.piece[at] == self.piece[at + length - 1]]
            keys = mixed(key[at] * _ODD + self.words[at + length - 1]) & ~_LAST | np.uint64(length == longest)
            new = ~(old[at] & old[at + 1])
            yield length, at, keys, new

    def text(self, at: int, length: int) -> str:
        return b" ".join(self.data[self.first[i] : self.last[i]] for i in range(at, at + length)).decode()


def _totals(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each key of ``rows`` once, with all that was counted, what was counted in the newest shard, and any block that has it."""
    keys, counts = joined(rows["keys"], np.uint64), joined(rows["counts"], np.int64)
    new = np.repeat(rows["new"].to_numpy(bool), rows["keys"].str.len() // 8)
    order = np.argsort(keys)
    keys, counts, new = keys[order], counts[order], new[order]
    at = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    # the key itself picks one of its blocks, so that no block has to name most phrases
    chosen = order[at + (keys[at] >> _LAST).astype(np.int64) % np.diff(at, append=len(keys))]
    return keys[at], np.add.reduceat(counts, at), np.add.reduceat(counts * new, at), joined(rows["blocks"], np.int64)[chosen]


def _count_all(blocks: DataFrame, min_count: int) -> tuple[DataFrame, bytes]:
    """``key``, ``n`` and a ``block`` of each phrase that occurs ``min_count`` times, and their bits but for the longest ones."""
    spark = blocks.sparkSession
    power = (buckets_for(blocks) - 1).bit_length()
    none = zstandard.compress(bytes(1 << (_BITS - 3)), 1)
    steps, reached = [], []

    def after(step: int) -> bytes:
        return reached[step] if step >= 0 else none

    def count(step: int) -> DataFrame:
        now, done = (spark.sparkContext.broadcast(after(x)) for x in (step - 1, step - 1 - SHARDS))

        def count_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known, old = _Known(now.value), _Known(done.value)
            for batch in batches:
                for row in batch.itertuples():
                    phrases = _Phrases(zstandard.decompress(row.texts), [row.lang])
                    found = [k[new] for length, _, k, new in phrases.grown(known, old) if length > 1 or step < SHARDS]
                    keys = np.sort(np.concatenate(found))
                    at = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
                    keys, counts = keys[at], np.diff(at, append=len(keys))
                    yield by_bucket(keys >> np.uint64(32) >> np.uint64(32 - power), keys=keys, counts=counts, blocks=np.full(len(keys), row.block))

        def merge(rows: pd.DataFrame) -> pd.DataFrame:
            keys, total, newest, blocks = _totals(rows)
            bucket = rows["bucket"].iloc[0]
            often = keys[(total >= min_count) & (keys & _LAST == 0)]
            bits = np.zeros(1 << (_BITS - power), np.uint8)
            bits[(often >> np.uint64(64 - _BITS)).astype(np.int64) - (int(bucket) << (_BITS - power))] = 1
            bits = zstandard.compress(np.packbits(bits, bitorder="little").tobytes(), 1)
            here = newest > 0
            arrays = {"keys": keys, "counts": newest, "blocks": blocks}
            return pd.DataFrame({"bucket": [bucket], **{name: [x[here].tobytes()] for name, x in arrays.items()}, "bits": [bits]})

        shard = blocks.where(F.pmod(F.hash("block"), F.lit(SHARDS)) == step % SHARDS)
        rows = shard.select("block", "lang", "texts").mapInPandas(count_block, _COUNTS)
        rows = rows.withColumn("new", F.lit(True))
        for earlier in steps[1 - SHARDS :]:
            rows = rows.union(earlier.select("bucket", "keys", "counts", "blocks", F.lit(False)))
        merged = rows.groupBy("bucket").applyInPandas(merge, _COUNTS + ", bits binary")
        counted = stored(merged, "phrase-counts")
        now.destroy()
        done.destroy()
        return counted

    while len(steps) < SHARDS or after(len(steps) - 1) != after(len(steps) - 1 - SHARDS):
        steps.append(count(len(steps)))
        bits, size = _Known(after(len(steps) - 2)).bits.copy(), 1 << (_BITS - 3 - power)
        for bucket, part in steps[-1].select("bucket", "bits").collect():
            bits[bucket * size : (bucket + 1) * size] |= np.frombuffer(zstandard.decompress(part), np.uint8)
        reached.append(zstandard.compress(bits.tobytes(), 1))

    def frequent(rows: pd.DataFrame) -> pd.DataFrame:
        keys, total, _, blocks = _totals(rows.assign(new=False))
        return pd.DataFrame({"key": keys.view(np.int64), "n": total, "block": blocks})[total >= min_count]

    rows = steps[0].drop("bits")
    for step in steps[1:]:
        rows = rows.union(step.drop("bits"))
    return stored(rows.groupBy("bucket").applyInPandas(frequent, "key long, n long, block long"), "frequent-phrases"), reached[-1]


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The keys of each phrase, of the first and the last words at each cut, and of all phrases within it."""
    for batch in batches:
        data = b"".join(x.encode() + b"\n" for x in batch["phrase"])
        phrases = _Phrases(data, [*batch["lang"], ""])
        keys = {}
        for length, at, key, _ in phrases.grown(lambda x: np.ones(len(x), bool)):
            keys[length] = np.zeros(len(phrases.words), np.int64)
            keys[length][at] = key.view(np.int64)
        start = np.searchsorted(phrases.piece, np.arange(len(batch)))
        size = np.diff(start, append=len(phrases.piece))
        for length in range(2, LONGEST + 1):
            rows, at = batch[size == length], start[size == length]
            if len(rows):
                heads = np.stack([keys[k][at] for k in range(1, length)], 1)
                tails = np.stack([keys[length - k][at + k] for k in range(1, length)], 1)
                inside = [keys[m][at + i] for m in range(2, length) for i in range(length - m + 1)]
                inside = np.stack(inside, 1) if inside else np.zeros((len(at), 0), np.int64)
                yield rows.assign(key=keys[length][at], heads=list(heads), tails=list(tails), inside=list(inside))


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, most: int = MOST) -> DataFrame:
    """The ``most`` most strongly bound phrases of each language, with ``rank``, ``phrase``, counts and ``score``.

    Phrases have 2 to ``LONGEST`` words within a piece, case of A-Z aside, and occur ``min_count`` times (``a``). The
    score compares that with chance: a thousand times ``a * n / (l * r)``, rounded down, where ``n`` is the
    number of words of the language and ``l`` and ``r`` count the phrase's first and last words,
    cut where the score is lowest. A phrase that occurs only within one longer phrase is left out.
    NULL texts have no words, and a NULL language is ``und``. A phrase is counted by a hash of 63 bits.
    """
    blocks = packed(documents, by_lang=True)
    frequent, bits = _count_all(blocks, min_count)
    known = documents.sparkSession.sparkContext.broadcast(bits)

    def name_phrases(left: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        """The texts of the frequent phrases that this block has to name, and a row with its number of words."""
        often, parts = _Known(known.value), []
        for row in left.itertuples():
            phrases = _Phrases(zstandard.decompress(row.texts), [row.lang])
            parts.append(pd.DataFrame({"lang": [row.lang], "phrase": None, "a": len(phrases.words)}))
            for length, at, keys, _ in phrases.grown(often):
                if length > 1:
                    key, first = np.unique(keys.view(np.int64), return_index=True)
                    _, mine, here = np.intersect1d(wanted["key"], key, assume_unique=True, return_indices=True)
                    texts = [phrases.text(i, length) for i in at[first[here]]]
                    parts.append(pd.DataFrame({"lang": row.lang, "phrase": texts, "a": wanted["n"].to_numpy()[mine]}))
        return pd.concat(parts)

    named = (
        blocks.select("block", "lang", "texts")
        .groupBy("block")
        .cogroup(frequent.groupBy("block"))
        .applyInPandas(name_phrases, "lang string, phrase string, a long")
    )
    named = stored(named, "phrases")
    shape = "lang string, phrase string, a long, key long, heads array<long>, tails array<long>, inside array<long>"
    found = stored(named.where("phrase is not null").mapInPandas(_parts, shape), "phrase-parts")

    longer = found.select("a", F.explode("inside").alias("key")).groupBy("key").agg(F.max("a").alias("longer"))
    whole = found.join(longer, "key", "left").where("longer is null or longer < a")
    parts = [frequent.select(F.col("key").alias(side), F.col("n").alias(count)) for side, count in (("head", "l"), ("tail", "r"))]
    cuts = whole.select("lang", "phrase", "a", F.posexplode(F.arrays_zip(F.col("heads").alias("head"), F.col("tails").alias("tail"))))
    cuts = cuts.select("lang", "phrase", "a", "pos", "col.head", "col.tail").join(parts[0], "head").join(parts[1], "tail")
    # products of counts may pass 64 bits, so they are decimals
    chance = "cast(l as decimal(19, 0)) * cast(r as decimal(19, 0))"
    score = F.expr(f"cast(1000 as decimal(4, 0)) * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)) div ({chance})")
    totals = named.where("phrase is null").groupBy("lang").agg(F.sum("a").alias("n"))
    scored = cuts.join(F.broadcast(totals), "lang").select("*", score.alias("score"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "pos", "a", "l", "r", "n")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_report(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that stand out in the ``documents`` of ``folder``, by language."""
    return collocations(read_table(spark, folder, "documents"))
