"""Grouping words that differ by one slip of spelling, each under its most frequent form.

Two words one edit apart share their first or their last half, so only words that share one are
compared. All of them are compared at once: for each position and letter, a bit set says which words
have that letter there. Going through a word, one set keeps the words without an error so far,
others those with one, read on at the same position or one later. Each step is a few bit operations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table, stored

MIN_LETTERS = 6
MIN_COUNT = 5
TIMES = 5
SLICE = 2048
_LETTERS = "a-zÀ-ÿ"


def word_counts(documents: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word`` and ``n`` of all runs of at least ``min_letters`` Latin letters, A-Z in lower case. NULL texts have none."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = re.compile(f"[{_LETTERS}]{{{min_letters},}}")
        for batch in batches:
            words: Counter = Counter()
            for text in batch["text"]:
                words.update(run.findall(text.encode().lower().decode()))
            yield pd.DataFrame({"word": list(words), "n": list(words.values())})

    texts = documents.where("text is not null").select("text")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_edit_apart(words: list[str], length: int, half: int) -> np.ndarray:
    """Places of all pairs of ``words`` with one letter replaced or put in; both start with the same ``half`` letters.

    ``words`` have ``length`` letters or one more. The first of each pair is not the longer one.
    """
    sizes = np.array([len(x) for x in words])
    letters = np.array([x.ljust(length + 1, "\0") for x in words]).view(np.uint32).reshape(len(words), length + 1)
    alphabet, code = np.unique(letters, return_inverse=True)
    code = code.reshape(letters.shape)
    width = -(-len(words) // 64) * 8

    def bits(members: np.ndarray) -> np.ndarray:
        packed = np.packbits(members, axis=-1, bitorder="little")
        return np.pad(packed, [(0, 0)] * (members.ndim - 1) + [(0, width - packed.shape[-1])]).view(np.uint64)

    has = [bits(code[:, place] == np.arange(len(alphabet))[:, None]) for place in range(length + 1)]
    asked = np.flatnonzero(sizes == length)
    same = np.full((len(asked), width // 8), ~np.uint64(0))
    replaced, longer, alike = np.zeros_like(same), np.zeros_like(same), same
    for place in range(length):
        here, later = has[place][code[asked, place]], has[place + 1][code[asked, place]]
        longer = (longer | same) & later
        replaced = replaced & here | same & ~here
        same = same & here
        if place == half - 1:
            alike = same
    near = alike & (replaced & bits(sizes == length) | (longer | same) & bits(sizes == length + 1))
    first, second = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, count=len(words), bitorder="little"))
    return np.stack([asked[first], second])


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of near words, both ways round. Small groups are compared together."""
    for batch in batches:
        for (length, last), groups in batch.groupby(["length", "last"]):
            size = groups["words"].str.len()
            for _, some in groups.groupby((size.cumsum() - size) // SLICE):
                words = [x["word"] for group in some["words"] for x in group]
                n = np.array([x["n"] for group in some["words"] for x in group])
                a, b = one_edit_apart([x[::-1] for x in words] if last else words, length, length // 2)
                word = np.array(words, object)
                both, other = np.concatenate((a, b)), np.concatenate((b, a))
                yield pd.DataFrame({"word": word[both], "near": word[other], "near_n": n[other]})


def near_words(vocabulary: DataFrame, crowd: int = SLICE) -> DataFrame:
    """All pairs of words of ``vocabulary`` (``word``, ``n``) that differ by one edit: ``word``, ``near``, ``near_n``.

    The words of a half that more than ``crowd`` words share are dealt into slices, and each two slices meet in a task of their own.
    """
    size = F.length("word")
    halves = [
        F.struct(length.alias("length"), F.lit(last).alias("last"), half.alias("half"))
        for length in (size, size - 1)
        for last, half in ((False, F.left("word", F.floor(length / 2))), (True, F.right("word", F.floor(length / 2))))
    ]
    keyed = vocabulary.select("word", "n", F.explode(F.array(*halves)).alias("key")).select("word", "n", "key.*")
    keyed = stored(keyed, "word-halves")
    key = ["length", "last", "half"]
    counts = keyed.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    dealt = keyed.join(counts.withColumn("slices", F.ceil(F.col("size") / crowd).cast("int")), key)
    own = F.pmod(F.xxhash64("word"), F.col("slices")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    groups = dealt.groupBy(*key, F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    groups = groups.agg(F.collect_list(F.struct("word", "n")).alias("words")).where(F.size("words") > 1)
    return groups.select("length", "last", "words").mapInPandas(_compare, "word string, near string, near_n long").distinct()


def spelling_variants(
    documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, times: int = TIMES
) -> DataFrame:
    """The words of ``documents`` that occur ``min_count`` times, each with its more usual spelling.

    ``form`` is the most frequent word one edit away (the first in code-point order among equals), if it occurs
    at least ``times`` as often, and ``root`` the end of the chain of forms, or the word itself. ``n``, ``n_near`` and
    ``form_n`` count the word, the words one edit away, and the form. Texts that are NULL have no words.
    """
    vocabulary = stored(word_counts(documents, min_letters).where(F.col("n") >= min_count), "vocabulary")
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    usual = -F.col("best.less") >= times * F.col("n")
    forms = vocabulary.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    forms = stored(forms, "word-forms")
    # each form is ``times`` as frequent as the word before, which bounds the length of a chain
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    steps = max(1, int(math.log(most, times)) + 1)
    chain = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        onward = chain.select(F.col("word").alias("root"), F.col("root").alias("next"))
        chain = stored(chain.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    found = forms.join(chain, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants_report(spark: SparkSession, folder: str) -> DataFrame:
    """The words of the ``documents`` of ``folder``, each with its more usual spelling."""
    return spelling_variants(read_table(spark, folder, "documents"))
