"""Scoring text quality with naive Bayes support vectors.

A text's features are the byte trigrams that occur in it, hashed into 2^16 places, and how
often a word repeats the one before it, in powers of two. Each is
scaled by the log ratio of its frequency in good and in bad texts; a linear model with hinge
loss is then fitted to the scaled features by dual coordinate descent. Both learn from at most
``FIT_ROWS`` labelled documents, chosen by a hash of their id, so that texts are never shuffled
to meet their labels. The model is one weight per place, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import read_table

PLACES = 1 << 16
# The first places say that at least 1, 2, 4, ... words, or this share of all, repeat the word before.
REPEATS = 12
REPEAT_SHARES = (1 / 32, 1 / 8, 1 / 2)
FIT_ROWS = 8_000
EPOCHS = 12


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning, for measuring: a third of all, by id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def features(text: str | None, seen: np.ndarray) -> np.ndarray:
    """The places of a text's features, each once, in order. ``seen`` is scratch space, all False."""
    b = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    places = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> 16
    seen[np.maximum(places, REPEATS + len(REPEAT_SHARES))] = True
    words = (text or "").split()
    repeated = sum(map(eq, words, words[1:]))
    seen[: min(repeated.bit_length(), REPEATS)] = True
    for i, share in enumerate(REPEAT_SHARES):
        seen[REPEATS + i] |= 0 < share * len(words) <= repeated
    found = np.flatnonzero(seen).astype(np.int32)
    seen[found] = False
    return found


@dataclass(frozen=True)
class Model:
    weights: np.ndarray
    bias: float
    scale: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        """A score from 0 to 1 for each text, NULL and empty ones too."""
        seen = np.zeros(PLACES, bool)
        margins = []
        for text in texts:
            found = features(text, seen)
            margins.append(self.weights[found].sum() / max(1.0, len(found)) ** 0.5 + self.bias)
        return 1 / (1 + np.exp(-self.scale * np.array(margins, np.float64)))


def descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the hinge loss of unit-length rows, by dual coordinate descent."""
    weights, bias = np.zeros(PLACES), 0.0
    values = [ratios[r] / max(1.0, len(r)) ** 0.5 for r in rows]
    lengths = [float(v @ v) + 1 for v in values]
    alphas = np.zeros(len(rows))
    order = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            gradient = signs[i] * (float(weights[rows[i]] @ values[i]) + bias) - 1
            new = min(max(alphas[i] - gradient / lengths[i], 0.0), cost)
            step = (new - alphas[i]) * signs[i]
            if step:
                weights[rows[i]] += step * values[i]
                bias += step
                alphas[i] = new
    return weights, bias


def _packed(found: np.ndarray) -> bytes:
    """Places in at most ``PLACES / 8`` bytes: a list of them, or one bit for each place there is."""
    if 16 * len(found) < PLACES:
        return found.astype(np.uint16).tobytes()
    bits = np.zeros(PLACES, bool)
    bits[found] = True
    return np.packbits(bits).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    whole = 8 * len(data) == PLACES
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8))) if whole else np.frombuffer(data, np.uint16).astype(np.int64)


def _list_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen = np.zeros(PLACES, bool)
    for batch in batches:
        yield batch[["doc_id", "label"]].assign(features=[_packed(features(text, seen)) for text in batch["text"]])


def train(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """Fit a model to the labelled documents that are not held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); NULL labels are no labels, and
    of several labels of one id the lowest counts. Without any label, every score is 0.5.
    """
    known = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(fit_rows)
    )
    texts = documents.where(~held_out()).select("doc_id", "text")
    # at most ``fit_rows`` short rows
    learned = texts.join(F.broadcast(known), "doc_id").mapInPandas(_list_features, "doc_id long, label int, features binary")
    # one text for each id, and the same order in every run
    sample = learned.groupBy("doc_id").agg(F.min(F.struct("label", "features")).alias("row")).select("doc_id", "row.*")
    sample = sample.toPandas().sort_values("doc_id")
    if sample["label"].nunique() < 2:
        return Model(np.zeros(PLACES), 0.0, 1.0)
    rows = [_unpacked(data) for data in sample["features"]]
    frequency = np.ones((2, PLACES))
    for label, found in zip(sample["label"], rows, strict=True):
        frequency[label][found] += 1
    ratios = np.log(frequency[1] / frequency[1].sum()) - np.log(frequency[0] / frequency[0].sum())
    weights, bias = descend(rows, sample["label"].to_numpy() * 2 - 1, ratios)
    return Model((weights * ratios).astype(np.float32), bias, 4.0)


def text_score(model: Model) -> Column:
    """The score of the column ``text``."""
    return F.pandas_udf(lambda texts: pd.Series(model.scores(texts)), "double")("text")


def scored(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with the column ``quality_score`` appended, or replaced if there is one."""
    return documents.withColumn("quality_score", text_score(model))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document of ``folder``."""
    documents = read_table(spark, folder, "documents")
    model = train(documents, read_table(spark, folder, "labels"))
    return scored(documents.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` with a quality score of at least one half, columns as they are."""
    return documents.where(text_score(train(documents, labels)) >= 0.5)
