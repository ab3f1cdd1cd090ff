"""Telling a text's language by compression.

For each language, some of its texts become a zstandard dictionary of raw content. A text is
compressed with every dictionary; the one that makes it smallest names the language. Long
texts are compressed in pieces that each start from the dictionary, so that every part of the
text counts. When the best two lie close together, the answer is marked as not certain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.quality import held_out
from tidemark.llm.tables import read_table

SAMPLE_ROWS = 120
DICTIONARY_BYTES = 110_000
LEVEL = 6
# The text length that the compressors' tables are sized for; longer texts work too.
USUAL_BYTES = 3_000
# A compressor forgets its dictionary after about 128 KB of text.
PIECE_BYTES = 32_000
# The best two sizes must differ by this share of the larger one for a certain answer.
MARGIN = 0.01
UNKNOWN = "und"

_LETTER_OR_NUMBER = re.compile(r"[^\W\d_]")
_SCHEMA = "lang_pred string, score double, certain boolean"


def dictionaries(documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, bytes]:
    """Raw dictionary content per language, from about ``sample_rows`` texts that are not held out.

    Texts are drawn by a hash of their id, in equal numbers from every language that occurs.
    """
    labelled = documents.where("lang is not null and doc_id is not null and text is not null").where(~held_out())
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    share = F.coalesce(*[F.when(F.col("lang") == lang, sample_rows / n) for lang, n in counts.items()])
    texts: dict[str, bytes] = {lang: b"" for lang in counts}
    for row in labelled.where(draw < share).select("lang", "text").orderBy("lang", F.xxhash64("doc_id")).toLocalIterator():
        texts[row.lang] += row.text.encode("utf-8", "replace")[: DICTIONARY_BYTES - len(texts[row.lang])]
    return {lang: text for lang, text in texts.items() if text}


def has_letter(text: str) -> bool:
    """Whether ``text`` has a letter; signs such as ½ and ² are none."""
    return any(found[0].isalpha() for found in _LETTER_OR_NUMBER.finditer(text))


def identify(texts: pd.Series, compressors: dict[str, zstandard.ZstdCompressor]) -> pd.DataFrame:
    """Language, confidence from 0 to 1 and certainty of each text; ``und`` for texts without letters."""
    rows = []
    for text in texts:
        if not compressors or text is None or not has_letter(text):
            rows.append((UNKNOWN, 0.0, False))
            continue
        data = text.encode("utf-8", "replace")
        pieces = [data[at : at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(piece)) for piece in pieces), lang) for lang, c in compressors.items())
        best = sizes[0][0]
        second = sizes[1][0] if len(sizes) > 1 else 2 * best
        rows.append((sizes[0][1], 1 - best / (2 * second), second - best >= MARGIN * second))
    return pd.DataFrame(rows, columns=["lang_pred", "score", "certain"])


def with_language(documents: DataFrame, contents: dict[str, bytes]) -> DataFrame:
    """``documents`` with the struct column ``language``: ``lang_pred``, ``score``, ``certain``."""

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = {}
        for lang, content in contents.items():
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            tuned = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, dict_size=len(content), source_size=USUAL_BYTES, write_content_size=False
            )
            dictionary.precompute_compress(compression_params=tuned)
            compressors[lang] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=tuned)
        for texts in batches:
            yield identify(texts, compressors)

    predict.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return documents.withColumn("language", F.pandas_udf(predict, _SCHEMA)("text"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``folder``, learned from the labels of the others."""
    documents = read_table(spark, folder, "documents")
    return with_language(documents.select("doc_id", "text"), dictionaries(documents)).select(
        "doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score", "language.certain"
    )
