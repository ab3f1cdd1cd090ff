"""Phrases that stand out, against counting all phrases of a small corpus."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from corpus_rows import COLUMNS, WORDS, texts

from tidemark.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows: list[tuple], min_count: int, most: int) -> list[tuple]:
    counts, found = {}, []
    for text, lang in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            count.update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        n = sum(c for p, c in count.items() if len(p) == 1)
        often = {p: c for p, c in count.items() if len(p) > 1 and c >= min_count}
        inside = {
            p[i:j] for p, c in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and c >= count[p[i:j]]
        }
        scored = []
        for p, a in often.items():
            cuts = [(1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


def phrase_rows() -> list[tuple]:
    """Made-up texts in which some phrases are more frequent than their words suggest."""
    pick, rows = random.Random(3), []
    idioms = ["Kado lopo mi", "é ß ü ñ a", "to be or not", "be or", "zz zz zz", "x\x00y -z"]
    for i in range(300):
        words = [pick.choice(idioms) if pick.random() < 0.2 else pick.choice(WORDS) for _ in range(60)]
        rows.append((i, pick.choice([" ", "  ", "\t"]).join(words) + pick.choice(",.?\n"), pick.choice(["en", "de", None, "und"])))
    return [*rows, *[(r[0], r[1], r[2]) for r in texts()]]


@pytest.mark.parametrize(("min_count", "most"), [(12, 10_000), (5, 40)])
def test_phrases_match_a_count_of_all(spark, monkeypatch, min_count, most):
    monkeypatch.setattr("tidemark.llm.blocks.BUCKET_BYTES", 50_000)
    monkeypatch.setattr("tidemark.llm.blocks.BLOCK_BYTES", 5000)
    rows = phrase_rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    found = collocations.collocations(documents, min_count, most).collect()
    assert sorted(map(tuple, found)) == brute_force([r[1:] for r in rows], min_count, most)


def test_a_shared_bit_does_not_end_a_count_early():
    """The bit of "a b" is set by another phrase before "a" is known, so "a b c" is not counted yet."""
    phrases = collocations._Phrases(b"a b c\n", ["en"])
    late = phrases.words[0]
    grown = phrases.grown(lambda keys: np.ones(len(keys), bool), lambda keys: keys != late, longest=4)
    assert {length: new.tolist() for length, _, _, new in grown} == {1: [True] * 3, 2: [True, False], 3: [True], 4: []}


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_report_uses_the_documents_of_a_folder(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("text", "lang").collect()
    expected = brute_force([tuple(r) for r in rows], collocations.MIN_COUNT, collocations.MOST)
    assert sorted(map(tuple, collocations.collocations_report(spark, small).collect())) == expected
