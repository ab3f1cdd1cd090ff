"""Words that differ by one slip, against comparing all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from corpus_rows import COLUMNS, texts

from tidemark.llm import variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(rows: list[str | None], min_letters: int, min_count: int, times: int) -> list[tuple]:
    count: Counter = Counter()
    for text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        count.update(w for w in re.findall("[a-zÀ-ÿ]+", lower) if len(w) >= min_letters)
    words = {w: n for w, n in count.items() if n >= min_count}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(found, key=lambda x: (-words[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if words[x] >= times * words[w]}
    result = []
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        result.append((word, form.get(word), root, n, len(near[word]), words.get(form.get(word))))
    return sorted(result)


def misspelt_rows() -> list[tuple]:
    """Made-up words with slips of the pen, and slips of slips."""
    pick = random.Random(9)
    bases = ["kolimata", "kolimato", "Übergröße", "aaaaaa", "aaaaaaa", "strukturen", "Strukture", "ÿþýüûú"]
    words = []
    for base in bases:
        words += [base] * 400
        for _ in range(60):
            slip = base
            for _ in range(pick.choice([1, 1, 2, 3])):
                at = pick.randrange(len(slip))
                slip = slip[:at] + pick.choice(["", "e", "é", slip[at] * 2]) + slip[at + 1 :]
            words += [slip] * pick.choice([1, 2, 3, 15, 70])
    pick.shuffle(words)
    rows = [(i, pick.choice([" ", "1", "-"]).join(words[i * 50 : i * 50 + 50])) for i in range(len(words) // 50 + 1)]
    return [*rows, *[(r[0], r[1]) for r in texts()]]


@pytest.mark.parametrize(("min_letters", "min_count", "times"), [(6, 2, 5), (4, 1, 2)])
def test_variants_match_all_pairs(spark, min_letters, min_count, times):
    rows = misspelt_rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = variants.spelling_variants(documents, min_letters, min_count, times).collect()
    assert sorted(map(tuple, found)) == brute_force([r[1] for r in rows], min_letters, min_count, times)
    assert any(r.root not in (r.word, r.form) for r in found)


def test_crowded_halves_are_compared_in_slices(spark):
    vocabulary = spark.createDataFrame([(f"common{a}{b}", 1) for a in "abcdefgh" for b in "abcdefgh"], "word string, n long")
    whole = variants.near_words(vocabulary)
    assert whole.count() == 64 * 14
    assert not whole.exceptAll(variants.near_words(vocabulary, crowd=5)).count()


def test_no_documents(spark):
    assert variants.spelling_variants(spark.createDataFrame([], COLUMNS + ", word string, n long")).count() == 0


def test_report_uses_the_documents_of_a_folder(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").select("text").collect()
    found = variants.spelling_variants_report(spark, small).collect()
    assert sorted(map(tuple, found)) == brute_force([r[0] for r in rows], 6, 5, 5)
