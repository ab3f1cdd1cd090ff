"""Deleting passages that stand earlier, against a search of every window of words."""

from __future__ import annotations

import hashlib
import re

import pytest
from corpus_rows import COLUMNS, prose, texts

from tidemark.llm import blocks, passages


def brute_force(rows: list[tuple], length: int) -> list[tuple]:
    """Words, deleted words and what is left of each text, by id."""
    seen, found = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            if window in seen:
                gone |= set(range(i, i + length))
            seen.add(window)
        found.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return found


def shared_rows() -> list[tuple]:
    """Made-up texts that share passages at other places than a whole number of blocks, twice in one text too."""
    passage = prose(500, 57).replace("\n", " ")
    rows = [(1000 + i, f"{prose(600 + i, 3 + i)} {passage} {prose(700 + i, 9)}") for i in range(25)]
    rows += [(1100, f"{passage} x {passage}"), (1101, " ".join(passage.split()[7:26])), (1102, " ".join(passage.split()[7:27]))]
    rows += [(1103, "a " * 90), (-5, f"\x00 é {passage}\x0b"), (1104, "b c " * 20 + "b " * 25)]
    return [*rows, *[(r[0], r[1]) for r in texts()]]


@pytest.mark.parametrize("length", [20, 7])
def test_passages_that_stand_earlier_go(spark, monkeypatch, length):
    monkeypatch.setattr(blocks, "BUCKET_BYTES", 5000)
    rows = shared_rows()
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = passages.without_repeated_passages(documents, length).collect()
    order = sorted(found, key=lambda r: (r.doc_id is None, r.doc_id or 0))
    assert [tuple(r) for r in order] == brute_force(rows, length)


def test_no_documents_and_clashing_columns(spark):
    none = spark.createDataFrame([], COLUMNS + ", block long, missing string")
    assert passages.without_repeated_passages(none).count() == 0


def test_report_gives_digests(spark, small):
    found = {r.doc_id: tuple(r) for r in passages.repeated_passages_report(spark, small).collect()}
    rows = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()
    for doc_id, n_words, n_removed, text in brute_force([tuple(r) for r in rows], 20):
        assert found.pop(doc_id) == (doc_id, n_words, n_removed, hashlib.sha256(text.encode()).hexdigest())
    assert not found
