"""Corpus jobs against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from corpus_rows import COLUMNS, WORDS, prose, texts
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import (
    decontaminate,
    exact_copies,
    language,
    line_dedup,
    near_copies,
    packing,
    quality,
    repeats,
    sharding,
    wavelet,
)
from tidemark.llm.tokens import Encoder, tokenizer_file

ROWS = texts()
ASCII = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="session")
def documents(spark):
    return spark.createDataFrame(texts(), COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_tokenizers_own_ids(name):
    encoder, plain = Encoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    odd = ["a  b\n\n c", "\n x", "x \n", "it's I'll ÄÖ ΟΔΟΣ. 12,5. a.b.,", "tab\tb", "., a", "x.\n'll", "½. ²,", "中文。", "é a"]
    odd += ["a<|endoftext|> b", "<|startoftext|>", "<|endoftext|", " <|EndOfText|> x"]
    for text in odd + [r[1] or "" for r in ROWS]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(1).integers(0, 300, 3000).astype("<u4")
    matrix = wavelet.WaveletMatrix.of(ids)
    assert (matrix.ids() == ids).all()
    assert [matrix.access(i) for i in (0, 511, 512, 2999)] == ids[[0, 511, 512, 2999]].tolist()
    assert matrix.count(7, 100, 2000) == (ids[100:2000] == 7).sum()
    assert [matrix.find(7, n) for n in range(3)] == np.flatnonzero(ids == 7)[:3].tolist()
    assert matrix.count(70_000) == 0 and len(wavelet.WaveletMatrix.of(ids[:0]).ids()) == 0


def test_token_files_give_back_every_text_in_order(spark, documents, no_documents, scratch_dir):
    path = os.path.join(scratch_dir, "tokens")
    wavelet.write_tokens(documents, path, shard_tokens=500)
    rows = sorted(wavelet.read_tokens(spark, path).collect(), key=lambda r: r.start)
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    start = 0
    for row in rows:
        assert row.start == start
        start += row.n_tokens
    order = [r.doc_id for r in rows]
    assert order == sorted(order, key=lambda i: (i is not None, i))
    found = Counter((r.doc_id, bytes(r.ids)) for r in rows)
    ids = [(i, plain.encode(t or "", add_special_tokens=False).ids + [0]) for i, t, *_ in ROWS]
    assert found == Counter((i, np.array(x, "<u4").tobytes()) for i, x in ids)
    wavelet.write_tokens(no_documents, path + "-none")
    assert wavelet.read_tokens(spark, path + "-none").count() == 0


def test_packing_places_each_token_once_with_little_padding(documents, no_documents):
    pieces = packing.packed(documents, window=256).collect()
    by_sequence: dict = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    total = sum(p.length for p in pieces)
    assert len(by_sequence) == -(-total // 256)
    long = sorted((p for p in pieces if p.doc_id == 204), key=lambda p: p.start)
    plain = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids = plain.encode(prose(99, 4000), add_special_tokens=False).ids + [1]
    assert b"".join(bytes(p.ids) for p in long) == np.array(ids, "<u4").tobytes()
    assert packing.packed(no_documents).count() == 0


def test_differencing_balances_windows():
    lengths = [8, 7, 6, 5, 4]
    sums = [sum(lengths[i] for i in w) for w in packing.difference(lengths, 2)]
    assert sorted(sums) == [14, 16]
    assert len(packing.balanced([10, 10, 1], 10)) == 3


def test_benchmark_windows_are_found_exactly(spark, documents, no_documents):
    items = [(1, prose(5, 30)[20:150]), (2, "kada zzz " + prose(6, 12)), (3, "é"), (3, None), (None, prose(7, 16)), (4, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict = {}
    for item, text in items:
        words = word.findall((text or "").translate(ASCII))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    expected = []
    for doc_id, text, *_ in ROWS:
        words, hit, found = word.findall((text or "").translate(ASCII)), set(), set()
        for window, who in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= who
        expected.append((doc_id, len(words), len(hit), tuple(sorted(found - {None}))))
    got = decontaminate.contamination(documents, benchmark).withColumn("n_hit", decontaminate.words_hit(F.col("spans")))
    rows = [(r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in got.collect()]
    assert Counter(rows) == Counter(expected)
    assert decontaminate.contamination(no_documents, benchmark).count() == 0
    assert decontaminate.contamination(documents, benchmark.limit(0)).where(F.size("spans") > 0).count() == 0
    kept = decontaminate.without_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and kept.count() == sum(1 for r in expected if not r[2])


def test_exact_copies_keep_the_largest_id(documents, no_documents):
    groups: dict = {}
    for doc_id, text, *_ in ROWS:
        groups.setdefault((text or "").translate(ASCII), []).append(doc_id)
    rows = exact_copies.exact_copies(documents).collect()
    assert len(rows) == len(ROWS) and sum(r.kept for r in rows) == len(groups)
    digests = {hashlib.sha256(t.encode()).digest(): ids for t, ids in groups.items()}
    for r in rows:
        ids = digests[bytes(r.digest)]
        assert r.group_size == len(ids) and r.keep_id == max((i for i in ids if i is not None), default=None)
    assert exact_copies.exact_copies(no_documents).count() == 0


def test_repeated_bytes_go_and_nothing_else(documents, no_documents):
    data = [(i, (t or "").encode()) for i, t, *_ in ROWS]
    starts = Counter(t[k : k + 200] for _, t in data for k in range(len(t) - 199))
    expected = []
    for doc_id, t in data:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if starts[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        runs = int(np.diff(np.concatenate(([0], gone.astype(int)))).clip(0).sum())
        expected.append((doc_id, runs, np.frombuffer(t, np.uint8)[~gone].tobytes()))
    got = [(r.doc_id, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(documents).collect()]
    assert Counter(got) == Counter(expected)
    assert repeats.without_repeats(no_documents).count() == 0


def test_strings_around_frequent_grams_are_counted_by_all_tasks(spark, documents):
    passage = prose(7, 60)
    rows = [(i, prose(300 + i, 40) + passage + prose(400 + i, 40)) for i in range(30)]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    compared = Counter(map(tuple, repeats.without_repeats(docs, crowd=1_000_000).collect()))
    for crowd in (1, 10):
        assert Counter(map(tuple, repeats.without_repeats(docs, crowd=crowd).collect())) == compared


def test_shards_are_even_and_slots_gapless(documents, no_documents):
    rows = sharding.sharded(documents, shards=4).collect()
    assert len(rows) == len(ROWS)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in rows if r.doc_id in (3, 100)}) == 1
    assert sharding.sharded(no_documents).count() == 0


def test_shards_report_is_whole_and_even(spark, small):
    rows = sharding.sharding_report(spark, small).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    assert {r.doc_id: (r.size, r.text_crc32, r.law, r.grown_shard) for r in rows} == {
        i: (len(text) + 1, crc32(text), "bytes", None) for i, text in texts.items()
    }
    sizes, groups = Counter(), Counter()
    for r in rows:
        sizes[r.shard] += r.size
        groups[texts[r.doc_id]] += r.size
    assert set(sizes) == set(range(16))
    even = sum(sizes.values()) / 16
    assert max(sizes.values()) <= max(1.1 * even, *groups.values())


def test_smallest_capacity_is_the_best_of_all_cuts():
    sizes = [5, 1, 9, 3, 3, 7, 2]
    ends = list(np.cumsum(sizes))
    best = min(
        max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(len(sizes) + 1) for b in range(a, len(sizes) + 1)
    )
    assert sharding.smallest_capacity(ends, 3) == best
    cuts = [0, *sharding.cut_evenly(ends, 3), len(sizes)]
    assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)) == best


def test_signs_are_not_letters():
    assert not any(language.has_letter(text) for text in ("", "½ ²", "12 ١ _ — 😀"))
    assert all(language.has_letter(text) for text in ("½ a", "é", "中", "ª"))


def test_texts_without_benchmark_passages_are_never_shuffled(spark, documents):
    """Even where no table may be broadcast, a few bits tell which texts have to meet their passages."""
    benchmark = documents.select(F.col("doc_id").alias("item_id"), "text").limit(3)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for job in (decontaminate.contamination, decontaminate.without_contaminated):
            assert "BroadcastHashJoin" in job(documents, benchmark)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_near_copies_share_a_group(spark, documents, no_documents):
    groups = {r.doc_id: r.group_id for r in near_copies.near_copies(documents).collect()}
    assert groups[100] == groups[101] == groups[3] == 3 and groups[102] == groups[4] == 4
    assert groups[200] == groups[201] == 200 and groups[5] == 5 and groups[204] == 204
    kept = near_copies.one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert kept.count() == near_copies.near_copies(documents).select("group_id").distinct().count()
    assert near_copies.near_copies(no_documents).count() == 0


def test_variants_that_only_resemble_one_article_are_grouped_with_it(spark):
    pick = np.random.default_rng(3)
    article = [f"w{i}" for i in pick.integers(0, 5000, 300)]
    rows = [(0, " ".join(article))]
    for i in range(1, 2001):
        at, added = pick.integers(0, 301), [f"w{x}" for x in pick.integers(0, 5000, 60)]
        rows.append((i, " ".join(article[:at] + added + article[at:])))
    groups = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert groups.where("group_id = 0").count() == len(rows)


def test_pairs_at_the_least_similarity_nearly_always_meet():
    pick = np.random.default_rng(4)
    met = 0
    for _ in range(100):
        a = pick.integers(0, 5000, 300)
        b = a.copy()
        b[pick.choice(300, 60, replace=False)] += 5000
        met += (near_copies.picks(" ".join(map(str, a))) == near_copies.picks(" ".join(map(str, b)))).any()
    assert met >= 97


def test_word_bits_never_rule_out_near_copies():
    pick = np.random.default_rng(5)
    for edits in range(0, 60, 3):
        a = pick.integers(0, 400, 300).astype(np.uint64)
        b = np.delete(a, pick.choice(300, edits, replace=False))
        b[pick.choice(len(b), edits, replace=False)] += np.uint64(1000)
        bits = [np.unpackbits(near_copies.word_bits(x).view(np.uint8)).astype(bool) for x in (a, b)]
        assert (bits[0] & ~bits[1]).sum() <= 2 * edits and (bits[1] & ~bits[0]).sum() <= edits
    assert not near_copies.word_bits(np.empty(0, np.uint64)).any()


def test_groups_of_texts_with_a_common_passage_equal_all_pairs(spark):
    """Many unlike texts share half of their words; only the planted variants are near copies."""
    pick = np.random.default_rng(6)
    passage = [f"p{i}" for i in range(40)]
    texts = [[f"w{x}" for x in pick.integers(0, 9000, 40)] for _ in range(120)]
    texts += [[*text[:10], "changed", *text[12:]] for text in texts[:30]]
    texts = [passage + text for text in texts]
    codes = {word: i for i, word in enumerate(sorted({word for text in texts for word in text}))}
    coded = [np.array([codes[word] for word in text], np.uint32) for text in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in np.flatnonzero(near_copies.similar([coded[i]] * i, coded[:i])) if i else ():
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.group_id for r in found} == dict(enumerate(group))


def test_near_copies_of_which_one_resembles_the_hub_are_linked(spark):
    """Texts 1 and 2 meet in one set only, whose hub, text 0, resembles text 1 but not text 2."""
    words = [f"w{i}" for i in range(50)]
    texts = [words, [*words[:42], *"abcdefgh"], [*words[:34], *"ijklmnop", *"abcdefgh"]]
    texts = [" ".join(text) for text in texts]
    bits = [near_copies.word_bits(near_copies.word_hashes(text)).tolist() for text in texts]
    waiting = [(7, i, 50, 3 - i, i) for i in range(3)]
    links = near_copies._links(
        spark.createDataFrame(waiting, "pick long, node long, words int, weight long, label long"),
        spark.createDataFrame(list(enumerate(bits)), "node long, bits array<long>"),
        spark.createDataFrame(list(enumerate(texts)), "node long, text string"),
    )
    assert {(r.node, r.hub) for r in links.collect()} == {(1, 0), (2, 1)}


@pytest.mark.parametrize("block", [6, 4096])
def test_blocks_of_a_set_give_every_likely_pair(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "_BLOCK", block)
    pick = np.random.default_rng(8)
    texts = [pick.choice(60, 50, replace=False).astype(np.uint64) for _ in range(40)]
    bits = [near_copies.word_bits(text) for text in texts]
    label = pick.integers(0, 9, 40).tolist()
    shared = [[np.bitwise_count(a.view(np.uint64) & b.view(np.uint64)).sum() for b in bits] for a in bits]
    expected = {
        (j, i) for i in range(40) for j in range(i) if label[i] != label[j] and max(shared[i][i], shared[j][j]) - shared[i][j] <= 10
    }
    pairs = near_copies._likely(
        spark.createDataFrame([(7, i, 50, i, label[i]) for i in range(40)], "pick long, node long, words int, weight long, label long"),
        spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(bits)], "node long, bits array<long>"),
        None,
    )
    assert expected and sorted((r.node, r.hub) for r in pairs.collect()) == sorted(expected)


def test_a_large_group_is_not_repeated_for_each_of_its_texts(spark, monkeypatch):
    """One text beside a connected group that fills many blocks goes to each block, the group's texts to one."""
    monkeypatch.setattr(near_copies, "_BLOCK", 20)
    bits = near_copies.word_bits(np.arange(50, dtype=np.uint64)).tolist()
    waiting = [(pick, i, 50, i, int(i == 7)) for pick in range(3) for i in range(200)]
    waiting = spark.createDataFrame(waiting, "pick long, node long, words int, weight long, label long")
    sketches = spark.createDataFrame([(i, bits) for i in range(200)], "node long, bits array<long>")
    blocks = near_copies._dealt(waiting, sketches).where("not guest")
    assert blocks.count() <= 3 * (200 + 20)
    texts = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(50))) for i in range(200)], "node long, text string")
    seen = []
    monkeypatch.setattr(near_copies, "stored", lambda df, name: seen.append(df) or df)
    assert near_copies._all_linked(waiting, sketches, texts).count() == 0
    partners = [{r.node, other} for r in seen[0].collect() for other in r.partners]
    assert sorted(map(sorted, partners)) == sorted(sorted((7, i)) for i in range(200) if i != 7)


def test_banded_alignment_is_edit_distance():
    pick = np.random.default_rng(2)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
        return row[-1]

    a = [pick.integers(1, 9, pick.integers(1, 60)).astype(np.uint32) for _ in range(60)]
    b = [np.delete(x, pick.integers(0, len(x), len(x) // 8)) if i % 2 else pick.permutation(x) for i, x in enumerate(a)]
    expected = [distance(x, y) <= 0.2 * max(len(x), len(y)) + 1e-9 for x, y in zip(a, b, strict=True)]
    assert near_copies.similar(a, b).tolist() == expected


def test_strings_around_a_crowded_gram_are_never_broadcast(spark):
    shared, own = prose(1, 60).encode(), [prose(i, 40).encode() for i in range(2, 6)]
    sizes = [(1, 336), (1, 336), (3, 250), (2, 199)]
    rows = [(7, i, n, 100, (own[i][:100] + shared)[:size]) for i, (n, size) in enumerate(sizes)]
    around = spark.createDataFrame(rows, "gram long, around long, n long, lead int, data binary")
    found = repeats._counted(around)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == sorted(repeats.repeated_strings(around.toPandas()).itertuples(index=False, name=None))


def test_repeated_passages_stay_in_the_first_document_only(spark, no_documents):
    passage = "\n".join(" ".join(WORDS[i : i + 9]) for i in range(5))
    rows = [(1, "first one here\n" + passage), (2, passage + "\nlast line of two"), (3, "footer line with five words\nx"), (4, "y\nfooter line with five words"), (5, None), (5, ""), (None, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.text) for r in line_dedup.without_repeated_lines(docs).collect())
    assert got == Counter([*rows[:1], (2, "last line of two"), *rows[2:6], (None, "")])
    assert line_dedup.without_repeated_lines(no_documents).count() == 0
    assert line_dedup.patience([1, 2, 3, 9, 4], [2, 7, 3, 4]) == [(1, 0), (2, 2), (4, 3)]


def test_passages_go_though_each_line_has_another_first_document(spark):
    long = [" ".join(WORDS[i : i + 17]) for i in range(3)]
    short = "\n".join(" ".join(WORDS[i : i + 3]) for i in range(20, 28))
    passage = "\n".join(long)
    rows = [(1, long[0]), (2, long[1]), (3, long[2]), (10, passage), (11, "a\n" + short), (20, passage + "\nb"), (21, short + "\nc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs, 20).collect()}
    assert got == dict(rows) | {20: "b", 21: "c"}


def test_common_blocks_are_found_twice_and_in_any_order():
    assert line_dedup.common_lines([1, 2, 7, 1, 2], [1, 2], [15, 15, 5, 15, 15], 20) == [0, 1, 3, 4]
    assert line_dedup.common_lines([3, 4, 7, 1, 2], [1, 2, 8, 3, 4], [15, 15, 5, 15, 15], 20) == [0, 1, 3, 4]
    pick = np.random.default_rng(6)
    for _ in range(300):
        later, earlier = pick.integers(0, 5, 12).tolist(), pick.integers(0, 5, 12).tolist()
        words = [3 * x for x in later]
        expected = set()
        for a in range(12):
            for b in range(a + 1, 13):
                if sum(words[a:b]) >= 20 and any(earlier[k : k + b - a] == later[a:b] for k in range(12)):
                    expected |= set(range(a, b))
        assert set(line_dedup.common_lines(later, earlier, words, 20)) == expected


def test_models_hold_on_texts_they_have_not_seen(spark, data_root, documents, no_documents):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scores = quality.quality_report(spark, folder).where("held_out").join(labels, "doc_id")
    assert scores.where("predicted = quality").count() >= 0.97 * scores.count()
    languages = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    found = language.language_report(spark, folder).where("held_out").join(languages, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.95 * found.count()
    unlabelled = quality.train(documents, labels.limit(0))
    assert {r[0] for r in quality.scored(documents, unlabelled).select("quality_score").collect()} == {0.5}
    clashing = documents.withColumn("quality_score", F.lit("mine"))
    kept = quality.good_documents(clashing, labels)
    assert kept.columns == clashing.columns and kept.where("quality_score != 'mine'").isEmpty()
    und = language.with_language(documents, language.dictionaries(documents)).where("language.lang_pred = 'und'")
    assert und.count() == 3
    assert language.with_language(no_documents, {}).count() == 0


def test_all_of_a_long_text_tells_its_language(spark):
    # Two made-up languages, each with words of its own.
    pick = np.random.default_rng(5)
    words = {lang: ["".join(w) for w in pick.choice(list(letters), (3000, 7))] for lang, letters in (("aa", "abcdefgh"), ("bb", "efghijkl"))}
    sample = {lang: " ".join(pick.choice(own, 130_000)) for lang, own in words.items()}
    contents = {lang: text[-110_000:].encode() for lang, text in sample.items()}
    rows = [(1, sample["bb"][:900_000]), (2, sample["aa"][:20_000] + sample["bb"][:900_000])]
    found = language.with_language(spark.createDataFrame(rows, "doc_id long, text string"), contents)
    assert {(r.lang_pred, r.certain) for r in found.select("language.*").collect()} == {("bb", True)}
