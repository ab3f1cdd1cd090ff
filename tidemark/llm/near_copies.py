"""Grouping near copies by order min-hash and banded alignment.

A text's k-mers are its runs of three words, each labelled with its occurrence number. Each
of ``TABLES`` hash functions picks the text's two smallest k-mers and keeps them in text
order; texts with an equal pick are candidates. The order makes the pick sensitive to edit
distance, not only to shared words. With 48 tables, two texts of 300 words that differ in a
fifth of them share a pick in about 99 of 100 cases. Every text is first compared with one hub,
the heaviest text of most of its sets, which lies in the middle of its near copies; this
connects most of a group at a cost of one comparison a text. In sets that still hold unconnected
texts, sketches of their words are compared in blocks of fixed size; they rule out most unlike
pairs before any text is read, and never a near copy. Every pair that they leave is compared
in one of its sets, unless its texts are connected by then. A comparison aligns the two
word sequences within a band as wide as the allowed edits; texts are near copies when the edit
distance is at most a fifth of the longer one's words. Groups are the
connected components of these links.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import parted, read_table, stored
from tidemark.llm.words import grams, mixed, word_hashes

K = 3
TABLES = 48
PICKED = 2
SIMILARITY = 0.8

_SEEDS = mixed(np.arange(1, TABLES + 1, dtype=np.uint64)) | np.uint64(1)
_FIRST_BAND = 12
_CELLS = 1 << 15
_LARGEST = np.uint64(2**64 - 1)
_SKETCH_LONGS = 16
_FAR = 1 << 28
# Texts of one set whose sketches a task holds at once, and pairs of them.
_BLOCK = 4096
_PAIRS = 1 << 20
# So many texts are aligned with as many others in one go.
_TILE = 128
# Classes of words whose counts tell most unlike texts apart before they are aligned.
_COUNTS = 1024


def picks(text: str | None) -> np.ndarray:
    """For each table, a hash of the text's smallest labelled k-mers in text order; none without words."""
    found = grams(word_hashes(text), K)
    if not len(found):
        return np.empty(0, np.int64)
    order = np.argsort(found, kind="stable")
    ranks = np.arange(len(found))
    new = np.concatenate(([True], found[order][1:] != found[order][:-1]))
    occurrence = np.empty(len(found), np.uint64)
    occurrence[order] = ranks - np.maximum.accumulate(np.where(new, ranks, 0))
    labelled = mixed(found + occurrence * np.uint64(0xA24BAED4963EE407))
    key = np.arange(TABLES, dtype=np.uint64)
    smallest = np.empty((TABLES, min(PICKED, len(found))), np.int64)
    at_once = max(1, _CELLS // len(found))
    for start in range(0, TABLES, at_once):
        values = labelled * _SEEDS[start : start + at_once, None]
        values ^= values >> np.uint64(29)
        for place in smallest[start : start + at_once].T:
            place[:] = values.argmin(axis=1)
            values[np.arange(len(values)), place] = _LARGEST
    for place in np.sort(smallest, axis=1).T:
        key = mixed(key * np.uint64(31) + labelled[place])
    return key.view(np.int64)


def word_bits(words: np.ndarray) -> np.ndarray:
    """A bit for each word's hash, by occurrence: a text with few edits lacks few of another's bits."""
    order = np.sort(words)
    ranks = np.arange(len(order))
    new = np.concatenate(([True], order[1:] != order[:-1])) if len(order) else np.empty(0, bool)
    occurrence = (ranks - np.maximum.accumulate(np.where(new, ranks, 0))).astype(np.uint64)
    bits = np.zeros(64 * _SKETCH_LONGS, np.uint8)
    bits[mixed(order + occurrence * np.uint64(0xA24BAED4963EE407)) % np.uint64(len(bits))] = 1
    return np.packbits(bits).view(np.int64)


def _banded(a: list[np.ndarray], b: list[np.ndarray], band: int) -> np.ndarray:
    """Edit distance of each pair of word sequences within ``band`` diagonals; too large beyond it."""
    n, m = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    rows, width = n.max(), 2 * band + 1
    left = np.zeros((len(a), rows), np.uint32)
    right = np.zeros((len(b), max(rows, m.max()) + width), np.uint32)
    for i, (x, y) in enumerate(zip(a, b, strict=True)):
        left[i, : len(x)] = x
        right[i, band : band + len(y)] = y
    steps = np.arange(width, dtype=np.int32)
    row = np.where(steps >= band, steps - band, _FAR).astype(np.int32) + np.zeros((len(a), 1), np.int32)
    result = np.full(len(a), _FAR, np.int32)
    inside = np.abs(m - n) <= band
    last = np.clip(m - n + band, 0, width - 1)
    for i in range(rows + 1):
        done = inside & (n == i)
        if done.any():
            result[done] = row[done, last[done]]
        if i == rows:
            break
        changed = row + (right[:, i + 1 - 1 : i + width] != left[:, i : i + 1])
        changed[:, :-1] = np.minimum(changed[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(changed - steps, axis=1) + steps
    return result


def similar(a: list[np.ndarray], b: list[np.ndarray], similarity: float = SIMILARITY) -> np.ndarray:
    """Which pairs of word sequences differ by few enough edits."""
    longer = np.array([max(len(x), len(y)) for x, y in zip(a, b, strict=True)])
    allowed = np.floor((1 - similarity) * longer + 1e-9).astype(int)
    answer = np.zeros(len(a), bool)
    todo = np.array([i for i, (x, y) in enumerate(zip(a, b, strict=True)) if abs(len(x) - len(y)) <= allowed[i]], int)
    for whole in (False, True):
        todo = todo[np.argsort(longer[todo], kind="stable")]
        for start in range(0, len(todo), 64):
            part = todo[start : start + 64]
            band = int(allowed[part].max()) if whole else min(int(allowed[part].max()), _FIRST_BAND)
            answer[part] = _banded([a[i] for i in part], [b[i] for i in part], band) <= allowed[part]
        # the narrow band proves likeness but not the lack of it; too few words in common does
        todo = np.array([i for i in todo if not answer[i] and _in_common(a[i], b[i]) >= longer[i] - allowed[i]], int)
    return answer


def _in_common(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two texts share, each as often as both have it."""
    words, counts = np.unique(np.concatenate((a, b)), return_counts=True)
    mine, own = np.unique(a, return_counts=True)
    own_all = np.zeros(len(words), int)
    own_all[np.searchsorted(words, mine)] = own
    return int(np.minimum(own_all, counts - own_all).sum())


def _with_picks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        words = [word_hashes(text) for text in batch["text"]]
        yield pd.DataFrame(
            {
                "node": batch["node"],
                "words": [len(each) for each in words],
                "bits": [word_bits(each) for each in words],
                "picks": [picks(text) for text in batch["text"]],
            }
        )


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        a, b = ([word_hashes(text).astype(np.uint32) for text in batch[side]] for side in ("text", "hub_text"))
        yield batch.loc[similar(a, b), ["node", "hub", "label", "hub_label"]]


def _with_hubs(waiting: DataFrame) -> DataFrame:
    """Each text with one hub: the heaviest text of most of its sets, if their lengths allow it."""
    hubs = waiting.groupBy("pick").agg(F.max(F.struct("weight", "node", "words", "label")).alias("hub"))
    longer, shorter = F.greatest("words", "hub.words"), F.least("words", "hub.words")
    pairs = (
        waiting.join(stored(hubs, "hubs"), "pick")
        .where((F.col("node") != F.col("hub.node")) & (longer - shorter <= (1 - SIMILARITY) * longer + 1e-9))
        .groupBy("node", F.col("hub.node").alias("hub"))
        .agg(F.count("*").alias("sets"), F.any_value("label").alias("label"), F.any_value("hub.label").alias("hub_label"))
    )
    nearest = F.max(F.struct("sets", "hub", "label", "hub_label")).alias("nearest")
    return pairs.groupBy("node").agg(nearest).select("node", "nearest.hub", "nearest.label", "nearest.hub_label")


def _met_before(rows: pd.DataFrame) -> np.ndarray:
    """Bits for the sets of smaller ``pick`` that rows of a block share, the largest first; two rows with a common bit met there."""
    picks = rows["picks"].to_list()
    owner, pick = np.repeat(np.arange(len(picks)), [len(x) for x in picks]), np.concatenate(picks)
    earlier = pick < rows["pick"].iloc[0]
    _, place, sizes = np.unique(pick[earlier], return_inverse=True, return_counts=True)
    rank = np.empty(len(sizes), np.int64)
    rank[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes))
    shared = sizes[place] > 1
    owner, rank = owner[earlier][shared], rank[place[shared]]
    met = np.zeros((-(-(sizes > 1).sum() // 64), len(rows)), np.uint64)
    np.bitwise_or.at(met, (rank // 64, owner), np.uint64(1) << (rank % 64).astype(np.uint64))
    return met


def _likely_places(rows: pd.DataFrame, most: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of ``left`` and ``right`` texts of one block that lengths and word bits don't tell apart.

    The rows come the heaviest first; each left text gives its ``most`` heaviest pairs. With
    ``picks``, pairs that also meet in a set of smaller ``pick`` are left to that set.
    """
    words, label, guest, rare = (rows[name].to_numpy() for name in ("words", "label", "guest", "rare"))
    lefts, right = np.flatnonzero(rows["left"]), np.flatnonzero(rows["right"])
    if not len(lefts) or not len(right):
        return
    bits = np.stack(rows["bits"].to_numpy()).view(np.uint64)
    total = np.bitwise_count(bits).sum(axis=1, dtype=np.int32)
    met, at_once = None, max(1, _PAIRS // len(right))
    for start in range(0, len(lefts), at_once):
        left = lefts[start : start + at_once, None]
        allowed = np.floor((1 - SIMILARITY) * np.maximum(words[left], words[right]) + 1e-9)
        likely = (label[left] != label[right]) & (np.abs(words[left] - words[right]) <= allowed)
        # two texts that both are left ones somewhere, or both guests, meet in another place too
        likely &= ~(rare[right] & (right > left)) & ~(guest[left] & guest[right])
        if not likely.any():
            continue
        common = np.zeros(likely.shape, np.int32)
        for one in bits.T:
            common += np.bitwise_count(one[left] & one[right])
        likely &= np.maximum(total[left], total[right]) - common <= allowed
        if most:
            likely &= np.cumsum(likely, axis=1) <= most
        one, other = np.nonzero(likely)
        one, other = left[one, 0], right[other]
        if "picks" in rows and len(one):
            met = _met_before(rows) if met is None else met
            for sets in met:
                new = (sets[one] & sets[other]) == 0
                one, other = one[new], other[new]
        if len(one):
            yield one, other


def likely_pairs(rows: pd.DataFrame, most: int | None) -> Iterator[pd.DataFrame]:
    """Likely pairs of one block as nodes and labels, the heavier text as ``hub``."""
    nodes, labels = rows["node"].to_numpy(), rows["label"].to_numpy()
    for found in _likely_places(rows, most):
        hub, node = np.sort(np.stack(found), axis=0)
        yield pd.DataFrame({"node": nodes[node], "hub": nodes[hub], "label": labels[node], "hub_label": labels[hub]})


def _partners(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """The texts of one block that are in likely pairs, each with the nodes of its ``partners``.

    The pairs of every ``_TILE`` texts with as many others become a ``block`` of their own, as comparing them takes long.
    """
    found = list(_likely_places(rows, None))
    if not found:
        return
    one, other = (np.concatenate(x) for x in zip(*found, strict=True))
    tile = one // _TILE * len(rows) + other // _TILE
    order = np.lexsort((one, tile))
    one, other, tile = one[order], other[order], tile[order]
    nodes, edges = rows["node"].to_numpy(), np.flatnonzero(np.concatenate(([True], tile[1:] != tile[:-1], [True])))
    for first, end in zip(edges[:-1], edges[1:], strict=True):
        places = np.union1d(one[first:end], other[first:end])
        partners = np.split(nodes[other[first:end]], np.searchsorted(one[first:end], places[1:]))
        block = mixed(rows["block"].to_numpy()[:1].view(np.uint64) + tile[first : first + 1].astype(np.uint64)).view(np.int64)[0]
        yield rows.iloc[places][["node", "label"]].assign(block=block, partners=partners)


def _word_counts(words: np.ndarray) -> np.ndarray:
    """How many words fall into each of ``_COUNTS`` classes, 255 at most."""
    return np.minimum(np.bincount((mixed(words) % np.uint64(_COUNTS)).astype(np.int64), minlength=_COUNTS), 255).astype(np.uint8)


def linked(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Near copies among the likely pairs of one block that connect all its texts that any of them connects.

    Pairs of texts that are connected by then are not compared. Of each two groups, first one
    pair is compared, then twice as many each time.
    """
    nodes, partners = rows["node"].to_numpy(), rows["partners"].to_list()
    order = np.argsort(nodes)
    a = np.repeat(np.arange(len(nodes)), [len(x) for x in partners])
    b = order[np.searchsorted(nodes, np.concatenate(partners), sorter=order)]
    hashes = [word_hashes(text) for text in rows["text"]]
    counts = np.stack([_word_counts(words) for words in hashes])
    total, size = counts.sum(axis=1, dtype=np.int64), np.array([len(words) for words in hashes])
    words = [x.astype(np.uint32) for x in hashes]
    group = np.unique(rows["label"], return_inverse=True)[1]
    at_once = 1
    while len(a):
        one, other = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        order = np.lexsort((other, one))
        order = order[one[order] != other[order]]
        a, b, key = a[order], b[order], one[order] * len(nodes) + other[order]
        first = np.arange(len(key)) - np.searchsorted(key, key) < at_once
        now, then, a, b = a[first], b[first], a[~first], b[~first]
        for start in range(0, len(now), _BLOCK):
            x, y = now[start : start + _BLOCK], then[start : start + _BLOCK]
            common = np.minimum(counts[x], counts[y]).sum(axis=1, dtype=np.int64)
            alike = np.maximum(total[x], total[y]) - common <= np.floor((1 - SIMILARITY) * np.maximum(size[x], size[y]) + 1e-9)
            x, y = x[alike], y[alike]
            near = similar([words[i] for i in x], [words[i] for i in y]) if len(x) else alike[:0]
            for i, j in zip(x[near], y[near], strict=True):
                group[group == group[i]] = group[j]
            yield pd.DataFrame({"node": nodes[x[near]], "hub": nodes[y[near]]})
        at_once *= 2


def _of_blocks(batches: Iterator[pd.DataFrame], find: Callable[[pd.DataFrame], Iterator[pd.DataFrame]]) -> Iterator[pd.DataFrame]:
    """What ``find`` gives for each block of one task's rows; those of a ``block`` follow each other."""
    rest, found, size = [], [], 0
    for batch in itertools.chain(batches, (None,)):
        blocks = [] if batch is None else [rows for _, rows in batch.groupby("block", sort=False)]
        if rest and (not blocks or blocks[0]["block"].iloc[0] != rest[0]["block"].iloc[0]):
            blocks, rest = [pd.concat(rest, ignore_index=True), *blocks], []
        elif rest:
            blocks[0], rest = pd.concat([*rest, blocks[0]], ignore_index=True), []
        if batch is not None and blocks:
            rest = [blocks.pop()]
        for rows in blocks:
            for some in find(rows.reset_index(drop=True)):
                found.append(some)
                size += len(some)
                if size > _PAIRS:
                    yield pd.concat(found, ignore_index=True)
                    found, size = [], 0
    if found:
        yield pd.concat(found, ignore_index=True)


def _dealt(waiting: DataFrame, sketches: DataFrame) -> DataFrame:
    """Sets that hold unconnected texts, dealt into blocks of bounded size, with ``sketches``.

    In each set, texts without its commonest label (``rare``) are compared with all others. Both
    are dealt into parts, and each two parts are a block, where a text is a ``left`` one, a
    ``right`` one or both. So the texts of a large connected group are not repeated for each other.
    """
    # near copies have lengths in one class or in neighbouring ones, so each class of a large set and the one below it are a set
    length = F.floor(F.log("words") / math.log(1.01 / SIMILARITY)).cast("int")
    large = F.count("*").over(Window.partitionBy("pick")) > _BLOCK
    sets = waiting.withColumns({"length": length, "large": large})
    sets = sets.withColumn("class", F.explode(F.when(F.col("large"), F.array("length", F.col("length") + 1)).otherwise(F.array(F.lit(-1)))))
    every = Window.partitionBy("pick", "class")
    sets = sets.withColumns({"guest": F.col("class") > F.col("length"), "rare": F.col("label") != F.mode("label").over(every)})
    parts = {"lefts": F.count_if("rare").over(every), "rights": F.count("*").over(every)}
    sets = sets.withColumns({name: F.ceil(2 * rows / _BLOCK).cast("int") for name, rows in parts.items()}).where("lefts > 0")
    sets = sets.withColumns({name[:-1]: F.pmod(F.xxhash64("node"), name).cast("int") for name in parts})

    def place(i: Column, j: Column, left: Column, right: Column) -> Column:
        return F.struct(F.xxhash64("pick", "class", i, j).alias("block"), left.alias("left"), right.alias("right"))

    yes, no, left, right, rare = F.lit(True), F.lit(False), F.col("left"), F.col("right"), F.col("rare")
    as_right = F.transform(F.sequence(F.lit(0), F.col("lefts") - 1), lambda i: place(i, right, rare & (i == left), yes))
    others = F.filter(F.sequence(F.lit(0), F.col("rights") - 1), lambda j: rare & (j != right))
    places = F.explode(F.concat(as_right, F.transform(others, lambda j: place(left, j, yes, no)))).alias("place")
    rows = sets.select(places, "pick", "node", "words", "weight", "label", "guest", "rare").select("place.*", "*").drop("place")
    return rows.join(sketches, "node").repartition("block").sortWithinPartitions("block", F.desc("weight"), F.desc("node"))


def _likely(waiting: DataFrame, sketches: DataFrame, most: int | None) -> DataFrame:
    """Pairs of unconnected texts in the same set that may be near copies; the ``most`` heaviest of a text in a block."""
    find = partial(_of_blocks, find=partial(likely_pairs, most=most))
    return _dealt(waiting, sketches).mapInPandas(find, "node long, hub long, label long, hub_label long").distinct()


def _all_linked(waiting: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between all unconnected near copies in the same set. Each likely pair is compared in one of its sets.

    A text is sent once to each block that compares it, not once for each pair.
    """
    picks = waiting.groupBy("node").agg(F.collect_list("pick").alias("picks"))
    found = _dealt(waiting, sketches.join(picks, "node")).mapInPandas(
        partial(_of_blocks, find=_partners), "block long, node long, label long, partners array<long>"
    )
    # little data can be much work, so the tasks are not merged by their size
    tasks = int(waiting.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(found, "candidates").join(texts, "node").repartition(tasks, "block").sortWithinPartitions("block")
    return stored(blocks.mapInPandas(partial(_of_blocks, find=linked), "node long, hub long"), "near-copies")


def _links(waiting: DataFrame, sketches: DataFrame, each: DataFrame) -> DataFrame:
    """Pairs of near copies, ``node`` and ``hub``, that connect the texts in every set of equal picks.

    ``waiting`` has a row for each text of each set: ``pick``, ``node``, ``words``, ``weight`` (the
    heaviest becomes hub) and ``label`` (texts with the same one are known to be connected);
    ``sketches`` has the word ``bits`` and ``each`` the ``text`` of every ``node``. At first every
    text is compared with one hub only, then with the heaviest that it may be a near copy of. This
    connects nearly all of each group. The last step compares all pairs that are left in a set, so
    no near copies that share a pick stay apart.
    """
    texts, hub_texts = each.select("node", "text"), each.select(F.col("node").alias("hub"), F.col("text").alias("hub_text"))
    links = each.select("node", F.col("node").alias("hub")).limit(0)
    for first in (True, False):
        if waiting.isEmpty():
            return links
        pairs = stored(_with_hubs(waiting) if first else _likely(waiting, sketches, 1), "candidates")
        found = stored(pairs.join(texts, "node").join(hub_texts, "hub").mapInPandas(_verified, pairs.schema), "near-copies")
        links = links.unionByName(found.select("node", "hub"))
        if not found.isEmpty():
            joined = components(found.select(F.col("label").alias("node"), F.col("hub_label").alias("hub")))
            waiting = _relabelled(waiting, joined.withColumnRenamed("node", "label"), "label")
        mixed_sets = waiting.groupBy("pick").agg(F.min("label").alias("least"), F.max("label").alias("most"))
        waiting = stored(waiting.join(mixed_sets.where("least != most").select("pick"), "pick"), "waiting")
    return links if waiting.isEmpty() else links.unionByName(_all_linked(waiting, sketches, texts))


def _relabelled(rows: DataFrame, joined: DataFrame, label: str) -> DataFrame:
    """``rows`` with each label replaced by that of the component it has joined."""
    return rows.join(joined, label, "left").withColumn(label, F.coalesce("component", label)).drop("component")


def components(links: DataFrame) -> DataFrame:
    """The smallest node of every node's connected component: ``node``, ``component``.

    ``links`` has ``node`` and ``hub``, in any order. Each step points every node at the
    smallest one near it, first among larger and then among smaller neighbours; the links
    become stars around the smallest node in a number of steps that grows with the logarithm
    of a component's size.
    """
    edges = stored(links.select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub")).distinct(), "links")
    before = None
    while before != (now := edges.agg(F.count("*"), F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))).first()):
        before = now
        both = edges.union(edges.select("hub", "node"))
        least = both.groupBy("node").agg(F.min("hub").alias("least")).select("node", F.least("node", "least").alias("least"))
        edges = both.where("hub > node").join(least, "node").select(F.col("hub").alias("node"), F.col("least").alias("hub")).distinct()
        least = edges.groupBy("node").agg(F.min("hub").alias("least"))
        linked = edges.join(least, "node").select(F.explode(F.array("node", "hub")).alias("node"), F.col("least").alias("hub"))
        edges = stored(linked.where("node != hub").distinct(), "links")
    return edges.select("node", F.col("hub").alias("component"))


def near_copies(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``node``, ``group_id``, ``group_size``, ``kept``.

    ``node`` is a hash of the text; ``group_id`` is the smallest ``doc_id`` of the near copies
    (NULL if none has one), ``group_size`` the number of their rows, and ``kept`` marks the
    row that stands for the group (and its repetitions). Exact copies are near
    copies, so all NULL and empty texts form one group.
    """
    texts = documents.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"), "text")
    nodes = stored(texts.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "texts")
    sketches = stored(
        texts.select("node", "text").mapInPandas(_with_picks, "node long, words int, bits array<long>, picks array<long>"), "sketches"
    )
    sketches = sketches.dropDuplicates(["node"])
    picked = stored(sketches.select("node", "words", F.explode("picks").alias("pick")), "text-picks")
    sets = picked.groupBy("pick").agg(F.count("*").alias("members")).where("members > 1")
    shared = stored(picked.join(sets, "pick"), "shared-picks")
    weights = stored(shared.groupBy("node").agg(F.sum("members").alias("weight")), "candidate-weights")
    waiting = shared.join(weights, "node").select("pick", "node", "words", "weight", F.col("node").alias("label"))
    candidates, _ = parted(texts, weights.select("node"), F.col("node"))
    each = candidates.join(weights, "node", "left_semi").groupBy("node").agg(F.any_value("text").alias("text"))
    links = _links(stored(waiting, "waiting"), sketches.select("node", "bits"), stored(each, "candidate-texts"))
    grouped = stored(
        nodes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node")), "grouped-texts"
    )
    groups = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("first_id").isNull().alias("last"), "first_id", "node")).alias("chosen"),
        F.sum("copies").alias("group_size"),
    )
    members = grouped.join(groups, "component").select(
        "node", F.col("chosen.first_id").alias("group_id"), "group_size", (F.col("node") == F.col("chosen.node")).alias("chosen")
    )
    kept = F.col("chosen") & F.col("doc_id").eqNullSafe(F.col("group_id"))
    return texts.select("doc_id", "node").join(stored(members, "grouped-texts"), "node").withColumn("kept", kept).drop("chosen")


def near_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document of ``folder`` belongs to."""
    return near_copies(read_table(spark, folder, "documents")).select("doc_id", "group_id", "group_size", "kept")


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """One row of each group of near copies, columns as they are: the one with the smallest id.

    Of repeated rows with the same id and text, one stays.
    """
    rows = stored(near_copies(documents), "near-copies")
    node = F.xxhash64(F.coalesce(documents["text"], F.lit("")))
    # texts without copies are not shuffled
    grouped, alone = parted(documents, rows.where("group_size > 1").select("node"), node)
    kept = rows.where("kept").groupBy("doc_id", "node").agg(F.count("*").alias("copies"))
    kept = stored(kept.select(F.struct("doc_id", "node", "copies").alias("_kept")), "kept-texts")
    same = documents["doc_id"].eqNullSafe(F.col("_kept.doc_id")) & (node == F.col("_kept.node"))
    found = grouped.join(kept, same)
    repeated = found.where("_kept.copies > 1").dropDuplicates(["_kept"])
    return found.where("_kept.copies = 1").unionByName(repeated).drop("_kept").unionByName(alone)
