"""Finding benchmark passages in training documents by winnowed fingerprints.

A *word* is a run of ASCII digits and letters (A-Z lower-cased) and of any characters
beyond ASCII. Every run of ten benchmark words is a *window*; an item of fewer words
is one window as a whole. A document word is *hit* when it lies in an occurrence of a
window.

Winnowing finds the occurrences without comparing all windows: of the six 5-word grams
inside ten words, the one with the smallest hash (the leftmost of equals) is the
fingerprint. Equal windows choose equal fingerprints at equal places, so every shared
run of ten words or more shares one. Documents and benchmark meet on fingerprints only;
each meeting is then extended word by word to both sides, which also proves it. Items
of fewer than ten words are their own fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import let, lower_ascii, parted, read_table, stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
GRAM = 5


def words_of(text: Column) -> Column:
    """The words of ``text`` in order; none for NULL."""
    words = F.array_remove(F.split(lower_ascii(text), BETWEEN_WORDS), "")
    return F.coalesce(words, F.array().cast("array<string>"))


def gram_for(span: int) -> int:
    """Words of a fingerprint when windows have ``span`` words."""
    return GRAM if span == WINDOW else span


def fingerprints(words: Column, span: int) -> Column:
    """Winnowed fingerprints of ``words``, one at least in every run of ``span`` words.

    Each is a bigint: the hash of a gram in the upper 32 bits, the place of its first word
    (from 0) in the lower ones, so that the smaller hash wins and then the earlier place.
    """
    gram = gram_for(span)

    def hashed(word: Column, i: Column) -> Column:
        return F.shiftleft(F.hash(word, *[F.get(words, i + j) for j in range(1, gram)]).cast("bigint"), 32) + i

    def winnowed(grams: Column) -> Column:
        beside = range(1, span - gram + 1)
        if beside:
            grams = F.transform(grams, lambda g, i: F.least(g, *[F.get(grams, i + j) for j in beside]))
        return F.array_distinct(F.slice(grams, 1, F.size(words) - (span - 1)))

    none = F.array().cast("array<bigint>")
    return F.when(F.size(words) >= span, let(F.transform(words, hashed), winnowed)).otherwise(none)


def _marks(words: Column, spans: list[int]) -> Column:
    """The fingerprints of ``words`` for windows of each of ``spans`` words, as (span, fp, at)."""

    def mark(span: int):
        return lambda p: F.struct(
            F.lit(span).alias("span"),
            F.shiftright(p, 32).cast("int").alias("fp"),
            p.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("at"),
        )

    return F.concat(*[F.transform(fingerprints(words, span), mark(span)) for span in spans])


def _around(words: Column, mark: Column) -> Column:
    """The words that may share a window with a fingerprint; ``lead`` of them come before it."""
    beside = F.when(mark["span"] == WINDOW, WINDOW - GRAM).otherwise(0)
    lead = F.least(mark["at"], beside)
    near = F.slice(words, mark["at"] - lead + 1, lead + mark["span"])
    return F.struct(lead.alias("lead"), near.alias("words"))


def window_lengths(benchmark: DataFrame) -> list[int]:
    """The lengths of the items' windows, in words: ten, and those of shorter items."""
    length = F.least(F.size(words_of(F.col("text"))), F.lit(WINDOW)).alias("length")
    return sorted(r.length for r in benchmark.select(length).where("length > 0").distinct().collect())


def benchmark_fingerprints(benchmark: DataFrame, spans: list[int]) -> DataFrame:
    """Fingerprints of all items, with the items that have each in the same surroundings."""
    words = F.col("words")
    span = F.least(F.size(words), F.lit(WINDOW))
    marks = F.coalesce(*[F.when(span == n, _marks(words, [n])) for n in spans or [WINDOW]])
    return (
        benchmark.select("item_id", F.explode(F.array(words_of(F.col("text")))).alias("words"))
        .where(F.size(words) > 0)
        .select("item_id", "words", F.explode(marks).alias("mark"))
        .select("item_id", "mark.span", "mark.fp", _around(words, F.col("mark")).alias("item"))
        .groupBy("span", "fp", "item")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _same_run(a: Column, b: Column, length: Column) -> Column:
    """How many words ``a[i] == b[i]`` for i = 0, 1, ... below ``length`` before the first that differ."""
    differs = F.transform(F.sequence(F.lit(0), length), lambda i: (i >= length) | (F.get(a, i) != F.get(b, i)))
    return (F.array_position(differs, True) - 1).cast("int")


def _shared(mark: Column, here: Column, item: Column) -> Column:
    """The document's words (first and last, from 1) in the common run around a fingerprint.

    NULL if that run is shorter than a window.
    """
    gram = F.when(mark["span"] == WINDOW, GRAM).otherwise(mark["span"])
    back = [F.reverse(F.slice(side["words"], 1, side["lead"])) for side in (here, item)]
    ahead = [F.slice(side["words"], side["lead"] + 1, F.lit(WINDOW)) for side in (here, item)]
    before = _same_run(*back, F.least(here["lead"], item["lead"]))
    after = _same_run(*ahead, F.least(F.size(ahead[0]), F.size(ahead[1])))
    run = F.struct((mark["at"] + 1 - before).alias("first"), (mark["at"] + after).alias("last"))
    return F.when((after >= gram) & (before + after >= mark["span"]), run)


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, the spans hit and the items that hit them.

    Columns: ``doc_id``, ``text_hash``, ``n_words``, ``spans`` (word ranges ``first`` to
    ``last``, from 1, in order; they may overlap) and ``items``. Repeated rows give repeated
    results; NULL and empty texts have no words; an empty benchmark hits nothing; an item
    without an id hits words but is not listed.
    """
    spans = window_lengths(benchmark)
    known = stored(benchmark_fingerprints(benchmark, spans), "benchmark-fingerprints")
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    # the first mark of a document stands for the document itself and meets nothing
    itself = F.array(F.expr("named_struct('span', 0, 'fp', 0, 'at', 0)"))
    marked = texts.select(
        "doc_id",
        "text_hash",
        let(
            words_of(F.col("text")),
            lambda w: F.struct(
                F.size(w).alias("n_words"), (F.concat(itself, _marks(w, spans)) if spans else itself).alias("marks")
            ),
        ).alias("w"),
    ).select("doc_id", "text_hash", "w.n_words", F.explode("w.marks").alias("mark"))
    met = (
        marked.withColumns({"span": F.col("mark.span"), "fp": F.col("mark.fp")})
        .join(known.select("span", "fp", F.lit(True).alias("met")).distinct(), ["span", "fp"], "left")
        .where("span = 0 or met")
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            F.count_if(F.col("span") == 0).cast("int").alias("copies"),
            F.collect_set(F.when(F.col("span") > 0, F.col("mark"))).alias("marks"),
        )
    )
    met = stored(met, "documents-with-fingerprints")
    candidates = met.where(F.size("marks") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "marks"
    )
    # stored by themselves, the few candidates have a known size that may allow a broadcast
    candidates = stored(candidates, "contamination-candidates")
    # where they can't be broadcast, texts without fingerprints still are not shuffled
    marked_texts, _ = parted(texts, candidates.select("_hash"), F.col("text_hash"))
    proven = (
        marked_texts.join(
            candidates,
            F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")),
        )
        .select(
            "doc_id",
            "text_hash",
            F.explode(
                let(
                    words_of(F.col("text")),
                    lambda w: F.transform("marks", lambda m: F.struct(m.alias("mark"), _around(w, m).alias("here"))),
                )
            ).alias("m"),
        )
        .select("doc_id", "text_hash", "m.mark", "m.here", "m.mark.span", "m.mark.fp")
        .join(known, ["span", "fp"])
        .select("doc_id", "text_hash", "items", _shared(F.col("mark"), F.col("here"), F.col("item")).alias("run"))
        .where("run is not null")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.array_sort(F.collect_set("run")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    none = proven.schema
    return (
        met.join(proven, same, "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            *[F.coalesce(c, F.array().cast(none[c].dataType)).alias(c) for c in ("spans", "items")],
        )
    )


def words_hit(spans: Column) -> Column:
    """Words covered by word ranges in order of their first word, each counted once."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("last"))

    def add(done: Column, s: Column) -> Column:
        new = F.greatest(s["last"] - F.greatest(s["first"] - 1, done["last"]), F.lit(0))
        return F.struct((done["n"] + new).alias("n"), F.greatest(done["last"], s["last"]).alias("last"))

    return F.aggregate(spans, start, add)["n"]


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document of ``folder`` is benchmark text, and of which items."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    n_hit = words_hit(F.col("spans")).cast("long")
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "spans",
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark window, with their columns as they are."""
    hit = (
        contamination(documents, benchmark)
        .where(F.size("spans") > 0)
        .select(F.col("doc_id").alias("_hit_id"), F.col("text_hash").alias("_hit_hash"))
        .distinct()
    )
    hit = stored(hit, "contaminated")
    text_hash = F.xxhash64(documents["text"])
    doubtful, clean = parted(documents, hit.select("_hit_hash"), text_hash)
    same = documents["doc_id"].eqNullSafe(F.col("_hit_id")) & (text_hash == F.col("_hit_hash"))
    return doubtful.join(hit, same, "left_anti").unionByName(clean)
