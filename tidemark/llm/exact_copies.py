"""Finding exact copies by merging digest runs in a tree.

Every document gets a run number from its id. Within a run, equal texts collapse to one
entry: their digest, the id that stays and the number of rows. Sixteen runs at a time then
merge into one, each merge again keeping one entry per digest, until a single run is left.
The outcome travels back down the same tree. A text with very many copies is therefore
spread over all runs: no task ever meets more of it than one run holds, or sixteen entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import lower_ascii, read_table, stored

RUNS = 256
FAN_IN = 16

# Texts are equal when digest and length are.
_TEXT = ["digest", "n_bytes"]


def digests(documents: DataFrame, runs: int = RUNS) -> DataFrame:
    """Id, text digest, text length and run number of every row (NULL text: empty text)."""
    text = lower_ascii(F.coalesce("text", F.lit("")))
    return documents.select("doc_id", F.explode(F.array(text)).alias("text")).select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).cast("int").alias("run"),
    )


def exact_copies(documents: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``digest``, ``keep_id``, ``group_size``, ``kept``.

    Texts are equal when identical after lower-casing A-Z only; NULL counts as empty. Of
    equal texts the row with the largest ``doc_id`` stays (a row without an id only if none
    has one); of repeated rows with that id, one stays.
    """
    rows = stored(digests(documents, runs), "digests")
    levels = [rows.groupBy("run", *_TEXT).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))]
    while runs > 1:
        runs = -(-runs // fan_in)
        levels[-1] = stored(levels[-1].sortWithinPartitions("run", *_TEXT), "digest-run")
        levels.append(
            levels[-1]
            .groupBy(F.floor(F.col("run") / fan_in).cast("int").alias("run"), *_TEXT)
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        )
    merged = levels.pop()
    while levels:
        above = merged.withColumnRenamed("run", "above")
        merged = (
            levels.pop()
            .select("run", *_TEXT, F.floor(F.col("run") / fan_in).cast("int").alias("above"))
            .join(above, ["above", *_TEXT])
            .drop("above")
        )
    # repeated rows share their id and so their run
    again = F.row_number().over(Window.partitionBy("run", *_TEXT).orderBy(F.desc_nulls_last("doc_id")))
    return (
        rows.join(merged, ["run", *_TEXT])
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (again == 1))
        .select("doc_id", "digest", "keep_id", "group_size", "kept")
    )


def exact_copies_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of ``folder``, the document that stays of all with its text."""
    return exact_copies(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
