"""From raw documents to packed training sequences, in five stored stages."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontaminate, line_dedup, near_copies, packing, quality
from tidemark.llm.tables import read_table
from tidemark.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the folder's labels, does not reject."""
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without text go."""
    cleaned = line_dedup.without_repeated_lines(docs)
    return cleaned.where("lines_deleted = 0 or text != ''").drop("lines_deleted")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the folder's benchmark."""
    return decontaminate.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents, placed in training sequences."""
    return packing.packed(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("line-dedup", delete_repeated_lines),
    ("near-copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``, each stored before the next one reads it."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
