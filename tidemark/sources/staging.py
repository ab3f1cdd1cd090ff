"""Staging folders: inventory, schema inference and loading into the warehouse table.

The warehouse load copies staged Parquet files into a table with a fixed schema,
matching columns by name regardless of case. The table keeps the file each row
came from in a lineage column, so a file already loaded is never loaded again,
also after a crash (a row is only visible once its write job committed).
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.schemas import INTEGRATED
from tidemark.sources.sinks import append_table, create_empty

SOURCE_FILE = "_source_file"


def _qualified(spark: SparkSession, folder: str) -> str:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.makeQualified(jvm_path).toString().rstrip("/")


def _one_form(path: Column) -> Column:
    """A file's path as plain text, whether it came from a listing or, percent-encoded, from a row's metadata."""
    return F.regexp_replace(path, "^file:/+", "file:/")


def _decoded(path: Column) -> Column:
    # a plus sign stands for itself in a file's URI
    return _one_form(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))))


def _listing(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """(path, name, size) of the files under ``folder``, the name relative to it; hidden files and folders left out."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    prefix = _qualified(spark, folder) + "/"
    path = F.col("path")
    name = F.when(path.startswith(prefix), path.substr(len(prefix) + 1, 1 << 30)).otherwise(path)
    listed = reader.load(folder).select(_one_form(path).alias("path"), name.alias("name"), F.col("length").alias("size"))
    # Spark's own listing keeps folders such as _year=2024
    return listed.where(~F.col("name").rlike("(^|/)[._]"))


def list_staged_files(spark: SparkSession, folder: str) -> DataFrame:
    """(name, size) of every file under ``folder``; names relative, '/' separated.

    Files and folders whose names start with '.' or '_' are skipped. Only the listing is read,
    never file contents.
    """
    return _listing(spark, folder).select("name", "size")


_ARROW_TO_SPARK = {
    "string": "string",
    "large_string": "string",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float": "float",
    "double": "double",
    "bool": "boolean",
    "date32[day]": "date",
    "binary": "binary",
    "large_binary": "binary",
}

# Widening order of numeric types; a column whose files disagree takes the widest.
NUMERIC_ORDER = ("tinyint", "smallint", "int", "bigint", "decimal", "float", "double")


def _footer_reader(arrow_names: dict[str, str]):
    """A task function reading Parquet footers (no data pages): one row per column per file.

    Built as a closure over plain data so executors need only pandas and pyarrow.
    """

    def read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas
        import pyarrow as pa
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        def type_name(t) -> str:
            if pa.types.is_decimal(t):
                return f"decimal({t.precision},{t.scale})"
            if pa.types.is_timestamp(t):
                return "timestamp" if t.tz else "timestamp_ntz"
            return arrow_names.get(str(t), str(t))

        for batch in batches:
            rows = []
            for path in batch["path"]:
                uri = "file://" + path[len("file:"):] if path.startswith("file:/") and not path.startswith("file://") else path
                fs, inner = pafs.FileSystem.from_uri(uri)
                with fs.open_input_file(inner) as handle:
                    schema = pq.read_schema(handle)
                for position, field in enumerate(schema, start=1):
                    rows.append((path, field.name, type_name(field.type), bool(field.nullable), position))
            yield pandas.DataFrame(rows, columns=["path", "column_name", "type", "nullable", "position"])

    return read_footers


def infer_staged_schema(spark: SparkSession, location: str) -> DataFrame:
    """One row per distinct column across staged Parquet files: name, type, nullable, ordinal.

    Footers are read in parallel, one task per batch of files; the merge is a
    grouped aggregation. A column's type is the widest numeric type when files
    disagree (text if they are not all numeric); it is nullable unless every file
    declares it required; its ordinal is its position in the first file (by path)
    that has it, later-only columns following.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(location)
        .select("path")
    )
    footers = files.mapInPandas(
        _footer_reader(dict(_ARROW_TO_SPARK)), "path string, column_name string, type string, nullable boolean, position int"
    )
    ladder = F.create_map(*[x for i, t in enumerate(NUMERIC_ORDER) for x in (F.lit(t), F.lit(i))])
    family = F.when(F.col("type").startswith("decimal"), F.lit("decimal")).otherwise(F.col("type"))
    per_column = footers.withColumn("_rank", F.element_at(ladder, family)).groupBy("column_name").agg(
        F.collect_set("type").alias("_types"),
        F.max_by("type", "_rank").alias("_widest"),
        F.count_if(F.col("_rank").isNull()).alias("_other"),
        F.bool_or("nullable").alias("nullable"),
        F.min(F.struct("path", "position")).alias("_first"),
    )
    type_name = (
        F.when(F.size("_types") == 1, F.element_at("_types", 1))
        .when(F.col("_other") == 0, F.col("_widest"))
        .otherwise(F.lit("string"))
    )
    order = Window.orderBy(F.col("_first.path"), F.col("_first.position"))
    return per_column.select(
        "column_name",
        type_name.alias("type"),
        "nullable",
        F.row_number().over(order).cast("int").alias("ordinal"),
    )


def by_name(staged: DataFrame, schema: StructType, *extra) -> DataFrame:
    """Project staged columns onto ``schema``, matching names ignoring case.

    A staged column with no counterpart is dropped; a target column with none is NULL.
    """
    by_lower = {c.lower(): c for c in staged.columns}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        value = F.col(f"`{source}`") if source is not None else F.lit(None)
        cols.append(value.cast(field.dataType).alias(field.name))
    return staged.select(*cols, *extra)


def with_lineage(schema: StructType) -> StructType:
    """``schema`` plus the lineage column naming each row's staged file."""
    return StructType(schema.fields + [StructField(SOURCE_FILE, StringType(), True)])


def read_loaded(spark: SparkSession, target: str, schema: StructType = INTEGRATED) -> DataFrame:
    """The loaded table without its lineage column."""
    return spark.read.schema(with_lineage(schema)).parquet(target).select(*schema.names)


LOAD_LOG = "_loaded"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def _load_log(spark: SparkSession, target: str) -> DataFrame:
    """(kind, path) of all logged loads: the ``staged`` files they took and the ``part`` files they wrote."""
    location, shape = os.path.join(target, LOAD_LOG), "kind string, path string"
    if not _exists(spark, location):
        return spark.createDataFrame([], shape)
    return spark.read.schema(shape).option("recursiveFileLookup", "true").parquet(location)


def _literal(path: str) -> str:
    """``path`` for a reader that would take brackets and stars as patterns."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def _unlogged(spark: SparkSession, target: str, log: DataFrame) -> DataFrame:
    parts = log.where("kind = 'part'").select("path")
    return _listing(spark, target, "*.parquet").select("path").join(parts, "path", "left_anti")


def _recovered(spark: SparkSession, target: str, log: DataFrame, schema: StructType) -> DataFrame:
    """Staged files of loads that committed their rows but stopped before logging, from the lineage column of their parts."""
    unlogged = [_literal(r[0]) for r in _unlogged(spark, target, log).collect()]
    if not unlogged:
        return spark.createDataFrame([], "path string")
    lineage = spark.read.schema(with_lineage(schema)).parquet(*unlogged)
    return lineage.select(_decoded(F.col(SOURCE_FILE)).alias("path")).where("path is not null").distinct()


def copy_into(spark: SparkSession, staged: str, target: str, schema: StructType = INTEGRATED) -> DataFrame:
    """Append staged Parquet files not yet loaded into ``target``; returns the loaded table.

    The target is created empty with the fixed schema when missing. Files are told
    apart by path; their rows keep duplicates exactly as staged. Each load is
    recorded in a small log next to the data (hidden from readers of the table),
    so deciding what is already loaded does not scan the table. The log and the
    listings are compared as tables; only the paths still to load reach the driver.
    """
    if not _exists(spark, target):
        create_empty(spark, with_lineage(schema), target)
    log = _load_log(spark, target)
    recovered = _recovered(spark, target, log, schema)
    loaded = log.where("kind = 'staged'").select("path").union(recovered)
    waiting = _listing(spark, staged).select("path").join(loaded, "path", "left_anti")
    pending = sorted(r[0] for r in waiting.collect())
    if pending:
        fresh = spark.read.option("mergeSchema", "true").parquet(*map(_literal, pending))
        append_table(by_name(fresh, schema, F.col("_metadata.file_path").alias(SOURCE_FILE)), target)
        taken = spark.createDataFrame([(path,) for path in pending], "path string").union(recovered)
        entry = taken.select(F.lit("staged").alias("kind"), "path").union(
            _unlogged(spark, target, log).select(F.lit("part").alias("kind"), "path")
        )
        entry.coalesce(1).write.parquet(os.path.join(target, LOAD_LOG, uuid.uuid4().hex))
    return read_loaded(spark, target, schema)
