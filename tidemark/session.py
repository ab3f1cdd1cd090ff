"""Spark session settings and the shared working folder for stored layers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tidemark job relies on: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion from real sizes) and UTC dates.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Partition sizing on a cluster: shuffles start wide and adaptive execution
# coalesces them to about 256 MB each; scans split files into pieces of that size.
# With about 100 bytes per transaction row that is 2-3 million rows per task, in
# line with the hot-key threshold (``tidemark.skew.rowsPerTask``).
CLUSTER_CONF = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "16384",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "4096",
    # per-id streaming state (first-seen ids, clean-table counts) can outgrow memory
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None,
    app_name: str = "tidemark",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster leave ``master`` as None so spark-submit decides; pass
    ``spark.checkpoint.dir`` pointing at a shared folder in ``conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    chosen = dict(conf or {})
    if shuffle_partitions:
        chosen["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in {**DEFAULT_CONF, **chosen}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not _is_local(spark):
        for key, value in CLUSTER_CONF.items():
            if key not in chosen:
                spark.conf.set(key, value)
    return spark


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) client."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    context = _context(spark)
    master = context.master if context is not None else spark.conf.get("spark.master", "")
    return master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored layers.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local session with neither set gets a fresh private folder; a cluster must name
    a shared folder, since executors cannot see each other's disks.
    """
    context = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and context is not None:
        root = context.getCheckpointDir()
    if root:
        if context is not None and context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tidemark-")
    spark.conf.set("spark.checkpoint.dir", root)
    if context is not None:
        context.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), "tidemark-runs", f"{job}-{uuid.uuid4().hex[:12]}")
