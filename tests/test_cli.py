"""The command line runs a job and writes its result."""

from __future__ import annotations

import os

from tidemark.__main__ import main


def test_job_writes_its_result(spark, small, scratch_dir):
    out = os.path.join(scratch_dir, "profile")
    assert main(["profile_customers", small, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 1
