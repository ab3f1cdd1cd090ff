"""Run one tidemark job from the command line.

    spark-submit --py-files tidemark.zip -m tidemark clean_transactions s3a://extracts/2026-06-30 \\
        --output s3a://lake/clean_transactions --conf spark.checkpoint.dir=s3a://lake/_checkpoints

The job reads the data folder (one Parquet table per name) and its result is
written as Parquet to ``--output``, or shown when no output is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidemark.plans import catalog, estimates, injection, insight, migration, quality, repair, streams, warehouse
from tidemark.session import build_session

JOB_MODULES = (quality, migration, warehouse, injection, estimates, streams, repair, insight, catalog)


def available_jobs() -> dict:
    """Every public job function ``(spark, folder, ...)`` of the plan modules, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "folder"] and optional_rest:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tidemark", description="Run one tidemark job over a data folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder", help="folder holding <table>.parquet for each input table")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--as-of", help="as-of date yyyy-MM-dd for jobs that take one")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(app_name=f"tidemark-{args.job}", conf=conf)
    job = jobs[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(job).parameters else {}
    result = job(spark, args.folder, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
