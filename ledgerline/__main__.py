"""Command line: run one job over a folder of raw feeds and write its result.

    python -m ledgerline revenue_by_merchant_month --source /data/raw --output /data/out/revenue
    python -m ledgerline --list

The session comes from the usual Spark configuration (``spark-submit`` or
``spark-defaults.conf``); ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerline.plans import queries


def _jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv: list[str] | None = None) -> int:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs), help="job to run")
    parser.add_argument("--source", help="folder holding one Parquet dataset per raw feed")
    parser.add_argument("--output", help="where to write the result as Parquet (shown when omitted)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.source:
        parser.error("--source is required")
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)
    if args.job == "nightly_build" and result.where("failures > 0").limit(1).count():
        return 1  # everything is written, but the run counts as failed
    return 0


if __name__ == "__main__":
    sys.exit(main())
