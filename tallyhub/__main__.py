"""Run one job from the command line.

    python -m tallyhub --list
    python -m tallyhub top_products_per_year /data/tables --show 20
    PYTHONPATH=. spark-submit tallyhub/__main__.py lost_luggage /data/tables --out /data/out/lost

The job reads ``<folder>/<table>.parquet``; its result is shown, or written as
Parquet to ``--out`` (the write fails if the folder exists).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tallyhub import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyhub", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.list:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0]}" if doc else name)
        return 0
    if args.job not in table or not args.folder:
        parser.error("give a job from --list and a folder")
    spark = SparkSession.builder.appName(f"tallyhub-{args.job}").getOrCreate()
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
