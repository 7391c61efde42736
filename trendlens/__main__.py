"""Command line: run one job over a folder of tables.

    python -m trendlens list
    python -m trendlens JOB FOLDER [--out PATH] [--show N]

``--out`` writes the job's result as Parquet; without it the first rows are shown.
The Spark session takes its master and settings (including the shared
``spark.checkpoint.dir``) from the launcher's configuration.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from trendlens.plans import costs, posts, profiles, records, signal, social, streams

PLAN_MODULES = [posts, profiles, records, costs, signal, social, streams]


def jobs() -> dict:
    """Every job of the plan modules: public functions taking (spark, folder)."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="trendlens", description="Run a trendlens job over a folder of tables.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            print(f"{name}: {(available[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available or not args.folder:
        parser.error("give a job name from 'list' and the folder of tables")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"trendlens-{args.job}").getOrCreate()
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
