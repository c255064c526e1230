"""Run one job from the command line (directly or through spark-submit).

    python -m motorshed apply_vehicle_model /data/tables --out /data/zone_totals --format csv [--replace]
    python -m motorshed --list
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from motorshed.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="motorshed", description="Run a vehicle-ownership model job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <name>.parquet input tables")
    parser.add_argument("--out", help="write the job's result here (a new folder)")
    parser.add_argument("--replace", action="store_true", help="replace an existing folder at --out")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        for name, job in sorted(JOBS.items()):
            print(f"{name:45s} {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error("give a job name from --list and the tables folder")

    spark = SparkSession.builder.appName(f"motorshed {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        writer = result.write.mode("overwrite" if args.replace else "errorifexists")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
