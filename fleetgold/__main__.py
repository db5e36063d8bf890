"""Command line: run the daily build or write one query's result.

    python -m fleetgold build TABLES_DIR OUT_DIR [--run-time 2027-01-10T09:00:00Z]
        [--input NAME=PATH ...] [--series NAME ...]
    python -m fleetgold query NAME TABLES_DIR OUT_PATH
    python -m fleetgold list

The Spark session comes from the environment (``spark-submit`` settings or
``spark-defaults.conf``); set ``spark.checkpoint.dir`` to shared storage.
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from fleetgold import jobs, pipeline
from fleetgold.sources.tables import SERIES


def query_names() -> list[str]:
    """Every query in :mod:`fleetgold.jobs` taking (spark, tables_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == [
                "spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetgold")
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="publish the three tables and the manifest")
    build.add_argument("tables_dir")
    build.add_argument("out_dir")
    build.add_argument("--run-time", help="UTC run time, yyyy-mm-ddThh:mm:ssZ (default now)")
    build.add_argument("--input", action="append", default=[], metavar="NAME=PATH",
                       help="read this input from another place")
    build.add_argument("--series", action="append", default=[], choices=SERIES,
                       help="this input is a folder of files, of which the build picks")
    query = sub.add_parser("query", help="write one query's result as Parquet")
    query.add_argument("name", choices=query_names())
    query.add_argument("tables_dir")
    query.add_argument("out_path")
    sub.add_parser("list", help="list the queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(query_names()))
        return
    spark = (SparkSession.builder.appName(f"fleetgold-{args.command}")
             .config("spark.sql.session.timeZone", "UTC").getOrCreate())
    if args.command == "build":
        run_time = None
        if args.run_time:
            run_time = datetime.strptime(args.run_time, "%Y-%m-%dT%H:%M:%SZ").replace(
                tzinfo=timezone.utc)
        locations = dict(x.split("=", 1) for x in args.input)
        pipeline.gold_build(spark, args.tables_dir, args.out_dir, run_time, locations=locations,
                            series=args.series).show(truncate=False)
    else:
        getattr(jobs, args.name)(spark, args.tables_dir).write.mode("errorifexists") \
            .parquet(args.out_path)


if __name__ == "__main__":
    main()
