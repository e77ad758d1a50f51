"""Command line: run a named query over a folder of trip tables.

    python -m tripflow list
    python -m tripflow run quarterly_summary /data/trips [--show 20] [--out /data/reports/q]

`run` shows the result, or writes it as Parquet to --out. The Spark session
comes from the environment (spark-submit or local defaults); jobs that write
use the folder named by spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tripflow.plans import (
    csv_trips,
    forecast,
    model_table,
    models,
    publishing,
    quarters,
    routes,
    trip_profiles,
    trip_reports,
)
from tripflow.streaming import trips as streams

MODULES = [trip_reports, trip_profiles, routes, quarters, csv_trips, model_table, models, publishing, forecast, streams]


def named_queries() -> dict[str, object]:
    """Every documented public function of the plan modules that takes (spark, table_dir),
    and perhaps parameters with a default."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if not (fn.__doc__ or "").strip():
                continue
            given = inspect.signature(fn).parameters
            if [n for n, p in given.items() if p.default is p.empty] == ["spark", "table_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run one named query")
    run.add_argument("query")
    run.add_argument("table_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    args = parser.parse_args(argv)

    queries = named_queries()
    if args.command == "list":
        for name, fn in sorted(queries.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in queries:
        print(f"unknown query {args.query!r}; see `python -m tripflow list`", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tripflow-{args.query}").getOrCreate()
    df = queries[args.query](spark, args.table_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
