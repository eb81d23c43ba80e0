"""Run one query of the engine over a folder of tables and write its result.

    python -m newsflow QUERY FOLDER OUTPUT [--format parquet|json] [--master URL]
    python -m newsflow --list

QUERY is a function of ``newsflow.plans.runs``; FOLDER holds the input tables
as ``<name>.parquet``; OUTPUT must not exist yet. Under ``spark-submit`` the
session comes from the submit command and ``--master`` is not needed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from newsflow.plans import runs


def available() -> dict:
    """Public query functions of ``runs`` taking (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != runs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m newsflow", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=None,
                        help="set spark.sql.shuffle.partitions (default: leave it)")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = available()
    if args.list:
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name}\t{doc}" if doc else name)
        return 0
    if not (args.query and args.folder and args.output):
        parser.error("QUERY, FOLDER and OUTPUT are required")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see --list")

    from pyspark.sql import SparkSession

    from newsflow.session import build_session, ensure_settings
    if args.master:
        spark = build_session(args.master, shuffle_partitions=args.shuffle_partitions or 200)
    else:
        # Under spark-submit (or in a running application) use that session as
        # it is configured, apart from the settings the engine requires.
        spark = (SparkSession.getActiveSession()
                 or SparkSession.builder.appName(f"newsflow-{args.query}").getOrCreate())
        ensure_settings(spark)
        if args.shuffle_partitions:
            spark.conf.set("spark.sql.shuffle.partitions", str(args.shuffle_partitions))
    result = queries[args.query](spark, args.folder)
    result.write.mode("errorifexists").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
