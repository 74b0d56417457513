"""Command line: run one job over a table folder and write its result as Parquet.

    python -m promptframe passage_search --base /data/tables --out /data/out/passages
    python -m promptframe --list

Without ``--out`` the first rows are printed. The session's
``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from promptframe.plans import (chains, complaints, evaluation, extraction, memory, products, quality, requests, retrieval, reviews, routing,
                               support, usage)
from promptframe.streaming import archive, exchanges, facts, vectors
from promptframe.streaming import jobs as stream_jobs

_MODULES = [reviews, retrieval, chains, extraction, routing, usage, memory, quality, products, requests, support, complaints, evaluation, stream_jobs,
            archive, exchanges, facts, vectors]
# Helpers that take (spark, base) but are building blocks, not jobs.
_HELPERS = {"chat_log", "chat_log_once", "clean_exchanges", "extraction_replies", "routes_of", "documents_tables",
            "saved_review_index", "seeded_memory", "user_requests"}


def available_jobs() -> dict:
    out = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in _HELPERS \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="promptframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", default="passage_search", help="job name (default: passage_search)")
    parser.add_argument("--base", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if not args.base:
        parser.error("--base is required")
    from pyspark.sql import SparkSession

    from promptframe.session import ship_package

    spark = SparkSession.builder.appName(f"promptframe-{args.job}").getOrCreate()
    ship_package(spark)
    df = registry[args.job](spark, args.base)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=80)


if __name__ == "__main__":
    main()
