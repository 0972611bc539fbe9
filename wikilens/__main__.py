"""Command line: run a report job against catalog tables, or any query over an export folder.

    python -m wikilens report authors --table default.lastauthor --out /reports
    spark-submit --py-files wikilens.zip wikilens/__main__.py report stored-leaves --table default.category --out /reports
    python -m wikilens report derived-leaves --out /reports
    python -m wikilens report authors-from-text --text /exports/edits.tsv --out /reports
    python -m wikilens query wanted_categories --data-dir /exports/2026-12 --out /results/wanted

``report`` writes the tab-separated reports (``FirstQueryResults``,
``SecondQueryResults``, ``SecondQueryResultsAdv``) under ``--out``. ``query``
writes the named query's result as parquet at ``--out``. The session comes
from the launcher; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import posixpath
import sys

from pyspark.sql import SparkSession

from wikilens.jobs import approx, hierarchy, operations, recommend, reports, tables

QUERY_MODULES = (reports, tables, hierarchy, approx, recommend, operations)


def find_query(name: str):
    """The entry point ``name(spark, data_dir)`` among the job modules."""
    for module in QUERY_MODULES:
        fn = getattr(module, name, None)
        # Modules also hold imported helpers, which take other arguments.
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wikilens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="write one of the three ranking reports from catalog tables")
    rep.add_argument("which", choices=["authors", "authors-from-text", "stored-leaves", "derived-leaves"])
    rep.add_argument("--out", required=True, help="folder that receives the report folder")
    rep.add_argument("--table", help="input table (authors, stored-leaves)")
    rep.add_argument("--text", help="raw tab-separated edit lines, files or folder (authors-from-text)")
    rep.add_argument("--links", default="categorylinks")
    rep.add_argument("--page", default="page")
    rep.add_argument("--members", default="categoryrebuilt")
    rep.add_argument("--k", type=int, default=5)
    rep.add_argument("--on-null", choices=["drop", "error"], default="drop")
    rep.add_argument("--mode", choices=["overwrite", "append", "error"], default="overwrite")

    qry = sub.add_parser("query", help="run a query over a folder of <table>.parquet exports")
    qry.add_argument("name")
    qry.add_argument("--data-dir", required=True)
    qry.add_argument("--out", required=True)
    qry.add_argument("--mode", choices=["overwrite", "append", "error"], default="error")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"wikilens {args.command}").getOrCreate()
    if args.command == "report":
        if args.which == "authors":
            path = posixpath.join(args.out, reports.AUTHOR_REPORT)
            reports.run_top_categories_per_author(
                spark, path, args.table or "lastauthor", args.k, args.on_null, args.mode
            )
        elif args.which == "authors-from-text":
            if not args.text:
                parser.error("authors-from-text needs --text")
            path = posixpath.join(args.out, reports.AUTHOR_REPORT)
            reports.top_categories_per_author_from_text_files(
                spark, args.text, path, args.k, args.on_null, args.mode
            )
        elif args.which == "stored-leaves":
            path = posixpath.join(args.out, reports.STORED_REPORT)
            reports.run_top_leaf_categories_stored(spark, path, args.table or "category", args.k, args.on_null, args.mode)
        else:
            path = posixpath.join(args.out, reports.DERIVED_REPORT)
            reports.run_top_leaf_categories_derived(
                spark, path, args.links, args.page, args.members, args.k, args.on_null, args.mode
            )
    else:
        find_query(args.name)(spark, args.data_dir).write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
