"""The three ranking reports, from catalog tables (or raw text) to tab-separated files.

* ``FirstQueryResults``      - each author's top categories by last-edit rows.
* ``SecondQueryResults``     - top leaf categories by stored page counters.
* ``SecondQueryResultsAdv``  - top leaf categories derived from the link graph.

Each job writes its report in one commit and returns the report read back,
so the caller gets exactly what was written without recomputing it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikilens.config import job_path
from wikilens.plans import authors as author_plans
from wikilens.plans import leaves as leaf_plans
from wikilens.sinks.report import read_report, write_report
from wikilens.sources.edit_lines import parse_edit_lines, scan_tsv
from wikilens.sources.tables import (
    WikiTables,
    export_view_prefix,
    project_by_position,
    register_parquet_tables,
    scan_table,
)

AUTHOR_REPORT = "FirstQueryResults"
AUTHOR_HEADER = ("Autore", "Categoria", "Num modifiche")
STORED_REPORT = "SecondQueryResults"
DERIVED_REPORT = "SecondQueryResultsAdv"
LEAF_HEADER = ("Category", "NumOfPages")

AUTHOR_SCHEMA = T.StructType(
    [
        T.StructField("author", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("num_edits", T.LongType()),
    ]
)
LEAF_SCHEMA = T.StructType([T.StructField("category", T.StringType()), T.StructField("num_pages", T.LongType())])


def _report_path(spark: SparkSession, report_dir: str | None, name: str, *inputs: str) -> str:
    if report_dir is not None:
        return posixpath.join(report_dir, name)
    return posixpath.join(job_path(spark, "reports", name, *inputs), name)


def author_report(
    spark: SparkSession, result: DataFrame, path: str, mode: str = "overwrite"
) -> DataFrame:
    """Write an (author, category, num_edits) ranking by author then rank; read it back."""
    ordered = result.orderBy(F.col("author"), F.col("num_edits").desc(), F.col("category"))
    write_report(ordered, path, AUTHOR_HEADER, mode)
    return read_report(spark, path, AUTHOR_SCHEMA)


def leaf_report(spark: SparkSession, result: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a (category, num_pages) top-k in rank order as one part file; read it back."""
    ordered = result.orderBy(F.col("num_pages").desc(), F.col("category")).coalesce(1)
    write_report(ordered, path, LEAF_HEADER, mode)
    return read_report(spark, path, LEAF_SCHEMA)


def run_top_categories_per_author(
    spark: SparkSession,
    report_path: str,
    table: str = "lastauthor",
    k: int = author_plans.DEFAULT_K,
    on_null: str = "drop",
    mode: str = "overwrite",
) -> DataFrame:
    """Catalog table -> per-author top-k report. Author and category are columns 4 and 2."""
    edits = project_by_position(scan_table(spark, table), (4, 2), ("author", "category"))
    result = author_plans.top_categories_per_author(edits, k, on_null)
    return author_report(spark, result, report_path, mode)


def run_top_categories_per_author_from_text(
    spark: SparkSession,
    lines: DataFrame,
    report_path: str,
    k: int = author_plans.DEFAULT_K,
    on_null: str = "drop",
    mode: str = "overwrite",
) -> DataFrame:
    """Raw edit lines (a ``value`` column) -> the same per-author top-k report."""
    result = author_plans.top_categories_per_author(parse_edit_lines(lines), k, on_null)
    return author_report(spark, result, report_path, mode)


def run_top_leaf_categories_stored(
    spark: SparkSession,
    report_path: str,
    table: str = "category",
    k: int = leaf_plans.DEFAULT_K,
    on_null: str = "drop",
    mode: str = "overwrite",
) -> DataFrame:
    """Catalog table -> top-k stored leaves report."""
    result = leaf_plans.top_leaf_categories_stored(scan_table(spark, table), k, on_null)
    return leaf_report(spark, result, report_path, mode)


def run_top_leaf_categories_derived(
    spark: SparkSession,
    report_path: str,
    links_table: str = "categorylinks",
    page_table: str = "page",
    members_table: str = "categoryrebuilt",
    k: int = leaf_plans.DEFAULT_K,
    on_null: str = "drop",
    mode: str = "overwrite",
) -> DataFrame:
    """Catalog tables -> top-k derived leaves report."""
    members = project_by_position(scan_table(spark, members_table), (1, 2), ("page_title", "category"))
    result = leaf_plans.top_leaf_categories_derived(
        scan_table(spark, links_table), scan_table(spark, page_table), members, k, on_null
    )
    return leaf_report(spark, result, report_path, mode)


# Entry points over a folder of parquet exports.


def top_categories_per_author(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Per-author top-5 categories report from ``lastauthor``."""
    views = register_parquet_tables(spark, data_dir, ["lastauthor"], export_view_prefix(data_dir))
    path = _report_path(spark, report_dir, AUTHOR_REPORT, data_dir, "lastauthor")
    return run_top_categories_per_author(spark, path, table=views["lastauthor"])


def top_categories_per_author_from_text(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Per-author top-5 categories report from the raw ``edit_lines`` text."""
    path = _report_path(spark, report_dir, AUTHOR_REPORT, data_dir, "edit_lines")
    return run_top_categories_per_author_from_text(spark, WikiTables(spark, data_dir).edit_lines, path)


def top_categories_per_author_from_text_files(
    spark: SparkSession,
    text_path: str,
    report_path: str,
    k: int = author_plans.DEFAULT_K,
    on_null: str = "drop",
    mode: str = "overwrite",
) -> DataFrame:
    """The text job over plain text files (one edit line per line)."""
    return run_top_categories_per_author_from_text(spark, scan_tsv(spark, text_path), report_path, k, on_null, mode)


def top_leaf_categories_stored(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Top-5 stored leaves report from ``category``."""
    views = register_parquet_tables(spark, data_dir, ["category"], export_view_prefix(data_dir))
    path = _report_path(spark, report_dir, STORED_REPORT, data_dir)
    return run_top_leaf_categories_stored(spark, path, table=views["category"])


def top_leaf_categories_derived(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Top-5 derived leaves report from ``categorylinks``, ``page`` and ``categoryrebuilt``."""
    views = register_parquet_tables(
        spark, data_dir, ["categorylinks", "page", "categoryrebuilt"], export_view_prefix(data_dir)
    )
    path = _report_path(spark, report_dir, DERIVED_REPORT, data_dir)
    return run_top_leaf_categories_derived(
        spark, path, views["categorylinks"], views["page"], views["categoryrebuilt"]
    )
