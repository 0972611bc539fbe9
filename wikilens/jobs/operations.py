"""Entry points for the single table operations over a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikilens.jobs import reports
from wikilens.plans import authors, leaves, operations
from wikilens.sources.edit_lines import parse_edit_lines
from wikilens.sources.tables import WikiTables, export_view_prefix, register_parquet_tables
from wikilens.sources.tables import scan_table as read_catalog_table


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``category`` from the session catalog by name."""
    views = register_parquet_tables(spark, data_dir, ["category"], export_view_prefix(data_dir))
    return read_catalog_table(spark, views["category"])


def scan_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """(author, category) from the raw edit lines."""
    return parse_edit_lines(WikiTables(spark, data_dir).edit_lines)


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields 5 and 3 (1-based) of every line as (author, category); NULL where a line is short."""
    return operations.split_fields(WikiTables(spark, data_dir).edit_lines)


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-author ranking as a report and return it read back."""
    return reports.top_categories_per_author(spark, data_dir)


def project_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """``categoryrebuilt`` columns 2 and 1 (0-based), as (category, page_title)."""
    return operations.project_members_by_position(WikiTables(spark, data_dir).categoryrebuilt)


def project_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """``page`` as (pageid, categorytitle)."""
    return operations.project_named(WikiTables(spark, data_dir).page)


def filter_childless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category rows whose stored subcategory counter is exactly 0 (NULL is not 0)."""
    return leaves.filter_childless(WikiTables(spark, data_dir).category)


def filter_subcat_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose type is exactly ``subcat`` (case and spaces matter)."""
    return leaves.filter_subcat_links(WikiTables(spark, data_dir).categorylinks)


def join_links_to_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subcat links with their child page's id and title (links without a page drop out)."""
    t = WikiTables(spark, data_dir)
    return leaves.join_links_to_pages(t.categorylinks, t.page)


def anti_join_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page rows whose title is ``NOT IN`` the parent titles of subcat links (SQL NULL rules)."""
    t = WikiTables(spark, data_dir)
    return operations.anti_join_parents(t.page, t.categorylinks)


def join_members_to_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership rows joined to derived leaves on the title; repeats on either side multiply."""
    t = WikiTables(spark, data_dir)
    return operations.join_members_to_leaves(t.categoryrebuilt, t.categorylinks, t.page)


def distinct_subcategories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (page_id, page_title) of pages that are the child of a subcat link."""
    t = WikiTables(spark, data_dir)
    return operations.distinct_subcategories(t.categorylinks, t.page)


def group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author (NULL included), its rows' categories sorted and joined by commas."""
    return operations.group_values(WikiTables(spark, data_dir).lastauthor)


def count_author_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact (author, category); NULL is a value of its own in either column."""
    return authors.count_author_category(WikiTables(spark, data_dir).lastauthor.select("author", "category"))


def count_pages_per_leaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the member/leaf join per title (every membership row counts)."""
    t = WikiTables(spark, data_dir)
    return operations.count_pages_per_leaf(t.categoryrebuilt, t.categorylinks, t.page)


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored subcategory count, the five categories with the most stored pages."""
    return operations.top_categories_per_subcat_count(WikiTables(spark, data_dir).category)


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """All category rows by stored page count descending, then title, then id."""
    return operations.sort_categories(WikiTables(spark, data_dir).category)


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five category rows in that order."""
    return operations.top_categories(WikiTables(spark, data_dir).category)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category id as a string and the stored page count widened to 64 bits."""
    return operations.cast_columns(WikiTables(spark, data_dir).category)


def format_report_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-author ranking as tab-joined report lines."""
    t = WikiTables(spark, data_dir)
    return operations.report_lines(authors.top_categories_per_author(t.lastauthor))
