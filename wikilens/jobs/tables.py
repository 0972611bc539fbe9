"""Entry points for the per-table and cross-table queries over a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikilens.config import job_path
from wikilens.plans import audits, authors, leaves, links, members
from wikilens.sinks.tables import write_table
from wikilens.sinks.upsert import BATCH_COL, compact, read_log, read_log_or_none, write_batch
from wikilens.sources.tables import WikiTables

# lastauthor


def author_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (author, category) pair with its number of last-edit rows, no cut."""
    return authors.author_category_counts(WikiTables(spark, data_dir).lastauthor)


def author_category_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author, the sorted categories of all its rows, repeats kept."""
    return authors.author_category_lists(WikiTables(spark, data_dir).lastauthor)


def author_edit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: rows, distinct articles and distinct non-NULL categories."""
    return authors.author_edit_totals(WikiTables(spark, data_dir).lastauthor)


def category_author_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: rows, distinct non-NULL authors and distinct articles."""
    return authors.category_author_breadth(WikiTables(spark, data_dir).lastauthor)


def top_authors_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's five authors with the most rows; ties by author, hard cut."""
    return authors.top_authors_per_category(WikiTables(spark, data_dir).lastauthor)


def anonymous_edit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how many rows come from editors identified by an IP address."""
    return authors.anonymous_edit_share(WikiTables(spark, data_dir).lastauthor)


def edits_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of the last revision: rows, distinct articles, distinct authors."""
    return authors.edits_per_month(WikiTables(spark, data_dir).lastauthor)


def stale_lastauthor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose (page_id, category) group holds a higher rev_id, with that rev_id."""
    return authors.stale_lastauthor_rows(WikiTables(spark, data_dir).lastauthor)


def author_category_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category, how often the last editor changed since the previous export."""
    t = WikiTables(spark, data_dir)
    return authors.author_category_churn(t.read("lastauthor_previous"), t.lastauthor)


def author_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of distinct author spellings equal after NFC, trimming and lower-casing."""
    return authors.author_name_variants(WikiTables(spark, data_dir).lastauthor)


def current_last_author(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Upsert ``lastauthor`` into the current last-author table and return the table.

    The incoming rows are reduced to one per (page_id, category) and written
    as the next batch of the table's upsert log; reading resolves every key to
    its latest revision. A new export adds to what earlier ones left, wherever it
    lies, and upserting the same rows again does not change the table.
    """
    t = WikiTables(spark, data_dir)
    path = table_path or job_path(spark, "tables", "current_last_author", data_dir)
    log = read_log_or_none(spark, path)
    newest = None if log is None else log.agg(F.max(BATCH_COL)).first()[0]
    batch = 0 if newest is None else newest + 1
    write_batch(authors.current_last_author(t.lastauthor), path, batch)
    compact(authors.current_last_author(read_log(spark, path)), path, batch)
    return read_log(spark, path).drop(BATCH_COL)


# category and links


def leaf_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived leaves as distinct ``(category_id, category)``."""
    t = WikiTables(spark, data_dir)
    return leaves.leaf_categories(t.categorylinks, t.page)


def leaf_category_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership rows per derived leaf title; a title held by two leaf ids counts twice."""
    t = WikiTables(spark, data_dir)
    return leaves.leaf_category_page_counts(t.categorylinks, t.page, t.categoryrebuilt)


def childless_categories_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored leaf with its position by page count, title, then id."""
    return leaves.childless_categories_ranked(WikiTables(spark, data_dir).category)


def duplicate_title_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf titles held by two or more leaf ids, with those ids sorted."""
    t = WikiTables(spark, data_dir)
    return leaves.duplicate_title_leaves(t.categorylinks, t.page)


def leaf_definition_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles that are leaves by exactly one of the two definitions."""
    t = WikiTables(spark, data_dir)
    return leaves.leaf_definition_mismatch(t.category, t.categorylinks, t.page)


def empty_leaf_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored leaves whose title has no membership row at all."""
    t = WikiTables(spark, data_dir)
    return leaves.empty_leaf_categories(t.category, t.categoryrebuilt)


def subcat_edges(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the subcat edges as a table and return it read back."""
    t = WikiTables(spark, data_dir)
    path = table_path or job_path(spark, "tables", "subcat_edges", data_dir)
    write_table(leaves.subcat_edges(t.categorylinks, t.page), path)
    return spark.read.parquet(path)


def link_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link type as written: rows and distinct member pages."""
    return links.link_type_summary(WikiTables(spark, data_dir).categorylinks)


def links_added_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links added per UTC month and link type."""
    return links.links_added_per_month(WikiTables(spark, data_dir).categorylinks)


def isolated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pages with no subcat link from them and none to their title."""
    t = WikiTables(spark, data_dir)
    return links.isolated_categories(t.page, t.categorylinks)


def root_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pages with children but no parent link (a self-link counts as a parent)."""
    t = WikiTables(spark, data_dir)
    return links.root_categories(t.page, t.categorylinks)


def self_linked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with a subcat link to their own title (repeated links give one row)."""
    t = WikiTables(spark, data_dir)
    return links.self_linked_categories(t.page, t.categorylinks)


def dangling_category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links from page ids that do not exist, grouped by (cl_from, cl_to, cl_type)."""
    t = WikiTables(spark, data_dir)
    return links.dangling_category_links(t.categorylinks, t.page)


def wanted_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles used by links or memberships that have no category page."""
    t = WikiTables(spark, data_dir)
    return links.wanted_categories(t.categorylinks, t.categoryrebuilt, t.page)


def redirects_in_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redirect pages that still have category links, with their link count."""
    t = WikiTables(spark, data_dir)
    return links.redirects_in_categories(t.page, t.categorylinks)


def uncategorized_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-redirect articles with no category link of any type."""
    t = WikiTables(spark, data_dir)
    return links.uncategorized_pages(t.page, t.categorylinks)


def category_parent_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category page with subcat links: its distinct parent titles, sorted."""
    t = WikiTables(spark, data_dir)
    return links.category_parent_lists(t.page, t.categorylinks)


def category_rows_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pages whose title has no row in the category table."""
    t = WikiTables(spark, data_dir)
    return links.category_rows_missing(t.page, t.category)


def category_page_counter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored page counter vs distinct page and subcat members linked to the title."""
    t = WikiTables(spark, data_dir)
    return links.category_page_counter_drift(t.category, t.categorylinks)


def category_subcat_counter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored subcategory counter vs distinct subcat links to the title."""
    t = WikiTables(spark, data_dir)
    return links.category_subcat_counter_drift(t.category, t.categorylinks)


def category_file_counter_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored file counter vs distinct file links to the title."""
    t = WikiTables(spark, data_dir)
    return links.category_file_counter_drift(t.category, t.categorylinks)


# membership


def rebuild_category_membership(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Rebuild the membership table from page links, replace it, and return it read back."""
    t = WikiTables(spark, data_dir)
    path = table_path or job_path(spark, "tables", "categoryrebuilt", data_dir)
    write_table(members.rebuild_category_membership(t.categorylinks, t.page), path)
    return spark.read.parquet(path)


def rebuild_category_table(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Rebuild the category table with recounted counters, replace it, and return it read back."""
    t = WikiTables(spark, data_dir)
    path = table_path or job_path(spark, "tables", "category", data_dir)
    write_table(links.rebuild_category_table(t.category, t.categorylinks), path)
    return spark.read.parquet(path)


def category_membership_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: membership rows and distinct member articles."""
    return members.category_membership_totals(WikiTables(spark, data_dir).categoryrebuilt)


def duplicate_membership_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that occur more than once (NULL equal to NULL), with their copy count."""
    return members.duplicate_membership_rows(WikiTables(spark, data_dir).categoryrebuilt)


def membership_title_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership (page_id, title) pairs whose page is missing or titled differently."""
    t = WikiTables(spark, data_dir)
    return members.membership_title_mismatch(t.categoryrebuilt, t.page)


def page_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many non-redirect articles have 0, 1, 2, ... distinct categories."""
    t = WikiTables(spark, data_dir)
    return members.page_category_counts(t.page, t.categoryrebuilt)


# audits


def input_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and NULLs of every column of every table, one scan per table."""
    t = WikiTables(spark, data_dir)
    return audits.input_null_audit({name: t.read(name) for name in audits.AUDITED_TABLES})


def category_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct title spellings that meet after normalisation, grouped."""
    t = WikiTables(spark, data_dir)
    return audits.category_title_variants(t.category, t.categorylinks, t.categoryrebuilt)


def edit_line_rejects(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Write rejected raw lines to a quarantine table and return their summary."""
    from wikilens.sources.edit_lines import rejected_edit_lines

    t = WikiTables(spark, data_dir)
    path = quarantine_path or job_path(spark, "quarantine", "edit_lines", t.path("edit_lines"))
    write_table(rejected_edit_lines(t.edit_lines), path)
    return audits.edit_line_rejects(t.edit_lines)


def daily_category_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and UTC day of the revision: rows and distinct non-NULL authors."""
    return authors.daily_category_edits(WikiTables(spark, data_dir).lastauthor)


def category_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Membership rows per non-NULL category, repeats included."""
    return members.category_member_counts(WikiTables(spark, data_dir).categoryrebuilt)


def author_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's streaks of last revisions, split by silences over 30 days."""
    return authors.author_activity_sessions(WikiTables(spark, data_dir).lastauthor)


def category_leaf_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived leaf categories at the end of each month, from when subcat links were added."""
    t = WikiTables(spark, data_dir)
    return leaves.category_leaf_history(t.categorylinks, t.page)
