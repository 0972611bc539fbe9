"""Entry points that clean the tables, merge exports and list maintenance work."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wikilens.config import job_path, materialize
from wikilens.plans import cleaning, history
from wikilens.sinks.tables import write_table
from wikilens.sources.tables import WikiTables


def _split_and_store(spark: SparkSession, judged: DataFrame, name: str, data_dir: str, table_path: str | None) -> tuple[DataFrame, str]:
    """Store the rows that have a ``reason`` in a quarantine table; returns all rows and the path for the clean table."""
    judged = materialize(judged, name)
    write_table(judged.where("reason IS NOT NULL"), job_path(spark, "quarantine", name, data_dir))
    return judged, table_path or job_path(spark, "tables", name, data_dir)


def clean_category_links(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the clean category links as a table and the unusable ones, with a reason, to a quarantine; returns the table."""
    t = WikiTables(spark, data_dir)
    judged, path = _split_and_store(spark, cleaning.judged_category_links(t.categorylinks, t.page), "clean_category_links", data_dir, table_path)
    write_table(cleaning.clean_category_links(judged), path)
    return spark.read.parquet(path)


def load_edit_lines(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the raw edit lines as a typed table and the unusable ones, with a reason, to a quarantine; returns the table."""
    lines = WikiTables(spark, data_dir).edit_lines
    typed, path = _split_and_store(spark, cleaning.typed_edit_lines(lines), "edit_line_table", data_dir, table_path)
    write_table(cleaning.load_edit_lines(typed), path)
    return spark.read.parquet(path)


def category_merge_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling variants of categories that share at least half of the smaller one's articles."""
    t = WikiTables(spark, data_dir)
    return cleaning.category_merge_candidates([t.categoryrebuilt, t.read("categoryimport")])


def import_category_memberships(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Add a sister wiki's memberships to the own ones, under the own titles.

    The merged memberships are written as a table, which is returned, and
    imported rows that can't be used to a quarantine, with a reason.
    """
    t = WikiTables(spark, data_dir)
    judged, path = _split_and_store(
        spark, cleaning.judged_import(t.categoryrebuilt, t.read("categoryimport"), t.page), "import_category_memberships", data_dir, table_path
    )
    write_table(cleaning.merged_memberships(t.categoryrebuilt, judged), path)
    return spark.read.parquet(path)


def last_author_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge both exports of the last-editor table, the earlier one first, into its stored history, and return that.

    Each merge is stored whole before it replaces the table, so a failed run leaves a copy to merge again.
    """
    t = WikiTables(spark, data_dir)
    path = table_path or job_path(spark, "tables", "last_author_history", data_dir)
    try:
        stored = spark.read.schema(history.HISTORY).parquet(path)
    except AnalysisException:
        stored = None
    for export in (t.read("lastauthor_previous"), t.lastauthor):
        stored = materialize(history.merge_last_author_history(stored, export), "history")
    write_table(stored, path)
    return spark.read.schema(history.HISTORY).parquet(path)


def last_editor_when_linked(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each article's category link, who had last edited the article before the link was added."""
    t = WikiTables(spark, data_dir)
    return history.last_editor_when_linked(t.categorylinks, [t.lastauthor, t.read("lastauthor_previous")])


def author_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each author, the five articles of the author's main categories that others left unedited longest."""
    t = WikiTables(spark, data_dir)
    return history.author_worklists(t.lastauthor, t.page, t.read("page_props"))
