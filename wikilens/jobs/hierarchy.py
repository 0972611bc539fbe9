"""Entry points for the hierarchy walks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikilens.plans import hierarchy
from wikilens.sources.tables import WikiTables


def category_ancestor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (descendant, ancestor) pair with the fewest parent steps between them."""
    t = WikiTables(spark, data_dir)
    return hierarchy.category_ancestor_pairs(t.page, t.categorylinks)


def category_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest parent steps from each category to a root; NULL when no root is reachable."""
    t = WikiTables(spark, data_dir)
    return hierarchy.category_depth(t.page, t.categorylinks)


def category_subtree_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct articles in each category or anywhere beneath it (zero included)."""
    t = WikiTables(spark, data_dir)
    return hierarchy.category_subtree_page_counts(t.page, t.categorylinks, t.categoryrebuilt)


def category_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories on a cycle of parent links, with their strongly connected group."""
    t = WikiTables(spark, data_dir)
    return hierarchy.category_cycles(t.page, t.categorylinks)


def category_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undirected connected groups: smallest member id and group size per category."""
    t = WikiTables(spark, data_dir)
    return hierarchy.category_components(t.page, t.categorylinks)


def category_subtree_top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each category, the five authors with the most last-edit rows in it or beneath it."""
    t = WikiTables(spark, data_dir)
    return hierarchy.category_subtree_top_authors(t.page, t.categorylinks, t.lastauthor)


def author_topic_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each author's last-edit rows spread over the top-level topics."""
    t = WikiTables(spark, data_dir)
    return hierarchy.author_topic_profiles(t.lastauthor, t.page, t.categorylinks)


def unreachable_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories from which no root is reached except through a maintenance category."""
    t = WikiTables(spark, data_dir)
    return hierarchy.unreachable_categories(t.page, t.categorylinks, t.read("page_props"))


def redundant_category_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles' memberships in a category although they are also in one beneath it."""
    t = WikiTables(spark, data_dir)
    return hierarchy.redundant_category_memberships(t.page, t.categorylinks, t.categoryrebuilt)


def category_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How central each category is to the hierarchy, by PageRank over parent links."""
    t = WikiTables(spark, data_dir)
    return hierarchy.category_importance(t.page, t.categorylinks)


def cycle_breaking_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """A small set of subcategory links to cut so that the hierarchy has no cycles."""
    t = WikiTables(spark, data_dir)
    return hierarchy.cycle_breaking_links(t.page, t.categorylinks)
