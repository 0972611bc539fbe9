"""Entry points for the recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikilens.plans import recommend
from wikilens.sources.tables import WikiTables


def author_category_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five categories per author that the author has not edited, best first."""
    return recommend.author_category_recommendations(WikiTables(spark, data_dir).lastauthor)


def category_suggestions_for_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories to add to articles, voted by articles with similar category sets."""
    t = WikiTables(spark, data_dir)
    return recommend.category_suggestions_for_pages(t.categoryrebuilt, t.page)
