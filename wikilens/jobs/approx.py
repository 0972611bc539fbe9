"""Entry points for the approximate and similarity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikilens.plans import approx
from wikilens.sources.tables import WikiTables


def approx_distinct_authors_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL authors per category."""
    return approx.approx_distinct_authors_per_category(WikiTables(spark, data_dir).lastauthor)


def approx_category_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9 and 0.99 of category sizes (membership rows), and the maximum."""
    return approx.approx_category_size_quantiles(WikiTables(spark, data_dir).categoryrebuilt)


def approx_heavy_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories holding at least one percent of all non-NULL-category rows."""
    return approx.approx_heavy_categories(WikiTables(spark, data_dir).lastauthor)


def approx_similar_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pairs whose member article sets have Jaccard similarity of at least 0.4."""
    return approx.approx_similar_categories(WikiTables(spark, data_dir).categoryrebuilt)


def category_co_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category pairs sharing at least 20 member articles, with their Jaccard."""
    return approx.category_co_membership(WikiTables(spark, data_dir).categoryrebuilt)
