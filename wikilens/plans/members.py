"""Queries over the rebuilt membership table (one row per article and category)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilens.plans.links import ARTICLE_NAMESPACE

PAGE_LINK = "page"


def rebuild_category_membership(links: DataFrame, page: DataFrame) -> DataFrame:
    """Membership rows from ``page`` links with the member's title; repeats kept."""
    page_links = links.where(F.col("cl_type") == F.lit(PAGE_LINK)).select("cl_from", "cl_to")
    pages = page.select("page_id", "page_title")
    return page_links.join(pages, page_links["cl_from"] == pages["page_id"]).select(
        F.col("page_id"), F.col("page_title"), F.col("cl_to").alias("category")
    )


REBUILD_CATEGORY_MEMBERSHIP_SQL = """
SELECT l.cl_from AS page_id, p.page_title, l.cl_to AS category
FROM categorylinks l JOIN page p ON l.cl_from = p.page_id
WHERE l.cl_type = 'page'
"""


def category_membership_totals(members: DataFrame) -> DataFrame:
    """Per category: membership rows and distinct member articles."""
    return (
        members.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("num_rows"), F.countDistinct("page_id").alias("num_pages"))
    )


CATEGORY_MEMBERSHIP_TOTALS_SQL = """
SELECT category, COUNT(*) AS num_rows, COUNT(DISTINCT page_id) AS num_pages
FROM categoryrebuilt WHERE category IS NOT NULL GROUP BY category
"""


def duplicate_membership_rows(members: DataFrame) -> DataFrame:
    """Rows that occur more than once (NULL equal to NULL), with their copy count."""
    return (
        members.groupBy("page_id", "page_title", "category")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


DUPLICATE_MEMBERSHIP_ROWS_SQL = """
SELECT page_id, page_title, category, COUNT(*) AS copies
FROM categoryrebuilt GROUP BY page_id, page_title, category HAVING COUNT(*) >= 2
"""


def membership_title_mismatch(members: DataFrame, page: DataFrame) -> DataFrame:
    """Membership (page_id, title) pairs whose page is missing or titled differently."""
    pairs = members.groupBy("page_id", F.col("page_title").alias("member_title")).agg(
        F.count(F.lit(1)).alias("num_rows")
    )
    pages = page.select(F.col("page_id").alias("pid"), F.col("page_title"), F.lit(True).alias("exists"))
    joined = pairs.join(pages, pairs["page_id"] == pages["pid"], "left")
    reason = (
        F.when(F.col("exists").isNull(), F.lit("missing_page"))
        .when(~F.col("member_title").eqNullSafe(F.col("page_title")), F.lit("title_differs"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "page_id", "member_title", "page_title", "reason", "num_rows"
    )


MEMBERSHIP_TITLE_MISMATCH_SQL = """
WITH m AS (SELECT page_id, page_title AS member_title, COUNT(*) AS num_rows
           FROM categoryrebuilt GROUP BY page_id, page_title)
SELECT m.page_id, m.member_title, p.page_title,
       CASE WHEN p.page_id IS NULL THEN 'missing_page' ELSE 'title_differs' END AS reason, m.num_rows
FROM m LEFT JOIN page p ON p.page_id = m.page_id
WHERE p.page_id IS NULL OR m.member_title IS DISTINCT FROM p.page_title
"""


def page_category_counts(page: DataFrame, members: DataFrame) -> DataFrame:
    """How many non-redirect articles have 0, 1, 2, ... distinct categories."""
    articles = page.where(
        (F.col("page_namespace") == ARTICLE_NAMESPACE) & ~F.col("page_is_redirect")
    ).select("page_id")
    per_page = (
        members.where(F.col("category").isNotNull())
        .select("page_id", "category")
        .distinct()
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("num_categories"))
    )
    return (
        articles.join(per_page, "page_id", "left")
        .select(F.coalesce("num_categories", F.lit(0)).cast("long").alias("num_categories"))
        .groupBy("num_categories")
        .agg(F.count(F.lit(1)).alias("num_articles"))
    )


PAGE_CATEGORY_COUNTS_SQL = """
WITH c AS (SELECT page_id, COUNT(DISTINCT category) AS n FROM categoryrebuilt GROUP BY page_id)
SELECT COALESCE(c.n, 0) AS num_categories, COUNT(*) AS num_articles
FROM page p LEFT JOIN c ON c.page_id = p.page_id
WHERE p.page_namespace = 0 AND NOT p.page_is_redirect
GROUP BY 1
"""


def category_member_counts(members: DataFrame) -> DataFrame:
    """Membership rows per non-NULL category, repeats included."""
    return (
        members.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("num_rows"))
    )


CATEGORY_MEMBER_COUNTS_SQL = """
SELECT category, COUNT(*) AS num_rows FROM categoryrebuilt WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_CO_MEMBERSHIP_SQL = """
WITH m AS (SELECT DISTINCT page_id, category FROM categoryrebuilt WHERE category IS NOT NULL),
     s AS (SELECT category, COUNT(*) AS n FROM m GROUP BY category)
SELECT a.category AS category_a, b.category AS category_b, COUNT(*) AS shared_pages,
       COUNT(*) / (sa.n + sb.n - COUNT(*)) AS jaccard
FROM m a JOIN m b ON a.page_id = b.page_id AND a.category < b.category
JOIN s sa ON sa.category = a.category
JOIN s sb ON sb.category = b.category
GROUP BY a.category, b.category, sa.n, sb.n
HAVING COUNT(*) >= 20
"""
