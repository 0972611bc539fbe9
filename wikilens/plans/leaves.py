"""Leaf categories: by stored counters, and derived from the link graph.

Two definitions that answer "which categories have no subcategories":

* stored - a ``category`` row whose ``cat_subcats`` counter is 0. A category
  with no parent qualifies, and so does one with no pages (count 0).
* derived - a page that is the child of some ``subcat`` link and the parent of
  none, with SQL ``NOT IN`` meaning: one ``subcat`` link with a NULL parent
  title leaves no leaves at all, and a NULL title is never a leaf.

They differ on purpose and are never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikilens.functions.nulls import apply_null_policy
from wikilens.functions.time import utc_date
from wikilens.operators.joins import not_in
from wikilens.operators.ranking import top_k, with_global_position

DEFAULT_K = 5
SUBCAT = "subcat"


def filter_childless(category: DataFrame) -> DataFrame:
    """Category rows whose stored subcategory counter is exactly 0 (NULL is not 0)."""
    return category.where(F.col("cat_subcats") == 0)


def filter_subcat_links(links: DataFrame) -> DataFrame:
    """Links whose type is exactly ``subcat`` (case and spaces matter)."""
    return links.where(F.col("cl_type") == F.lit(SUBCAT))


def top_leaf_categories_stored(category: DataFrame, k: int = DEFAULT_K, on_null: str = "drop") -> DataFrame:
    """The ``k`` stored leaves with the largest stored page count; ties by title."""
    rows = apply_null_policy(
        filter_childless(category).select("cat_title", "cat_pages"), ["cat_title", "cat_pages"], on_null
    )
    ranked = rows.select(F.col("cat_title").alias("category"), F.col("cat_pages").cast("long").alias("num_pages"))
    return top_k(ranked, "num_pages", ["category"], k)


TOP_LEAF_CATEGORIES_STORED_SQL = """
SELECT cat_title AS category, CAST(cat_pages AS BIGINT) AS num_pages
FROM category
WHERE cat_subcats = 0 AND cat_title IS NOT NULL AND cat_pages IS NOT NULL
ORDER BY num_pages DESC, cat_title
LIMIT 5
"""


def childless_categories_ranked(category: DataFrame) -> DataFrame:
    """Every stored leaf with its position by page count, title, then id.

    Positions are assigned in a distributed sort (see ``with_global_position``),
    not by a window over one partition.
    """
    rows = filter_childless(category).where(
        F.col("cat_title").isNotNull() & F.col("cat_pages").isNotNull()
    ).select(
        "cat_id",
        F.col("cat_title").alias("category"),
        F.col("cat_pages").cast("long").alias("num_pages"),
    )
    return with_global_position(rows, [F.col("num_pages").desc(), F.col("category"), F.col("cat_id")])


CHILDLESS_CATEGORIES_RANKED_SQL = """
SELECT cat_id, cat_title AS category, CAST(cat_pages AS BIGINT) AS num_pages,
       ROW_NUMBER() OVER (ORDER BY cat_pages DESC, cat_title, cat_id) AS position
FROM category
WHERE cat_subcats = 0 AND cat_title IS NOT NULL AND cat_pages IS NOT NULL
"""


def join_links_to_pages(links: DataFrame, page: DataFrame) -> DataFrame:
    """Subcat links with their child page's id and title (links without a page drop out)."""
    edges = filter_subcat_links(links).select("cl_from", "cl_to")
    pages = page.select("page_id", "page_title")
    return edges.join(pages, edges["cl_from"] == pages["page_id"]).select("page_id", "page_title", "cl_to")


def subcat_edges(links: DataFrame, page: DataFrame) -> DataFrame:
    """The category graph as (child_id, child_title, parent) rows, repeats kept."""
    return join_links_to_pages(links, page).select(
        F.col("page_id").alias("child_id"),
        F.col("page_title").alias("child_title"),
        F.col("cl_to").alias("parent"),
    )


SUBCAT_EDGES_SQL = """
SELECT l.cl_from AS child_id, p.page_title AS child_title, l.cl_to AS parent
FROM categorylinks l JOIN page p ON l.cl_from = p.page_id
WHERE l.cl_type = 'subcat'
"""


def leaf_categories(links: DataFrame, page: DataFrame) -> DataFrame:
    """Derived leaves as distinct ``(category_id, category)``.

    Child pages come from a semi join on id (several parents do not repeat a
    page); the parent test is the null-aware ``NOT IN`` of ``not_in``.
    """
    edges = filter_subcat_links(links).select("cl_from", "cl_to")
    children = page.select("page_id", "page_title").join(
        edges.select(F.col("cl_from").alias("page_id")), "page_id", "left_semi"
    )
    leaves = not_in(children, "page_title", edges, "cl_to")
    return leaves.select(F.col("page_id").alias("category_id"), F.col("page_title").alias("category")).distinct()


LEAF_CATEGORIES_SQL = """
WITH edge AS (SELECT cl_from AS child_id, cl_to AS parent FROM categorylinks WHERE cl_type = 'subcat')
SELECT DISTINCT page_id AS category_id, page_title AS category
FROM page
WHERE page_id IN (SELECT child_id FROM edge) AND page_title NOT IN (SELECT parent FROM edge)
"""


def count_members(members: DataFrame) -> DataFrame:
    """Membership rows with a non-NULL page title per exact category, repeats counted.

    Counting before any join means a huge category (a maintenance category
    holds a tenth of all rows) is one row by the time it meets the leaves.
    """
    return (
        members.select("category", "page_title")
        .where(F.col("page_title").isNotNull() & F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("member_rows"))
    )


def leaf_category_page_counts(links: DataFrame, page: DataFrame, members: DataFrame) -> DataFrame:
    """Membership rows per derived leaf title; a title held by two leaf ids counts twice."""
    leaves_per_title = leaf_categories(links, page).groupBy("category").agg(F.count(F.lit(1)).alias("leaf_ids"))
    return count_members(members).join(leaves_per_title, "category").select(
        "category", (F.col("member_rows") * F.col("leaf_ids")).alias("num_pages")
    )


LEAF_CATEGORY_PAGE_COUNTS_SQL = (
    "WITH leaf_categories AS ("
    + LEAF_CATEGORIES_SQL
    + """)
SELECT m.category, COUNT(*) AS num_pages
FROM categoryrebuilt m JOIN leaf_categories l ON l.category = m.category
WHERE m.page_title IS NOT NULL
GROUP BY m.category
"""
)


def top_leaf_categories_derived(
    links: DataFrame, page: DataFrame, members: DataFrame, k: int = DEFAULT_K, on_null: str = "drop"
) -> DataFrame:
    """The ``k`` derived leaves with the most membership rows; ties by title.

    Membership rows with a NULL title or category are left out, or fail the job
    with ``on_null="error"``.
    """
    if on_null == "error":
        # In the values, not in a filter: the plan drops NULLs early, before a later filter could see them.
        failing = F.raise_error(F.lit("NULL value in a membership row"))
        members = members.withColumns({c: F.coalesce(c, failing) for c in ("page_title", "category")})
    else:
        members = apply_null_policy(members, ["page_title", "category"], on_null)
    return top_k(leaf_category_page_counts(links, page, members), "num_pages", ["category"], k)


TOP_LEAF_CATEGORIES_DERIVED_SQL = (
    "SELECT * FROM ("
    + LEAF_CATEGORY_PAGE_COUNTS_SQL
    + ") t ORDER BY num_pages DESC, category LIMIT 5"
)


def duplicate_title_leaves(links: DataFrame, page: DataFrame) -> DataFrame:
    """Leaf titles held by two or more leaf ids, with those ids sorted."""
    return (
        leaf_categories(links, page)
        .groupBy("category")
        .agg(F.sort_array(F.collect_list("category_id")).alias("category_ids"))
        .where(F.size("category_ids") >= 2)
    )


DUPLICATE_TITLE_LEAVES_SQL = (
    "WITH leaf_categories AS ("
    + LEAF_CATEGORIES_SQL
    + """)
SELECT category, LIST(category_id ORDER BY category_id) AS category_ids
FROM leaf_categories GROUP BY category HAVING COUNT(*) >= 2
"""
)


def leaf_definition_mismatch(category: DataFrame, links: DataFrame, page: DataFrame) -> DataFrame:
    """Titles that are leaves by exactly one of the two definitions."""
    stored = (
        filter_childless(category)
        .select(F.col("cat_title").alias("category"))
        .where(F.col("category").isNotNull())
        .distinct()
        .withColumn("stored_leaf", F.lit(True))
    )
    derived = leaf_categories(links, page).select("category").distinct().withColumn("derived_leaf", F.lit(True))
    both = stored.join(derived, "category", "full_outer")
    return both.select(
        "category",
        F.coalesce("stored_leaf", F.lit(False)).alias("stored_leaf"),
        F.coalesce("derived_leaf", F.lit(False)).alias("derived_leaf"),
    ).where(F.col("stored_leaf") != F.col("derived_leaf"))


LEAF_DEFINITION_MISMATCH_SQL = (
    "WITH leaf_categories AS ("
    + LEAF_CATEGORIES_SQL
    + """),
stored AS (SELECT DISTINCT cat_title AS category FROM category WHERE cat_subcats = 0 AND cat_title IS NOT NULL),
derived AS (SELECT DISTINCT category FROM leaf_categories)
SELECT COALESCE(s.category, d.category) AS category, s.category IS NOT NULL AS stored_leaf,
       d.category IS NOT NULL AS derived_leaf
FROM stored s FULL OUTER JOIN derived d ON s.category = d.category
WHERE s.category IS NULL OR d.category IS NULL
"""
)


def empty_leaf_categories(category: DataFrame, members: DataFrame) -> DataFrame:
    """Stored leaves whose title has no membership row at all."""
    used = members.select("category").where(F.col("category").isNotNull()).distinct()
    rows = filter_childless(category).where(F.col("cat_title").isNotNull())
    return rows.join(used, rows["cat_title"] == used["category"], "left_anti").select(
        "cat_id", F.col("cat_title").alias("category"), F.col("cat_pages").alias("stored_pages")
    )


EMPTY_LEAF_CATEGORIES_SQL = """
SELECT cat_id, cat_title AS category, cat_pages AS stored_pages
FROM category c
WHERE cat_subcats = 0 AND cat_title IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM categoryrebuilt m WHERE m.category = c.cat_title)
"""


def category_leaf_history(links: DataFrame, page: DataFrame) -> DataFrame:
    """Derived leaf categories at the end of each UTC month, from when links were added.

    A subcat link counts from the month of its ``cl_timestamp`` on (links
    without a time are left out, since when they appeared is unknown). At the
    end of month M a page is a leaf under the rules of ``leaf_categories``
    applied to the links present by then: it is the child of such a link and
    its title is the parent of none, and once a link with a NULL parent title
    is present there are no leaves. Each page is a leaf over one run of
    months, from its first child link to its first parent link (or the first
    NULL-parent link), so the count is a running sum of +1/-1 changes over the
    month axis; no month recomputes the graph. Returns ``(month, num_leaves)``
    for every month from the first to the last dated subcat link.
    """
    dated = filter_subcat_links(links).where(F.col("cl_timestamp").isNotNull()).select(
        "cl_from", "cl_to", F.trunc(utc_date(F.col("cl_timestamp")), "month").alias("month")
    )
    child_since = dated.groupBy(F.col("cl_from").alias("page_id")).agg(F.min("month").alias("start"))
    parent_since = (
        dated.where(F.col("cl_to").isNotNull())
        .groupBy(F.col("cl_to").alias("page_title"))
        .agg(F.min("month").alias("parent_start"))
    )
    no_leaves_since = dated.where(F.col("cl_to").isNull()).agg(F.min("month").alias("m")).scalar()
    pages = page.where(F.col("page_title").isNotNull()).select("page_id", "page_title").distinct()
    spans = (
        pages.join(child_since, "page_id")
        .join(parent_since, "page_title", "left")
        .select("start", F.least("parent_start", no_leaves_since).alias("end"))
        .where(F.col("end").isNull() | (F.col("start") < F.col("end")))
    )
    both = F.array(
        F.struct(F.col("start").alias("month"), F.lit(1).alias("delta")),
        F.struct(F.col("end").alias("month"), F.lit(-1).alias("delta")),
    )
    changes = (
        spans.select(F.inline(both))
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.sum("delta").alias("delta"))
    )
    # The month axis has one row per calendar month of the link history.
    axis = dated.agg(
        F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        axis.join(changes, "month", "left")
        .withColumn("num_leaves", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long"))
        .select(F.date_format("month", "yyyy-MM").alias("month"), "num_leaves")
    )
