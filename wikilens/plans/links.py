"""Queries over the category-link graph, one hop at a time.

Titles compare exactly throughout: a link to a variant spelling (other case,
trailing space, spaces for underscores) points at a different title. Link
types compare exactly too, so a stray ``Subcat`` is not a subcategory link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikilens.functions.time import utc_month
from wikilens.operators.ranking import with_global_position
from wikilens.plans.leaves import filter_subcat_links

CATEGORY_NAMESPACE = 14
ARTICLE_NAMESPACE = 0


def category_pages(page: DataFrame) -> DataFrame:
    """Pages in the category namespace with a non-NULL title."""
    return page.where(
        (F.col("page_namespace") == CATEGORY_NAMESPACE) & F.col("page_title").isNotNull()
    ).select("page_id", "page_title")


def link_type_summary(links: DataFrame) -> DataFrame:
    """Per link type as written: rows and distinct member pages."""
    return links.groupBy("cl_type").agg(
        F.count(F.lit(1)).alias("num_rows"), F.countDistinct("cl_from").alias("num_from")
    )


LINK_TYPE_SUMMARY_SQL = """
SELECT cl_type, COUNT(*) AS num_rows, COUNT(DISTINCT cl_from) AS num_from
FROM categorylinks GROUP BY cl_type
"""


def links_added_per_month(links: DataFrame) -> DataFrame:
    """Links added per UTC month and link type."""
    return (
        links.where(F.col("cl_timestamp").isNotNull())
        .select(utc_month(F.col("cl_timestamp")).alias("month"), "cl_type")
        .groupBy("month", "cl_type")
        .agg(F.count(F.lit(1)).alias("num_links"))
    )


LINKS_ADDED_PER_MONTH_SQL = """
SELECT strftime(cl_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month, cl_type, COUNT(*) AS num_links
FROM categorylinks WHERE cl_timestamp IS NOT NULL GROUP BY 1, 2
"""


def isolated_categories(page: DataFrame, links: DataFrame) -> DataFrame:
    """Category pages with no subcat link from them and none to their title."""
    edges = filter_subcat_links(links)
    as_child = edges.select(F.col("cl_from").alias("page_id")).distinct()
    as_parent = edges.select(F.col("cl_to").alias("page_title")).where(F.col("page_title").isNotNull()).distinct()
    return (
        category_pages(page)
        .join(as_child, "page_id", "left_anti")
        .join(as_parent, "page_title", "left_anti")
        .select("page_id", "page_title")
    )


ISOLATED_CATEGORIES_SQL = """
SELECT page_id, page_title FROM page p
WHERE page_namespace = 14 AND page_title IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM categorylinks l WHERE l.cl_type = 'subcat' AND l.cl_from = p.page_id)
  AND NOT EXISTS (SELECT 1 FROM categorylinks l WHERE l.cl_type = 'subcat' AND l.cl_to = p.page_title)
"""


def root_categories(page: DataFrame, links: DataFrame) -> DataFrame:
    """Category pages with children but no parent link (a self-link counts as a parent)."""
    edges = filter_subcat_links(links)
    has_parent = edges.select(F.col("cl_from").alias("page_id")).distinct()
    children = (
        edges.where(F.col("cl_to").isNotNull())
        .groupBy(F.col("cl_to").alias("page_title"))
        .agg(F.countDistinct("cl_from").alias("num_children"))
    )
    return (
        category_pages(page)
        .join(has_parent, "page_id", "left_anti")
        .join(children, "page_title")
        .select("page_id", "page_title", "num_children")
    )


ROOT_CATEGORIES_SQL = """
SELECT p.page_id, p.page_title, c.num_children
FROM page p
JOIN (SELECT cl_to, COUNT(DISTINCT cl_from) AS num_children FROM categorylinks
      WHERE cl_type = 'subcat' GROUP BY cl_to) c ON c.cl_to = p.page_title
WHERE p.page_namespace = 14
  AND NOT EXISTS (SELECT 1 FROM categorylinks l WHERE l.cl_type = 'subcat' AND l.cl_from = p.page_id)
"""


def self_linked_categories(page: DataFrame, links: DataFrame) -> DataFrame:
    """Pages with a subcat link to their own title (repeated links give one row)."""
    edges = filter_subcat_links(links).select(
        F.col("cl_from").alias("page_id"), F.col("cl_to").alias("page_title")
    )
    return page.select("page_id", "page_title").join(edges, ["page_id", "page_title"], "left_semi").distinct()


SELF_LINKED_CATEGORIES_SQL = """
SELECT DISTINCT p.page_id, p.page_title
FROM page p JOIN categorylinks l ON l.cl_from = p.page_id AND l.cl_to = p.page_title
WHERE l.cl_type = 'subcat'
"""


def dangling_category_links(links: DataFrame, page: DataFrame) -> DataFrame:
    """Links from page ids that do not exist, grouped by (cl_from, cl_to, cl_type)."""
    ids = page.select(F.col("page_id").alias("cl_from"))
    return (
        links.select("cl_from", "cl_to", "cl_type")
        .join(ids, "cl_from", "left_anti")
        .groupBy("cl_from", "cl_to", "cl_type")
        .agg(F.count(F.lit(1)).alias("num_rows"))
    )


DANGLING_CATEGORY_LINKS_SQL = """
SELECT cl_from, cl_to, cl_type, COUNT(*) AS num_rows
FROM categorylinks l
WHERE NOT EXISTS (SELECT 1 FROM page p WHERE p.page_id = l.cl_from)
GROUP BY cl_from, cl_to, cl_type
"""


def wanted_categories(links: DataFrame, members: DataFrame, page: DataFrame) -> DataFrame:
    """Titles used by links or memberships that have no category page."""
    link_counts = (
        links.where(F.col("cl_to").isNotNull())
        .groupBy(F.col("cl_to").alias("category"))
        .agg(F.count(F.lit(1)).alias("num_links"))
    )
    member_counts = (
        members.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("num_members"))
    )
    titles = category_pages(page).select(F.col("page_title").alias("category")).distinct()
    used = link_counts.join(member_counts, "category", "full_outer")
    return used.join(titles, "category", "left_anti").select(
        "category",
        F.coalesce("num_links", F.lit(0)).alias("num_links"),
        F.coalesce("num_members", F.lit(0)).alias("num_members"),
    )


WANTED_CATEGORIES_SQL = """
WITH l AS (SELECT cl_to AS category, COUNT(*) AS num_links FROM categorylinks WHERE cl_to IS NOT NULL GROUP BY 1),
     m AS (SELECT category, COUNT(*) AS num_members FROM categoryrebuilt WHERE category IS NOT NULL GROUP BY 1),
     u AS (SELECT COALESCE(l.category, m.category) AS category, COALESCE(num_links, 0) AS num_links,
                  COALESCE(num_members, 0) AS num_members
           FROM l FULL OUTER JOIN m ON l.category = m.category)
SELECT * FROM u
WHERE NOT EXISTS (SELECT 1 FROM page p WHERE p.page_namespace = 14 AND p.page_title = u.category)
"""


def redirects_in_categories(page: DataFrame, links: DataFrame) -> DataFrame:
    """Redirect pages that still have category links, with their link count."""
    redirects = page.where(F.col("page_is_redirect")).select("page_id", "page_title")
    # Few pages are redirects, so only their links are grouped.
    theirs = links.select(F.col("cl_from").alias("page_id")).join(redirects, "page_id", "left_semi")
    per_page = theirs.groupBy("page_id").agg(F.count(F.lit(1)).alias("num_links"))
    return redirects.join(per_page, "page_id")


REDIRECTS_IN_CATEGORIES_SQL = """
SELECT p.page_id, p.page_title, COUNT(*) AS num_links
FROM page p JOIN categorylinks l ON l.cl_from = p.page_id
WHERE p.page_is_redirect
GROUP BY p.page_id, p.page_title
"""


def uncategorized_pages(page: DataFrame, links: DataFrame) -> DataFrame:
    """Non-redirect articles with no category link of any type."""
    linked = links.select(F.col("cl_from").alias("page_id")).distinct()
    articles = page.where(
        (F.col("page_namespace") == ARTICLE_NAMESPACE) & ~F.col("page_is_redirect")
    ).select("page_id", "page_title")
    return articles.join(linked, "page_id", "left_anti")


UNCATEGORIZED_PAGES_SQL = """
SELECT page_id, page_title FROM page p
WHERE page_namespace = 0 AND NOT page_is_redirect
  AND NOT EXISTS (SELECT 1 FROM categorylinks l WHERE l.cl_from = p.page_id)
"""


def category_parent_lists(page: DataFrame, links: DataFrame) -> DataFrame:
    """Per category page with subcat links: its distinct parent titles, sorted."""
    edges = filter_subcat_links(links).select(F.col("cl_from").alias("page_id"), "cl_to")
    cats = page.where(F.col("page_namespace") == CATEGORY_NAMESPACE).select("page_id", "page_title")
    # Distinct (child, parent) first: repeated links shrink before grouping.
    pairs = edges.distinct().join(cats, "page_id")
    return pairs.groupBy("page_id", "page_title").agg(
        F.sort_array(F.collect_list("cl_to")).alias("parents")
    ).withColumn("num_parents", F.size("parents").cast("long"))


CATEGORY_PARENT_LISTS_SQL = """
SELECT p.page_id, p.page_title,
       COALESCE(LIST(DISTINCT l.cl_to ORDER BY l.cl_to) FILTER (WHERE l.cl_to IS NOT NULL), []) AS parents,
       COUNT(DISTINCT l.cl_to) AS num_parents
FROM page p JOIN categorylinks l ON l.cl_from = p.page_id
WHERE l.cl_type = 'subcat' AND p.page_namespace = 14
GROUP BY p.page_id, p.page_title
"""


def category_rows_missing(page: DataFrame, category: DataFrame) -> DataFrame:
    """Category pages whose title has no row in the category table."""
    titles = category.select(F.col("cat_title").alias("page_title")).where(F.col("page_title").isNotNull()).distinct()
    return category_pages(page).join(titles, "page_title", "left_anti").select("page_id", "page_title")


CATEGORY_ROWS_MISSING_SQL = """
SELECT page_id, page_title FROM page p
WHERE page_namespace = 14 AND page_title IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category c WHERE c.cat_title = p.page_title)
"""


def _derived_counter_drift(
    category: DataFrame, links: DataFrame, types: tuple[str, ...], stored: str, stored_name: str, derived_name: str
) -> DataFrame:
    """Category rows whose stored counter is NULL or differs from distinct linked members."""
    derived = (
        links.where(F.col("cl_type").isin(*types) & F.col("cl_to").isNotNull())
        .select(F.col("cl_to").alias("cat_title"), "cl_from")
        .distinct()
        .groupBy("cat_title")
        .agg(F.count(F.lit(1)).alias(derived_name))
    )
    rows = category.where(F.col("cat_title").isNotNull()).select("cat_id", "cat_title", stored)
    joined = rows.join(derived, "cat_title", "left").withColumn(derived_name, F.coalesce(derived_name, F.lit(0)))
    return joined.where(
        F.col(stored).isNull() | (F.col(stored).cast("long") != F.col(derived_name))
    ).select("cat_id", F.col("cat_title").alias("category"), F.col(stored).alias(stored_name), derived_name)


def category_page_counter_drift(category: DataFrame, links: DataFrame) -> DataFrame:
    """Stored page counter vs distinct page and subcat members linked to the title."""
    return _derived_counter_drift(category, links, ("page", "subcat"), "cat_pages", "stored_pages", "derived_pages")


def category_subcat_counter_drift(category: DataFrame, links: DataFrame) -> DataFrame:
    """Stored subcategory counter vs distinct subcat links to the title."""
    return _derived_counter_drift(category, links, ("subcat",), "cat_subcats", "stored_subcats", "derived_subcats")


def category_file_counter_drift(category: DataFrame, links: DataFrame) -> DataFrame:
    """Stored file counter vs distinct file links to the title."""
    return _derived_counter_drift(category, links, ("file",), "cat_files", "stored_files", "derived_files")


def _drift_sql(types: str, stored: str, stored_name: str, derived_name: str) -> str:
    return f"""
WITH d AS (SELECT cl_to, COUNT(DISTINCT cl_from) AS n FROM categorylinks
           WHERE cl_type IN ({types}) GROUP BY cl_to)
SELECT c.cat_id, c.cat_title AS category, c.{stored} AS {stored_name}, COALESCE(d.n, 0) AS {derived_name}
FROM category c LEFT JOIN d ON d.cl_to = c.cat_title
WHERE c.cat_title IS NOT NULL AND (c.{stored} IS NULL OR c.{stored} <> COALESCE(d.n, 0))
"""


CATEGORY_PAGE_COUNTER_DRIFT_SQL = _drift_sql("'page', 'subcat'", "cat_pages", "stored_pages", "derived_pages")
CATEGORY_SUBCAT_COUNTER_DRIFT_SQL = _drift_sql("'subcat'", "cat_subcats", "stored_subcats", "derived_subcats")
CATEGORY_FILE_COUNTER_DRIFT_SQL = _drift_sql("'file'", "cat_files", "stored_files", "derived_files")


def rebuild_category_table(category: DataFrame, links: DataFrame) -> DataFrame:
    """One category row per title in use, with counters recounted from the links.

    A title keeps the smallest id of its rows; titles without a row are numbered
    on from the highest id, in title order. Repeated links count once.
    """
    def has(*types: str) -> Column:
        return F.max((F.col("cl_from").isNotNull() & F.coalesce(F.col("cl_type").isin(*types), F.lit(False))).cast("long"))

    counters = (
        links.where("cl_to IS NOT NULL")
        .groupBy(F.col("cl_to").alias("cat_title"), "cl_from")
        .agg(has("page", "subcat").alias("pages"), has("subcat").alias("subcats"), has("file").alias("files"))
        .groupBy("cat_title")
        .agg(F.sum("pages").alias("cat_pages"), F.sum("subcats").alias("cat_subcats"), F.sum("files").alias("cat_files"))
    )
    stored = category.where("cat_title IS NOT NULL").groupBy("cat_title").agg(F.min("cat_id").alias("cat_id"))
    highest = category.agg(F.coalesce(F.max("cat_id"), F.lit(0)).alias("highest"))  # one row
    added = with_global_position(counters.select("cat_title").join(stored, "cat_title", "left_anti"), ["cat_title"])
    ids = stored.unionByName(
        added.join(F.broadcast(highest)).select("cat_title", (F.col("highest") + F.col("position")).alias("cat_id"))
    )
    return ids.join(counters, "cat_title", "left").na.fill(0, ["cat_pages", "cat_subcats", "cat_files"]).select(
        "cat_id", "cat_title", "cat_pages", "cat_subcats", "cat_files"
    )


REBUILD_CATEGORY_TABLE_SQL = """
WITH stored AS (SELECT cat_title AS title, MIN(cat_id) AS id FROM category WHERE cat_title IS NOT NULL GROUP BY 1),
added AS (
  SELECT title, ROW_NUMBER() OVER (ORDER BY title) + (SELECT COALESCE(MAX(cat_id), 0) FROM category) AS id
  FROM (SELECT DISTINCT cl_to AS title FROM categorylinks WHERE cl_to IS NOT NULL)
  WHERE title NOT IN (SELECT title FROM stored)
)
SELECT t.id AS cat_id, t.title AS cat_title,
  COUNT(DISTINCT cl_from) FILTER (cl_type IN ('page', 'subcat')) AS cat_pages,
  COUNT(DISTINCT cl_from) FILTER (cl_type = 'subcat') AS cat_subcats,
  COUNT(DISTINCT cl_from) FILTER (cl_type = 'file') AS cat_files
FROM (FROM stored UNION ALL FROM added) t LEFT JOIN categorylinks l ON l.cl_to = t.title
GROUP BY t.id, t.title
"""
