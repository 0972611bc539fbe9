"""The single table operations the ranking jobs are built from, each usable alone.

Scans, projections, filters, joins, aggregations, orderings and scalar steps,
over the wiki tables. Each comes with SQL that states its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilens.operators.joins import not_in
from wikilens.operators.ranking import sort_desc, top_k, top_k_per_group
from wikilens.plans.leaves import filter_subcat_links, join_links_to_pages, leaf_categories
from wikilens.sinks.report import format_report_line
from wikilens.sources.tables import project_by_position

LEAVES_SQL = """
WITH edge AS (SELECT cl_from AS child_id, cl_to AS parent FROM categorylinks WHERE cl_type = 'subcat'),
leaf_categories AS (
  SELECT DISTINCT page_id AS category_id, page_title AS category FROM page
  WHERE page_id IN (SELECT child_id FROM edge) AND page_title NOT IN (SELECT parent FROM edge))
"""

SCAN_TABLE_SQL = "SELECT * FROM category"

SCAN_TSV_SQL = """
SELECT f[5] AS author, f[3] AS category
FROM (SELECT string_split(value, chr(9)) AS f FROM edit_lines) t WHERE len(f) >= 5
"""


def split_fields(lines: DataFrame) -> DataFrame:
    """Fields 5 and 3 (1-based) of every line as (author, category); NULL where a line is short."""
    f = F.split(F.col("value"), "\t", -1)
    return lines.select(F.get(f, 4).alias("author"), F.get(f, 2).alias("category"))


SPLIT_FIELDS_SQL = """
SELECT f[5] AS author, f[3] AS category FROM (SELECT string_split(value, chr(9)) AS f FROM edit_lines) t
"""


def project_members_by_position(members: DataFrame) -> DataFrame:
    """``categoryrebuilt`` columns 2 and 1 (0-based), as (category, page_title)."""
    return project_by_position(members, (2, 1), ("category", "page_title"))


PROJECT_BY_POSITION_SQL = "SELECT category, page_title FROM categoryrebuilt"


def project_named(page: DataFrame) -> DataFrame:
    """``page`` as (pageid, categorytitle)."""
    return page.select(F.col("page_id").alias("pageid"), F.col("page_title").alias("categorytitle"))


PROJECT_NAMED_SQL = "SELECT page_id AS pageid, page_title AS categorytitle FROM page"

FILTER_CHILDLESS_SQL = "SELECT * FROM category WHERE cat_subcats = 0"
FILTER_SUBCAT_LINKS_SQL = "SELECT * FROM categorylinks WHERE cl_type = 'subcat'"

JOIN_LINKS_TO_PAGES_SQL = """
SELECT page_id, page_title, cl_to FROM categorylinks JOIN page ON cl_from = page_id WHERE cl_type = 'subcat'
"""


def anti_join_parents(page: DataFrame, links: DataFrame) -> DataFrame:
    """Page rows whose title is ``NOT IN`` the parent titles of subcat links (SQL NULL rules)."""
    return not_in(page, "page_title", filter_subcat_links(links), "cl_to")


ANTI_JOIN_PARENTS_SQL = """
SELECT * FROM page WHERE page_title NOT IN (SELECT cl_to FROM categorylinks WHERE cl_type = 'subcat')
"""


def join_members_to_leaves(members: DataFrame, links: DataFrame, page: DataFrame) -> DataFrame:
    """Membership rows joined to derived leaves on the title; repeats on either side multiply."""
    leaves = leaf_categories(links, page)
    return members.select("category", "page_title").join(leaves, "category").select(
        "category", "page_title", "category_id"
    )


JOIN_MEMBERS_TO_LEAVES_SQL = (
    LEAVES_SQL
    + "SELECT category, page_title, category_id FROM categoryrebuilt JOIN leaf_categories USING (category)"
)


def distinct_subcategories(links: DataFrame, page: DataFrame) -> DataFrame:
    """Distinct (page_id, page_title) of pages that are the child of a subcat link."""
    return join_links_to_pages(links, page).select("page_id", "page_title").distinct()


DISTINCT_SUBCATEGORIES_SQL = """
SELECT DISTINCT page_id, page_title FROM categorylinks JOIN page ON cl_from = page_id WHERE cl_type = 'subcat'
"""


def group_values(lastauthor: DataFrame) -> DataFrame:
    """Per author (NULL included), the distinct categories of its rows, sorted, each with its row count.

    Rows are counted per (author, category) first, so an author's list has one
    entry per distinct category however many rows repeat it. NULL categories
    are left out; an author with none gets an empty list.
    """
    counted = lastauthor.groupBy("author", "category").agg(F.count(F.lit(1)).alias("num_rows"))
    entry = F.when(F.col("category").isNotNull(), F.struct("category", "num_rows"))
    return counted.groupBy("author").agg(F.sort_array(F.collect_list(entry)).alias("categories"))


GROUP_VALUES_SQL = """
SELECT author, COALESCE(LIST(ROW(category, num_rows) ORDER BY category) FILTER (WHERE category IS NOT NULL), []) AS categories
FROM (SELECT author, category, COUNT(*) AS num_rows FROM lastauthor GROUP BY author, category)
GROUP BY author
"""


def count_pages_per_leaf(members: DataFrame, links: DataFrame, page: DataFrame) -> DataFrame:
    """Rows of the member/leaf join per title (every membership row counts)."""
    per_title = (
        members.where(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    )
    leaves = leaf_categories(links, page).groupBy("category").agg(F.count(F.lit(1)).alias("ids"))
    return per_title.join(leaves, "category").select("category", (F.col("rows") * F.col("ids")).alias("num_pages"))


COUNT_PAGES_PER_LEAF_SQL = (
    LEAVES_SQL
    + """SELECT category, COUNT(*) AS num_pages FROM categoryrebuilt JOIN leaf_categories USING (category)
GROUP BY category"""
)

def _category_order() -> list:
    return [F.col("cat_pages").desc_nulls_last(), F.col("cat_title").asc_nulls_first(), F.col("cat_id")]


CATEGORY_ORDER_SQL = "cat_pages DESC NULLS LAST, cat_title ASC NULLS FIRST, cat_id"


def top_categories_per_subcat_count(category: DataFrame, k: int = 5) -> DataFrame:
    """Per stored subcategory count, the ``k`` categories with the most stored pages."""
    return top_k_per_group(category, ["cat_subcats"], _category_order(), k)


TOP_K_PER_GROUP_SQL = f"""
SELECT * FROM category QUALIFY ROW_NUMBER() OVER (PARTITION BY cat_subcats ORDER BY {CATEGORY_ORDER_SQL}) <= 5
"""


def sort_categories(category: DataFrame) -> DataFrame:
    """All category rows by stored page count descending, then title, then id."""
    return sort_desc(category, "cat_pages", [F.col("cat_title").asc_nulls_first(), F.col("cat_id")])


SORT_DESC_SQL = f"SELECT * FROM category ORDER BY {CATEGORY_ORDER_SQL}"


def top_categories(category: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` category rows in that order."""
    return top_k(category, "cat_pages", [F.col("cat_title").asc_nulls_first(), F.col("cat_id")], k)


TOP_K_SQL = f"SELECT * FROM category ORDER BY {CATEGORY_ORDER_SQL} LIMIT 5"


def cast_columns(category: DataFrame) -> DataFrame:
    """The category id as a string and the stored page count widened to 64 bits."""
    return category.select(F.col("cat_id").cast("string").alias("cat_id"), F.col("cat_pages").cast("long"))


CAST_COLUMNS_SQL = "SELECT CAST(cat_id AS VARCHAR) AS cat_id, CAST(cat_pages AS BIGINT) AS cat_pages FROM category"


def report_lines(ranking: DataFrame) -> DataFrame:
    """Ranking rows as tab-joined report lines."""
    return ranking.select(format_report_line("author", "category", "num_edits").alias("line"))


FORMAT_REPORT_LINE_SQL = """
WITH top_categories_per_author AS (
  SELECT author, category, num_edits
  FROM (SELECT author, category, COUNT(*) AS num_edits,
               ROW_NUMBER() OVER (PARTITION BY author ORDER BY COUNT(*) DESC, category) AS pos
        FROM lastauthor WHERE author IS NOT NULL AND category IS NOT NULL
        GROUP BY author, category) ranked
  WHERE pos <= 5)
SELECT CONCAT_WS(CHR(9), author, category, num_edits) AS line FROM top_categories_per_author
"""

