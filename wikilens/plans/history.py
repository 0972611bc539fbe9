"""Who edited what at which time, from successive exports of the last-editor table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY = "page_id bigint, category string, rev_id bigint, author string, valid_from timestamp, valid_to timestamp, is_current boolean"


def merge_last_author_history(history: DataFrame | None, export: DataFrame) -> DataFrame:
    """The history of each article's last editors per category, after one more export.

    One row for each revision with the time from which it was the last one and,
    unless it still is, the time of the next. ``is_current`` marks the newest
    revision where the export still has the article in the category. Of
    differing rows of a revision the latest counts, then the greatest author.
    Merging an export again changes nothing.
    """
    rows = export.select("page_id", "category", "rev_id", "author", F.col("rev_timestamp").alias("valid_from"), F.lit(True).alias("held"))
    if history is not None:
        rows = rows.unionByName(history.select("page_id", "category", "rev_id", "author", "valid_from", F.lit(False).alias("held")))
    latest = F.max(F.struct("valid_from", "author")).alias("latest")  # a null author is the least
    revisions = rows.groupBy("page_id", "category", "rev_id").agg(latest, F.bool_or("held").alias("held"))
    pair = Window.partitionBy("page_id", "category")  # one article's revisions
    following = F.lead("latest.valid_from").over(pair.orderBy("rev_id"))
    newest = F.col("rev_id") == F.max("rev_id").over(pair)
    return revisions.select(
        "page_id", "category", "rev_id", "latest.author", "latest.valid_from", following.alias("valid_to"),
        (newest & F.bool_or("held").over(pair)).alias("is_current"),
    )


LAST_AUTHOR_HISTORY_SQL = """
WITH revisions AS (
  SELECT page_id, category, rev_id, author, rev_timestamp AS valid_from
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY page_id, category, rev_id ORDER BY rev_timestamp DESC, author DESC NULLS LAST) AS n
        FROM (SELECT * FROM lastauthor_previous UNION ALL SELECT * FROM lastauthor))
  WHERE n = 1
)
SELECT r.page_id, r.category, rev_id, author, valid_from, LEAD(valid_from) OVER w AS valid_to,
       LEAD(rev_id) OVER w IS NULL
         AND EXISTS (SELECT 1 FROM lastauthor l WHERE l.page_id = r.page_id AND l.category IS NOT DISTINCT FROM r.category) AS is_current
FROM revisions r WINDOW w AS (PARTITION BY r.page_id, r.category ORDER BY rev_id)
"""


def last_editor_when_linked(links: DataFrame, exports: list[DataFrame]) -> DataFrame:
    """For each article's category link, the last known revision before it was added.

    An as-of join by one sort of each article's links and revisions: a link takes
    the nearest revision above it. At one moment links come first, so a revision
    counts only for later ones. Links without a time get none. Of repeated links,
    which the sort brings together, the first is kept.
    """
    revisions = reduce(DataFrame.unionByName, (e.select("page_id", "rev_id", "author", "rev_timestamp") for e in exports)).where(
        "rev_timestamp IS NOT NULL"
    ).distinct()
    added = links.where("cl_type = 'page'").select(
        F.col("cl_from").alias("page_id"), F.col("cl_timestamp").alias("at"), F.col("cl_to").alias("category")
    )
    events = revisions.select(
        "page_id", F.col("rev_timestamp").alias("at"), F.struct("rev_id", "author", "rev_timestamp").alias("revision")
    ).unionByName(added, allowMissingColumns=True)
    order = Window.partitionBy("page_id").orderBy("at", "revision", "category")  # links have no revision, and nulls come first
    last = F.last("revision", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.row_number().over(order) == F.rank().over(order)  # equal rows share a rank
    return events.withColumns({"last": last, "first": first}).where("revision IS NULL AND first").select(
        "page_id", "category", F.col("at").alias("added_at"), "last.rev_id", "last.author", "last.rev_timestamp"
    )


LAST_EDITOR_WHEN_LINKED_SQL = """
WITH known AS (
  SELECT page_id, rev_id, author, rev_timestamp FROM lastauthor UNION SELECT page_id, rev_id, author, rev_timestamp FROM lastauthor_previous
), added AS (SELECT DISTINCT cl_from, cl_to, cl_timestamp FROM categorylinks WHERE cl_type = 'page'),
ranked AS (
  SELECT cl_from, cl_to, cl_timestamp, k.rev_id, k.author, k.rev_timestamp,
         ROW_NUMBER() OVER (PARTITION BY cl_from, cl_to, cl_timestamp
                            ORDER BY k.rev_timestamp DESC NULLS LAST, k.rev_id DESC, k.author DESC NULLS LAST) AS n
  FROM added LEFT JOIN known k ON k.page_id = cl_from AND k.rev_timestamp < cl_timestamp
)
SELECT cl_from AS page_id, cl_to AS category, cl_timestamp AS added_at, rev_id, author, rev_timestamp FROM ranked WHERE n = 1
"""


def author_worklists(lastauthor: DataFrame, page: DataFrame, page_props: DataFrame, k: int = 5) -> DataFrame:
    """For each author, the ``k`` articles of the author's main categories that others left unedited longest.

    Main categories are the ``k`` with most of the author's rows, maintenance
    categories left out. A category's articles are ranked once, and each author
    needs only the first ones that aren't the author's own; the rest of a
    popular category is never joined.
    """
    hidden = (
        page.where("page_namespace = 14 AND page_title IS NOT NULL")
        .join(page_props.where("pp_propname = 'hiddencat'").select(F.col("pp_page").alias("page_id")).distinct(), "page_id", "left_semi")
        .select(F.col("page_title").alias("category")).distinct()
    )
    rows = lastauthor.where("category IS NOT NULL").join(hidden, "category", "left_anti")
    counts = rows.where("author IS NOT NULL").groupBy("author", "category").agg(F.count("*").alias("n"))
    own = Window.partitionBy("author").orderBy(F.col("n").desc(), "category")
    main = counts.withColumn("place", F.row_number().over(own)).where(F.col("place") <= k).select("author", "category")
    last = lastauthor.groupBy("page_id").agg(F.max(F.struct("rev_id", "rev_timestamp", "author")).alias("last")).select(
        "page_id", F.col("last.rev_timestamp").alias("last_edited"), F.col("last.author").alias("editor")
    )
    # An author needs a category's k oldest articles by others. Each is among its editor's k oldest there.
    held = rows.select("category", "page_id").distinct().join(last, "page_id")
    age = [F.col("last_edited"), F.col("page_id")]
    short = held.withColumn("i", F.row_number().over(Window.partitionBy("category", "editor").orderBy(*age))).where(F.col("i") <= k)
    # At most k of the author's own lie between them, so they are among the first 2k of what is left.
    short = short.withColumn("i", F.row_number().over(Window.partitionBy("category").orderBy(*age))).where(F.col("i") <= 2 * k)
    candidates = main.join(short, "category").where(~F.col("editor").eqNullSafe(F.col("author"))).select("author", "page_id", "last_edited")
    # An article found in several of the author's categories holds one rank, so repeats can go once the few kept rows are together.
    first = Window.partitionBy("author").orderBy(*age)
    return candidates.withColumn("i", F.dense_rank().over(first)).where(F.col("i") <= k).drop("i").distinct()


AUTHOR_WORKLISTS_SQL = """
WITH hidden AS (
  SELECT page_title FROM page WHERE page_namespace = 14 AND page_title IS NOT NULL
    AND page_id IN (SELECT pp_page FROM page_props WHERE pp_propname = 'hiddencat')
), counts AS (
  SELECT author, category, COUNT(*) AS n FROM lastauthor
  WHERE author IS NOT NULL AND category IS NOT NULL AND category NOT IN (FROM hidden) GROUP BY author, category
), main AS (SELECT author, category FROM counts QUALIFY ROW_NUMBER() OVER (PARTITION BY author ORDER BY n DESC, category) <= 5),
last AS (
  SELECT page_id, author, rev_timestamp FROM lastauthor
  QUALIFY ROW_NUMBER() OVER (PARTITION BY page_id ORDER BY rev_id DESC, rev_timestamp DESC, author DESC NULLS LAST) = 1
), candidates AS (
  SELECT DISTINCT m.author, l.page_id, e.rev_timestamp AS last_edited
  FROM main m JOIN lastauthor l USING (category) JOIN last e ON e.page_id = l.page_id WHERE e.author IS DISTINCT FROM m.author
)
SELECT * FROM candidates QUALIFY ROW_NUMBER() OVER (PARTITION BY author ORDER BY last_edited, page_id) <= 5
"""
