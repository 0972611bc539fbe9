"""Queries over the last-editor table: who edits which categories.

Every aggregation is a partial + final hash aggregate, so a heavy author or
category (one bot holds about a tenth of all rows) is pre-counted inside each
task before the shuffle and cannot skew it. Strings compare exactly: case,
spaces, empty strings and Unicode composition all make different values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikilens.functions.nulls import apply_null_policy
from wikilens.functions.text import IP_ADDRESS_PATTERN, is_ip_address, normalize_author_name
from wikilens.functions.time import utc_date, utc_month
from wikilens.operators.ranking import top_k_per_group

DEFAULT_K = 5


def count_author_category(edits: DataFrame) -> DataFrame:
    """Rows per exact (author, category); NULL is a value of its own in either column."""
    return edits.groupBy("author", "category").agg(F.count(F.lit(1)).alias("num_edits"))


def author_category_counts(lastauthor: DataFrame) -> DataFrame:
    """Every (author, category) pair with its number of last-edit rows, no cut."""
    return count_author_category(lastauthor.select("author", "category"))


AUTHOR_CATEGORY_COUNTS_SQL = """
SELECT author, category, COUNT(*) AS num_edits
FROM lastauthor
GROUP BY author, category
"""


def top_categories_per_author(edits: DataFrame, k: int = DEFAULT_K, on_null: str = "drop") -> DataFrame:
    """Each author's ``k`` categories with the most rows; ties by category, hard cut.

    ``edits`` needs ``author`` and ``category`` columns. Rows with a NULL in
    either are dropped, or fail the job with ``on_null="error"``.
    """
    pairs = apply_null_policy(edits.select("author", "category"), ["author", "category"], on_null)
    counts = count_author_category(pairs)
    return top_k_per_group(counts, ["author"], [F.col("num_edits").desc(), F.col("category")], k)


TOP_CATEGORIES_PER_AUTHOR_SQL = """
SELECT author, category, num_edits
FROM (SELECT author, category, COUNT(*) AS num_edits,
             ROW_NUMBER() OVER (PARTITION BY author ORDER BY COUNT(*) DESC, category) AS pos
      FROM lastauthor
      WHERE author IS NOT NULL AND category IS NOT NULL
      GROUP BY author, category) ranked
WHERE pos <= 5
"""


TOP_CATEGORIES_PER_AUTHOR_FROM_TEXT_SQL = """
WITH f AS (SELECT string_split(value, chr(9)) AS f FROM edit_lines),
     e AS (SELECT f[5] AS author, f[3] AS category FROM f WHERE len(f) >= 5)
SELECT author, category, num_edits
FROM (SELECT author, category, COUNT(*) AS num_edits,
             ROW_NUMBER() OVER (PARTITION BY author ORDER BY COUNT(*) DESC, category) AS pos
      FROM e GROUP BY author, category) ranked
WHERE pos <= 5
"""


def top_authors_per_category(lastauthor: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Each category's ``k`` authors with the most rows; ties by author, hard cut."""
    pairs = lastauthor.select("category", "author").where(
        F.col("author").isNotNull() & F.col("category").isNotNull()
    )
    counts = pairs.groupBy("category", "author").agg(F.count(F.lit(1)).alias("num_edits"))
    return top_k_per_group(counts, ["category"], [F.col("num_edits").desc(), F.col("author")], k)


TOP_AUTHORS_PER_CATEGORY_SQL = """
SELECT category, author, num_edits
FROM (SELECT category, author, COUNT(*) AS num_edits,
             ROW_NUMBER() OVER (PARTITION BY category ORDER BY COUNT(*) DESC, author) AS pos
      FROM lastauthor
      WHERE author IS NOT NULL AND category IS NOT NULL
      GROUP BY category, author) ranked
WHERE pos <= 5
"""


def author_category_lists(lastauthor: DataFrame) -> DataFrame:
    """Per author, the sorted categories of all its rows, repeats kept.

    Rows are first counted per (author, category), so the per-author
    aggregation buffer holds one entry per distinct category, not per row; the
    repeats are expanded only when the final list is built.
    """
    authored = lastauthor.select("author", "category").where(F.col("author").isNotNull())
    counted = authored.groupBy("author", "category").agg(F.count(F.lit(1)).alias("n"))
    entries = F.sort_array(
        F.collect_list(F.when(F.col("category").isNotNull(), F.struct("category", "n")))
    )
    return counted.groupBy("author").agg(entries.alias("entries")).select(
        "author",
        F.flatten(
            F.transform("entries", lambda e: F.array_repeat(e["category"], e["n"].cast("int")))
        ).alias("categories"),
    )


AUTHOR_CATEGORY_LISTS_SQL = """
SELECT author,
       COALESCE(LIST(category ORDER BY category) FILTER (WHERE category IS NOT NULL), []) AS categories
FROM lastauthor
WHERE author IS NOT NULL
GROUP BY author
"""


def author_edit_totals(lastauthor: DataFrame) -> DataFrame:
    """Per author: rows, distinct articles and distinct non-NULL categories."""
    return (
        lastauthor.select("author", "page_id", "category")
        .where(F.col("author").isNotNull())
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.countDistinct("page_id").alias("num_pages"),
            F.countDistinct("category").alias("num_categories"),
        )
    )


AUTHOR_EDIT_TOTALS_SQL = """
SELECT author, COUNT(*) AS num_rows, COUNT(DISTINCT page_id) AS num_pages,
       COUNT(DISTINCT category) AS num_categories
FROM lastauthor WHERE author IS NOT NULL GROUP BY author
"""


def category_author_breadth(lastauthor: DataFrame) -> DataFrame:
    """Per category: rows, distinct non-NULL authors and distinct articles."""
    return (
        lastauthor.select("category", "author", "page_id")
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.countDistinct("author").alias("num_authors"),
            F.countDistinct("page_id").alias("num_pages"),
        )
    )


CATEGORY_AUTHOR_BREADTH_SQL = """
SELECT category, COUNT(*) AS num_rows, COUNT(DISTINCT author) AS num_authors,
       COUNT(DISTINCT page_id) AS num_pages
FROM lastauthor WHERE category IS NOT NULL GROUP BY category
"""


def anonymous_edit_share(lastauthor: DataFrame) -> DataFrame:
    """Per category, how many rows come from editors identified by an IP address."""
    return (
        lastauthor.select("category", "author")
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.count(F.when(is_ip_address(F.col("author")), F.lit(1))).alias("num_anonymous"),
        )
        .withColumn("share", F.col("num_anonymous") / F.col("num_rows"))
    )


ANONYMOUS_EDIT_SHARE_SQL_TEMPLATE = """
SELECT category, COUNT(*) AS num_rows,
       COUNT(*) FILTER (WHERE regexp_full_match(author, '{pattern}')) AS num_anonymous,
       COUNT(*) FILTER (WHERE regexp_full_match(author, '{pattern}')) / COUNT(*) AS share
FROM lastauthor WHERE category IS NOT NULL GROUP BY category
"""

ANONYMOUS_EDIT_SHARE_SQL = ANONYMOUS_EDIT_SHARE_SQL_TEMPLATE.format(pattern=IP_ADDRESS_PATTERN)


def edits_per_month(lastauthor: DataFrame) -> DataFrame:
    """Per UTC month of the last revision: rows, distinct articles, distinct authors."""
    return (
        lastauthor.select(utc_month(F.col("rev_timestamp")).alias("month"), "page_id", "author")
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            F.countDistinct("page_id").alias("num_pages"),
            F.countDistinct("author").alias("num_authors"),
        )
    )


EDITS_PER_MONTH_SQL = """
SELECT strftime(rev_timestamp AT TIME ZONE 'UTC', '%Y-%m') AS month, COUNT(*) AS num_rows,
       COUNT(DISTINCT page_id) AS num_pages, COUNT(DISTINCT author) AS num_authors
FROM lastauthor GROUP BY 1
"""


def daily_category_edits(lastauthor: DataFrame) -> DataFrame:
    """Per category and UTC day of the revision: rows and distinct non-NULL authors."""
    return (
        lastauthor.where(F.col("category").isNotNull())
        .select("category", utc_date(F.col("rev_timestamp")).alias("day"), "author")
        .groupBy("category", "day")
        .agg(F.count(F.lit(1)).alias("num_edits"), F.countDistinct("author").alias("num_authors"))
    )


DAILY_CATEGORY_EDITS_SQL = """
SELECT category, CAST(rev_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS num_edits,
       COUNT(DISTINCT author) AS num_authors
FROM lastauthor WHERE category IS NOT NULL GROUP BY 1, 2
"""


def _latest_revision_key():
    # Highest rev_id, then latest time, then greatest author (NULL lowest).
    # Struct comparison is field by field with NULL lowest, so max() of this
    # struct picks the kept row in one partial + final aggregate.
    return F.struct(
        F.col("rev_id"), F.col("rev_timestamp"), F.col("author").isNotNull().alias("has_author"), F.col("author")
    )


def current_last_author(lastauthor: DataFrame) -> DataFrame:
    """One row per (page_id, category) holding its latest revision.

    The choice is a max over a total order, so merging the same rows again, or
    in any order or grouping, gives the same table.
    """
    best = F.max(_latest_revision_key()).alias("best")
    return (
        lastauthor.select("page_id", "category", "rev_id", "rev_timestamp", "author")
        .groupBy("page_id", "category")
        .agg(best)
        .select(
            "page_id",
            "category",
            F.col("best.rev_id").alias("rev_id"),
            F.col("best.author").alias("author"),
            F.col("best.rev_timestamp").alias("rev_timestamp"),
        )
    )


CURRENT_LAST_AUTHOR_SQL = """
SELECT page_id, category, rev_id, author, rev_timestamp AT TIME ZONE 'UTC' AS rev_timestamp
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY page_id, category
                                   ORDER BY rev_id DESC, rev_timestamp DESC, author DESC NULLS LAST) AS pos
      FROM lastauthor) t
WHERE pos = 1
"""


def merge_last_author(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` rows into a current last-author table (same rule as above)."""
    cols = ["page_id", "category", "rev_id", "author", "rev_timestamp"]
    return current_last_author(current.select(*cols).unionByName(incoming.select(*cols)))


def stale_lastauthor_rows(lastauthor: DataFrame) -> DataFrame:
    """Rows whose (page_id, category) group holds a higher rev_id, with that rev_id.

    The group maximum is a window over (page_id, category), NULL category a
    group of its own; the de-duplication that follows keeps the same
    partitioning, so the query shuffles once.
    """
    rows = lastauthor.select("page_id", "category", "rev_id", "author")
    current = F.max("rev_id").over(Window.partitionBy("page_id", "category"))
    return (
        rows.withColumn("current_rev_id", current)
        .where(F.col("rev_id") < F.col("current_rev_id"))
        .distinct()
    )


STALE_LASTAUTHOR_ROWS_SQL = """
SELECT DISTINCT r.page_id, r.category, r.rev_id, r.author, m.current_rev_id
FROM lastauthor r
JOIN (SELECT page_id, category, MAX(rev_id) AS current_rev_id FROM lastauthor GROUP BY page_id, category) m
  ON r.page_id = m.page_id AND r.category IS NOT DISTINCT FROM m.category
WHERE r.rev_id < m.current_rev_id
"""


def author_name_variants(lastauthor: DataFrame) -> DataFrame:
    """Groups of distinct author spellings equal after NFC, trimming and lower-casing.

    Normalisation runs on distinct spellings only, so the Python step sees
    each name once however many rows carry it.
    """
    spellings = lastauthor.select("author").where(F.col("author").isNotNull()).distinct()
    normalized = spellings.withColumn("normalized", normalize_author_name(F.col("author")))
    return (
        normalized.groupBy("normalized")
        .agg(F.sort_array(F.collect_list("author")).alias("variants"))
        .where(F.size("variants") >= 2)
    )


# White space trimmed around names: space, tab, line feed, vertical tab, form feed,
# carriage return, next line and no-break space.
_WHITE_SPACE_SQL = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160)"

AUTHOR_NAME_VARIANTS_SQL = f"""
WITH s AS (SELECT DISTINCT author FROM lastauthor WHERE author IS NOT NULL)
SELECT lower(trim(nfc_normalize(author), {_WHITE_SPACE_SQL})) AS normalized, LIST(author ORDER BY author) AS variants
FROM s GROUP BY 1 HAVING COUNT(*) >= 2
"""


SESSION_GAP_DAYS = 30


def author_activity_sessions(lastauthor: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Each author's streaks of last revisions: runs of active days with no gap over ``gap_days``.

    Rows are first counted per (author, UTC day), so sessionising an author
    orders at most one row per calendar day (about 8,400 over 23 years), even
    for a bot holding a tenth of all rows. A new session starts on an author's
    first day and after every silence longer than ``gap_days`` days. Returns
    ``(author, session_start, session_end, num_days, num_rows)``; NULL authors
    are left out.
    """
    days = (
        lastauthor.where(F.col("author").isNotNull())
        .select("author", utc_date(F.col("rev_timestamp")).alias("day"))
        .groupBy("author", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return sessions_of_days(days, gap_days)


def sessions_of_days(days: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """The sessions of ``author_activity_sessions`` from one row ``(author, day, n)`` for each active day."""
    by_day = Window.partitionBy("author").orderBy("day")
    starts = days.withColumn(
        "starts",
        F.coalesce((F.datediff("day", F.lag("day").over(by_day)) > gap_days).cast("int"), F.lit(1)),
    ).withColumn("session", F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("author", "session").agg(
        F.min("day").alias("session_start"),
        F.max("day").alias("session_end"),
        F.count(F.lit(1)).alias("num_days"),
        F.sum("n").alias("num_rows"),
    ).drop("session")


AUTHOR_ACTIVITY_SESSIONS_SQL = """
WITH d AS (SELECT author, CAST(rev_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n
           FROM lastauthor WHERE author IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR day - prev > 30 THEN 1 ELSE 0 END)
                       OVER (PARTITION BY author ORDER BY day ROWS UNBOUNDED PRECEDING) AS session
           FROM (SELECT *, LAG(day) OVER (PARTITION BY author ORDER BY day) AS prev FROM d) x)
SELECT author, MIN(day) AS session_start, MAX(day) AS session_end, COUNT(*) AS num_days,
       CAST(SUM(n) AS BIGINT) AS num_rows
FROM s GROUP BY author, session
"""


def author_category_churn(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Per category, how many articles changed their last editor between two exports.

    An article counts in a category if both exports have the pair and neither
    last editor is NULL. Returns ``(category, num_compared, num_changed, change_rate)``.
    """

    def last(edits: DataFrame, name: str) -> DataFrame:
        newest = F.max(F.struct("rev_id", "rev_timestamp", "author"))["author"]
        return edits.where("category IS NOT NULL").groupBy("page_id", "category").agg(newest.alias(name))

    both = last(previous, "before").join(last(current, "after"), ["page_id", "category"]).where(
        "before IS NOT NULL AND after IS NOT NULL"
    )
    counts = both.groupBy("category").agg(
        F.count(F.lit(1)).alias("num_compared"), F.count_if(F.col("before") != F.col("after")).alias("num_changed")
    )
    return counts.withColumn("change_rate", F.col("num_changed") / F.col("num_compared"))


AUTHOR_CATEGORY_CHURN_SQL = """
WITH ranked AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY export, page_id, category ORDER BY rev_id DESC, rev_timestamp DESC, author DESC NULLS LAST
  ) AS place
  FROM (SELECT 'before' AS export, * FROM lastauthor_previous UNION ALL SELECT 'after', * FROM lastauthor)
  WHERE category IS NOT NULL
)
SELECT a.category, COUNT(*) AS num_compared, COUNT(*) FILTER (a.author <> b.author) AS num_changed,
       COUNT(*) FILTER (a.author <> b.author) / COUNT(*) AS change_rate
FROM ranked a JOIN ranked b USING (page_id, category)
WHERE a.export = 'before' AND b.export = 'after' AND a.place = 1 AND b.place = 1
  AND a.author IS NOT NULL AND b.author IS NOT NULL
GROUP BY a.category
"""
