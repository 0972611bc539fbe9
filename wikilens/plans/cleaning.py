"""Mending the category tables: clean links and duplicate categories to merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikilens.config import materialize
from wikilens.functions.text import nfc
from wikilens.operators.graph import connected_components
from wikilens.operators.ranking import with_global_position

LINK_TYPES = ("page", "subcat", "file")


def judged_category_links(links: DataFrame, page: DataFrame) -> DataFrame:
    """Every link row with its clean ``parent`` and ``link_type``, and the ``reason`` why it can't be used, if any.

    A parent title loses its outer spaces, gets underscores for the inner ones
    and an upper-case first character, and is composed to Unicode NFC.
    """
    title = F.replace(F.trim("cl_to"), F.lit(" "), F.lit("_"))
    first_upper = F.concat(F.upper(F.substring(title, 1, 1)), F.substring(title, F.lit(2), F.length(title)))
    spelled = links.withColumn("parent", first_upper).withColumn("link_type", F.lower(F.trim("cl_type")))
    # Few titles change under composition, so only these meet the links again.
    composed = (
        spelled.select("parent").where(F.col("parent").rlike(r"[^\x00-\x7F]")).distinct()
        .withColumn("composed", nfc("parent")).where("parent <> composed")
    )
    pages = page.select(F.col("page_id").alias("cl_from"), F.lit(True).alias("exists")).distinct()
    reason = (
        F.when(F.col("exists").isNull(), "no such page")
        .when(F.coalesce(~F.col("link_type").isin(*LINK_TYPES), F.lit(True)), "unknown link type")
        .when(F.coalesce(F.col("parent") == "", F.lit(True)), "no parent title")
    )
    return (
        spelled.join(composed, "parent", "left").withColumn("parent", F.coalesce("composed", "parent")).drop("composed")
        .join(pages, "cl_from", "left").withColumn("reason", reason).drop("exists")
    )


def clean_category_links(judged: DataFrame) -> DataFrame:
    """One row for each distinct usable link, with the time when it was first added."""
    return judged.where("reason IS NULL").groupBy(F.col("cl_from").alias("child_id"), "parent", "link_type").agg(
        F.min("cl_timestamp").alias("added_at")
    )


CLEAN_CATEGORY_LINKS_SQL = """
WITH spelled AS (
  SELECT cl_from, lower(trim(cl_type, ' ')) AS link_type, cl_timestamp, replace(trim(cl_to, ' '), ' ', '_') AS title
  FROM categorylinks
)
SELECT cl_from AS child_id, nfc_normalize(upper(substring(title, 1, 1)) || substring(title, 2)) AS parent, link_type,
       MIN(cl_timestamp) AS added_at
FROM spelled
WHERE cl_from IN (SELECT page_id FROM page) AND link_type IN ('page', 'subcat', 'file') AND title <> ''
GROUP BY ALL
"""


def typed_edit_lines(lines: DataFrame) -> DataFrame:
    """Raw last-editor lines as typed columns, and the ``reason`` why a line can't be used, if any.

    A line has article id, title, category, revision id and author. If its
    fourth field is no number, the title is taken to hold tabs, and the last
    three fields are what comes after it. One carriage return at the end is dropped.
    """

    def whole(field: Column) -> Column:
        return F.when(field.rlike(r"^[0-9]+\z"), field.try_cast("bigint"))

    f, n = F.col("f"), F.size("f")
    split = lines.select("value", F.split(F.regexp_replace("value", r"\r\z", ""), "\t", -1).alias("f"))
    plain = (n >= 5) & whole(F.get(f, F.lit(0))).isNotNull() & whole(F.get(f, F.lit(3))).isNotNull()
    shifted = (n >= 6) & whole(F.get(f, F.lit(0))).isNotNull() & whole(F.get(f, n - 2)).isNotNull()
    place = F.when(plain, F.lit(2)).when(shifted, n - 3)  # of the category
    reason = F.when(n < 5, "fewer than five fields").when(place.isNull(), "no article or revision id")
    return split.withColumn("place", place).select(
        "value", whole(F.get(f, F.lit(0))).alias("page_id"),
        F.array_join(F.slice(f, F.lit(2), F.coalesce("place", F.lit(1)) - 1), "\t").alias("page_title"),
        F.get(f, F.col("place")).alias("category"), whole(F.get(f, F.col("place") + 1)).alias("rev_id"),
        F.get(f, F.col("place") + 2).alias("author"), reason.alias("reason"),
    )


def load_edit_lines(typed: DataFrame) -> DataFrame:
    """The distinct usable lines."""
    return typed.where("reason IS NULL").select("page_id", "page_title", "category", "rev_id", "author").distinct()


LOAD_EDIT_LINES_SQL = r"""
WITH split AS (SELECT string_split(regexp_replace(value, '\r$', ''), chr(9)) AS f FROM edit_lines),
checked AS (
  SELECT f, len(f) AS n, regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AS page,
         regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL AS fourth,
         regexp_full_match(f[-2], '[0-9]+') AND TRY_CAST(f[-2] AS BIGINT) IS NOT NULL AS last_but_one
  FROM split
)
SELECT DISTINCT f[1]::BIGINT AS page_id, f[2] AS page_title, f[3] AS category, f[4]::BIGINT AS rev_id, f[5] AS author
FROM checked WHERE n >= 5 AND page AND fourth
UNION
SELECT f[1]::BIGINT, array_to_string(f[2:n - 3], chr(9)), f[-3], f[-2]::BIGINT, f[-1]
FROM checked WHERE n >= 6 AND page AND NOT fourth AND last_but_one
"""


def normal_title(title: Column) -> Column:
    """A title without differences in case, Unicode composition, spaces, underscores and hyphens."""
    return F.regexp_replace(F.regexp_replace(F.lower(nfc(title)), r"[ \t_-]+", "_"), "^_|_$", "")


def category_merge_candidates(tables: list[DataFrame], min_overlap: float = 0.5) -> DataFrame:
    """Categories that differ only in spelling and share most of their articles.

    ``tables`` have ``page_id`` and ``category``. Two spellings belong together
    if at least ``min_overlap`` of the smaller one's articles are in both. Only
    titles with another spelling are compared, article by article. Returns
    ``(target, variants, num_pages)``; the target is the title with most articles.
    """
    members = tables[0].select("page_id", "category")
    for table in tables[1:]:
        members = members.unionByName(table.select("page_id", "category"))
    members = members.where("page_id IS NOT NULL AND category IS NOT NULL").distinct()
    sizes = materialize(members.groupBy("category").agg(F.count("*").alias("pages")), "category-sizes")
    normal = materialize(sizes.select("category", "pages", normal_title(F.col("category")).alias("normal")), "titles")
    several = normal.groupBy("normal").agg(F.count("*").alias("n")).where("n > 1").select("normal")
    titles = with_global_position(normal.join(several, "normal", "left_semi"), ["category"], "node")
    placed = materialize(members.join(titles, "category").select("page_id", "normal", "node", "pages"), "variant-members")
    a, b = placed.alias("a"), placed.alias("b")
    both = (
        a.join(b, (F.col("a.page_id") == F.col("b.page_id")) & (F.col("a.normal") == F.col("b.normal")) & (F.col("a.node") < F.col("b.node")))
        .groupBy(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))
        .agg(F.count("*").alias("shared"), F.min(F.least("a.pages", "b.pages")).alias("smaller"))
    )
    edges = materialize(both.where(F.col("shared") >= min_overlap * F.col("smaller")).select("src", "dst"), "overlaps")
    linked = titles.join(edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct(), "node", "left_semi")
    groups = materialize(connected_components(linked.select("node"), edges), "merge-groups")
    pages = placed.join(groups, "node").select("component", "page_id").distinct().groupBy("component").agg(F.count("*").alias("num_pages"))
    return (
        titles.join(groups, "node").groupBy("component").agg(
            F.min(F.struct((-F.col("pages")).alias("fewer"), "category")).alias("first"),
            F.sort_array(F.collect_list("category")).alias("variants"),  # spellings of one title
        )
        .join(pages, "component").select(F.col("first.category").alias("target"), "variants", "num_pages")
    )


CATEGORY_MERGE_CANDIDATES_SQL = r"""
WITH RECURSIVE members AS (
  SELECT page_id, category FROM categoryrebuilt WHERE category IS NOT NULL
  UNION SELECT page_id, category FROM categoryimport WHERE category IS NOT NULL
), titles AS (
  SELECT category, COUNT(*) AS pages, trim(regexp_replace(lower(nfc_normalize(category)), '[ \t_-]+', '_', 'g'), '_') AS normal
  FROM members GROUP BY category
), edges AS (
  SELECT a.category AS a, b.category AS b
  FROM titles a JOIN titles b ON a.normal = b.normal AND a.category <> b.category
  JOIN members x ON x.category = a.category JOIN members y ON y.category = b.category AND y.page_id = x.page_id
  GROUP BY a.category, b.category HAVING COUNT(*) >= 0.5 * LEAST(ANY_VALUE(a.pages), ANY_VALUE(b.pages))
), reach AS (
  SELECT a AS root, a AS node FROM edges UNION SELECT r.root, e.b FROM reach r JOIN edges e ON e.a = r.node
), groups AS (SELECT node AS category, MIN(root) AS grp FROM reach GROUP BY node)
SELECT FIRST(category ORDER BY pages DESC, category) AS target, LIST(category ORDER BY category) AS variants,
       (SELECT COUNT(DISTINCT page_id) FROM members m JOIN groups h USING (category) WHERE h.grp = g.grp) AS num_pages
FROM groups g JOIN titles USING (category) GROUP BY g.grp
"""


def titles_alike(own: DataFrame, imported: DataFrame) -> DataFrame:
    """``(own_id, imported_id)`` of all titles at most one character apart, and of some others.

    Two such titles are equal once one character, or none, is left out of
    each. Titles meet by the hashes of these forms. The tables have
    ``own_id`` and ``own_normal``, ``imported_id`` and ``imported_normal``.
    """

    def forms(titles: DataFrame, name: str) -> DataFrame:
        t = F.col(f"{name}_normal")
        without = F.transform(
            F.sequence(F.lit(1), F.length(t) + 1),
            lambda i: F.xxhash64(F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))),
        )
        return titles.select(f"{name}_id", F.explode(F.array_distinct(without)).alias("form"))

    # The planner doesn't know how many forms a title has and would broadcast them all.
    return forms(own, "own").join(forms(imported, "imported").hint("merge"), "form").select("own_id", "imported_id").distinct()


def matching_titles(own: DataFrame, imported: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """``(title, category)``: the own category that each imported title stands for, where there is one.

    Both tables have distinct ``(page_id, category)``. The normalised titles
    may differ by one character, and at least ``min_overlap`` of the smaller
    category's articles must be in both. The highest overlap wins, then the
    own category with most articles, then the first title.
    """

    def sized(members: DataFrame, name: str) -> DataFrame:
        sizes = members.groupBy("category").agg(F.count("*").alias(f"{name}_pages"))
        named = sizes.withColumn(f"{name}_normal", normal_title(F.col("category"))).withColumnRenamed("category", name)
        return materialize(named.withColumn(f"{name}_id", F.monotonically_increasing_id()), name)

    own_titles, imported_titles = sized(own, "own"), sized(imported, "imported")
    close = F.levenshtein("own_normal", "imported_normal", 1) >= 0
    pairs = materialize(
        titles_alike(own_titles, imported_titles).join(own_titles, "own_id").join(imported_titles, "imported_id").where(close)
        .select("own", "imported", "own_pages", "imported_pages"),
        "title-pairs",
    )
    shared = (
        imported.select("page_id", F.col("category").alias("imported")).join(pairs, "imported")
        .join(own.select("page_id", F.col("category").alias("own")), ["page_id", "own"])
        .groupBy("imported", "own", "own_pages", "imported_pages").agg(F.count("*").alias("shared"))
        .withColumn("overlap", F.col("shared") / F.least("own_pages", "imported_pages"))
        .where(F.col("overlap") >= min_overlap)
    )
    best = F.min(F.struct((-F.col("overlap")).alias("o"), (-F.col("own_pages")).alias("p"), "own"))
    return shared.groupBy(F.col("imported").alias("title")).agg(best.alias("best")).select("title", F.col("best.own").alias("category"))


def judged_import(own: DataFrame, imported: DataFrame, page: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Every imported row with its own ``match``, and the ``reason`` why it can't be used, if any."""
    pages = page.select("page_id", F.lit(True).alias("exists")).distinct()
    known = materialize(imported.join(pages, "page_id", "left"), "import")
    usable = known.where("exists AND category IS NOT NULL").select("page_id", "category").distinct()
    held = materialize(own.where("category IS NOT NULL").select("page_id", "category").distinct(), "own-memberships")
    matches = matching_titles(held, usable, min_overlap).select(F.col("title").alias("category"), F.col("category").alias("match"))
    reason = (
        F.when(F.col("category").isNull(), "no category")
        .when(F.col("exists").isNull(), "no such page")
        .when(F.col("match").isNull(), "no matching category")
    )
    return known.join(matches, "category", "left").withColumn("reason", reason).drop("exists")


def merged_memberships(own: DataFrame, judged: DataFrame) -> DataFrame:
    """Distinct ``(page_id, category, is_new)``: own memberships, and usable imported ones under their own title."""
    rows = own.where("category IS NOT NULL").select("page_id", "category", F.lit(False).alias("is_new")).unionByName(
        judged.where("reason IS NULL").select("page_id", F.col("match").alias("category"), F.lit(True).alias("is_new"))
    )
    return rows.groupBy("page_id", "category").agg(F.bool_and("is_new").alias("is_new"))
