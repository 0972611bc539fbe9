"""Queries that walk the category hierarchy beyond one hop.

The graph: nodes are category-namespace pages with a non-NULL title. A
``subcat`` link from node ``u``'s id to a title gives an edge ``u -> v`` to
every node ``v`` holding that title exactly; repeated links give one edge and
links to titles without a node give none. Edges point from child to parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilens.config import materialize
from wikilens.operators.graph import (
    connected_components,
    cycle_breaking_edges,
    distance_to_sources,
    page_rank,
    strongly_connected_groups,
    transitive_closure,
)
from wikilens.operators.ranking import top_k_per_group, with_global_position
from wikilens.plans.leaves import filter_subcat_links
from wikilens.plans.links import category_pages, root_categories


def category_graph(page: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)``: nodes ``(node, title)``, distinct edges ``(src, dst)``."""
    nodes = category_pages(page).select(F.col("page_id").alias("node"), F.col("page_title").alias("title"))
    raw = filter_subcat_links(links).where(F.col("cl_to").isNotNull()).select("cl_from", "cl_to").distinct()
    edges = (
        raw.join(nodes.select(F.col("node").alias("cl_from")), "cl_from", "left_semi")
        .join(nodes.select(F.col("node").alias("dst"), F.col("title").alias("cl_to")), "cl_to")
        .select(F.col("cl_from").alias("src"), "dst")
        .distinct()
    )
    return nodes, edges


def category_ancestor_pairs(page: DataFrame, links: DataFrame) -> DataFrame:
    """Every (descendant, ancestor) pair with the fewest parent steps between them."""
    _, edges = category_graph(page, links)
    closure = transitive_closure(edges)
    return closure.select(
        F.col("src").alias("descendant_id"), F.col("dst").alias("ancestor_id"), F.col("distance").cast("int")
    )


def category_depth(page: DataFrame, links: DataFrame) -> DataFrame:
    """Fewest parent steps from each category to a root; NULL when no root is reachable.

    A root has no edge to a node other than itself.
    """
    nodes, edges = category_graph(page, links)
    proper = edges.where(F.col("src") != F.col("dst"))
    roots = nodes.select("node").join(proper.select(F.col("src").alias("node")), "node", "left_anti")
    depth = distance_to_sources(nodes, proper, roots)
    return nodes.join(depth, "node").select(
        F.col("node").alias("page_id"), F.col("title").alias("page_title"), F.col("distance").cast("int").alias("depth")
    )


def _subtrees(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes with their ``group``, and every pair ``(src, dst)`` of groups where ``src`` is ``dst`` or beneath it.

    Categories on common cycles are all beneath each other, so they have the
    same subtree and form one group. Thus a large group costs one pair with
    each of its ancestors, not one for every two of its members.
    """
    groups = strongly_connected_groups(edges).select("node", "group_id")
    nodes = materialize(
        nodes.join(groups, "node", "left").select("node", "title", F.coalesce("group_id", "node").alias("group")), "groups"
    )
    group_of = nodes.select("node", "group").distinct()
    merged = (
        edges.join(group_of.select(F.col("node").alias("src"), F.col("group").alias("below")), "src")
        .join(group_of.select(F.col("node").alias("dst"), F.col("group").alias("above")), "dst")
        .where("below <> above")
        .select(F.col("below").alias("src"), F.col("above").alias("dst"))
        .distinct()
    )
    itself = nodes.select(F.col("group").alias("src"), F.col("group").alias("dst")).distinct()
    return nodes, itself.unionByName(transitive_closure(merged).select("src", "dst"))


def category_subtree_page_counts(page: DataFrame, links: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct articles in each category or anywhere beneath it (zero included)."""
    nodes, within = _subtrees(*category_graph(page, links))
    group_pages = (
        members.where(F.col("category").isNotNull())
        .select(F.col("category").alias("title"), "page_id")
        .distinct()
        .join(nodes, "title")
        .select(F.col("group").alias("src"), "page_id")
        .distinct()
    )
    counts = (
        group_pages.join(within, "src")
        .select(F.col("dst").alias("group"), "page_id")
        .distinct()
        .groupBy("group")
        .agg(F.count(F.lit(1)).alias("num_pages"))
    )
    return nodes.join(counts, "group", "left").select(
        F.col("node").alias("page_id"),
        F.col("title").alias("page_title"),
        F.coalesce("num_pages", F.lit(0)).cast("long").alias("num_pages"),
    )


def category_cycles(page: DataFrame, links: DataFrame) -> DataFrame:
    """Categories on a cycle of parent links, with their strongly connected group.

    A node is reported when its group has two or more members or
    it links to itself.
    """
    nodes, edges = category_graph(page, links)
    groups = strongly_connected_groups(edges)
    self_loops = edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node")).distinct()
    on_cycle = groups.where(F.col("group_size") >= 2).unionByName(groups.join(self_loops, "node", "left_semi"))
    return nodes.join(on_cycle.distinct(), "node").select(
        F.col("node").alias("page_id"),
        F.col("title").alias("page_title"),
        F.col("group_size").alias("cycle_size"),
        F.col("group_id").alias("cycle_id"),
    )


def category_components(page: DataFrame, links: DataFrame) -> DataFrame:
    """Undirected connected groups: smallest member id and group size per category."""
    nodes, edges = category_graph(page, links)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("page_id"), F.col("component").alias("component_id"), "component_size"
    )


def category_importance(page: DataFrame, links: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """How central each category is to the hierarchy: its PageRank over parent links.

    Links of a category to itself don't count. ``importance`` adds up to 1 and
    is within ``tolerance`` of the exact value, relative to it.
    """
    nodes, edges = category_graph(page, links)
    ranks = page_rank(nodes, edges.where("src <> dst"), tolerance=tolerance)
    return nodes.join(ranks, "node").select(
        F.col("node").alias("page_id"), F.col("title").alias("page_title"), F.col("rank").alias("importance")
    )


def cycle_breaking_links(page: DataFrame, links: DataFrame) -> DataFrame:
    """A small set of subcategory links ``(child_id, parent)`` to cut so that the hierarchy has no cycles.

    Putting back any one of them closes a cycle again. A link leads to every
    category page with its title, so cycles are sought among titles.
    """
    titles = category_pages(page).select("page_id", F.col("page_title").alias("title")).distinct()
    numbers = with_global_position(titles.select("title").distinct(), ["title"], "number")
    numbers = materialize(numbers, "titles")
    usable = materialize(
        filter_subcat_links(links).select(F.col("cl_from").alias("page_id"), F.col("cl_to").alias("parent")).distinct()
        .join(titles, "page_id")
        .join(numbers.select("title", F.col("number").alias("src")), "title")
        .join(numbers.select(F.col("title").alias("parent"), F.col("number").alias("dst")), "parent")
        .select(F.col("page_id").alias("child_id"), "parent", "src", "dst"),
        "title-links",
    )
    cut = cycle_breaking_edges(usable.select("src", "dst"))
    return usable.join(cut, ["src", "dst"], "left_semi").select("child_id", "parent")


def category_subtree_top_authors(
    page: DataFrame, links: DataFrame, lastauthor: DataFrame, k: int = 5
) -> DataFrame:
    """For each category, the ``k`` authors with the most last-edit rows in it or beneath it.

    Rows are counted per (category title, author) first, so the walk up the
    hierarchy moves one row per pair instead of one per edit; each count then
    reaches the category itself and every ancestor once (however many paths
    lead there) and is summed per (ancestor, author). Ties go to the author
    name; NULL authors and categories are left out. Returns
    ``(page_id, page_title, author, num_edits)``.
    """
    nodes, within = _subtrees(*category_graph(page, links))
    # A title that two pages beneath a category share counts once there.
    titles = (
        within.join(nodes.select(F.col("group").alias("src"), "title"), "src").select("title", F.col("dst").alias("group")).distinct()
    )
    counts = (
        lastauthor.where(F.col("author").isNotNull() & F.col("category").isNotNull())
        .groupBy(F.col("category").alias("title"), "author")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = (
        counts.join(titles, "title")
        .groupBy("group", "author")
        .agg(F.sum("n").alias("num_edits"))
    )
    best = top_k_per_group(totals, ["group"], [F.col("num_edits").desc(), F.col("author")], k)
    return best.join(nodes, "group").select(
        F.col("node").alias("page_id"),
        F.col("title").alias("page_title"),
        "author",
        F.col("num_edits").cast("long").alias("num_edits"),
    )


def author_topic_profiles(lastauthor: DataFrame, page: DataFrame, links: DataFrame) -> DataFrame:
    """How each author's last-edit rows spread over the top-level topics (the root categories).

    A row counts once for every topic that its category is or lies beneath.
    ``share`` is taken of all the author's rows, in a topic or not. Rows with a
    NULL author or category are left out.
    """
    nodes, edges = category_graph(page, links)
    roots = root_categories(page, links).select(F.col("page_id").alias("src")).distinct()
    # Walking down from the roots leaves out all pairs between other categories.
    beneath = transitive_closure(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), starts=roots)
    topics = (
        beneath.select("src", "dst").unionByName(roots.select("src", F.col("src").alias("dst")))
        .join(nodes.select(F.col("node").alias("src"), F.col("title").alias("topic")), "src")
        .join(nodes.select(F.col("node").alias("dst"), F.col("title").alias("category")), "dst")
        .select("topic", "category")
        .distinct()
    )
    counts = lastauthor.where("author IS NOT NULL AND category IS NOT NULL").groupBy("author", "category").count()
    totals = counts.groupBy("author").agg(F.sum("count").alias("total"))
    return (
        counts.join(topics, "category")
        .groupBy("author", "topic")
        .agg(F.sum("count").alias("num_edits"))
        .join(totals, "author")
        .select("author", "topic", "num_edits", (F.col("num_edits") / F.col("total")).alias("share"))
    )


_GRAPH_SQL = """
WITH RECURSIVE nodes AS (
  SELECT DISTINCT page_id AS id, page_title AS title FROM page WHERE page_namespace = 14 AND page_title IS NOT NULL
), edges AS (
  SELECT DISTINCT l.cl_from AS src, v.id AS dst
  FROM categorylinks l JOIN nodes u ON u.id = l.cl_from JOIN nodes v ON v.title = l.cl_to WHERE l.cl_type = 'subcat'
), roots AS (
  SELECT id FROM nodes
  WHERE title IN (SELECT cl_to FROM categorylinks WHERE cl_type = 'subcat' AND cl_to IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM categorylinks l WHERE l.cl_type = 'subcat' AND l.cl_from = id)
)"""

AUTHOR_TOPIC_PROFILES_SQL = _GRAPH_SQL + """, beneath AS (
  SELECT id AS root, id AS node FROM roots
  UNION SELECT b.root, e.src FROM beneath b JOIN edges e ON e.dst = b.node
), topics AS (
  SELECT DISTINCT r.title AS topic, n.title AS category
  FROM beneath b JOIN nodes r ON r.id = b.root JOIN nodes n ON n.id = b.node
), counted AS (
  SELECT author, category FROM lastauthor WHERE author IS NOT NULL AND category IS NOT NULL
)
SELECT c.author, t.topic, COUNT(*) AS num_edits, COUNT(*) / ANY_VALUE(a.total) AS share
FROM counted c JOIN topics t USING (category)
JOIN (SELECT author, COUNT(*) AS total FROM counted GROUP BY author) a ON a.author = c.author
GROUP BY c.author, t.topic
"""


def unreachable_categories(page: DataFrame, links: DataFrame, page_props: DataFrame) -> DataFrame:
    """Categories from which parent links lead to no root unless they pass a maintenance category.

    Maintenance categories are those with the page property ``hiddencat``; they
    are not listed themselves. ``via_maintenance`` says whether a root is
    reached once they may be passed.
    """
    nodes, edges = category_graph(page, links)
    roots = root_categories(page, links).select(F.col("page_id").alias("node"))
    hidden = page_props.where("pp_propname = 'hiddencat'").select(F.col("pp_page").alias("node")).distinct()

    def without_hidden(df: DataFrame, column: str) -> DataFrame:
        return df.join(hidden.withColumnRenamed("node", column), column, "left_anti")

    reached = distance_to_sources(nodes, edges, roots).where("distance IS NOT NULL").select("node").distinct()
    open_nodes = without_hidden(nodes, "node").distinct()
    open_edges = without_hidden(without_hidden(edges, "src"), "dst")
    openly = distance_to_sources(open_nodes, open_edges, without_hidden(roots, "node")).where("distance IS NOT NULL")
    return (
        open_nodes.join(openly.select("node"), "node", "left_anti")
        .join(reached.withColumn("via", F.lit(True)), "node", "left")
        .select(
            F.col("node").alias("page_id"), F.col("title").alias("page_title"),
            F.coalesce("via", F.lit(False)).alias("via_maintenance"),
        )
    )


UNREACHABLE_CATEGORIES_SQL = _GRAPH_SQL + """, hidden AS (
  SELECT DISTINCT pp_page AS id FROM page_props WHERE pp_propname = 'hiddencat' AND pp_page IS NOT NULL
), reached AS (
  SELECT id FROM roots UNION SELECT e.src FROM reached r JOIN edges e ON e.dst = r.id
), openly AS (
  SELECT id FROM roots WHERE id NOT IN (FROM hidden)
  UNION SELECT e.src FROM openly r JOIN edges e ON e.dst = r.id WHERE e.src NOT IN (FROM hidden)
)
SELECT id AS page_id, title AS page_title, id IN (FROM reached) AS via_maintenance
FROM nodes WHERE id NOT IN (FROM hidden) AND id NOT IN (FROM openly)
"""


def redundant_category_memberships(page: DataFrame, links: DataFrame, members: DataFrame) -> DataFrame:
    """Articles' memberships in a category although they are also in one beneath it.

    ``narrower`` lists those categories in title order. Categories on a common
    cycle are not beneath each other.
    """
    nodes, edges = category_graph(page, links)
    beneath = (
        transitive_closure(edges).select("src", "dst")
        .join(nodes.select(F.col("node").alias("src"), F.col("title").alias("narrow")), "src")
        .join(nodes.select(F.col("node").alias("dst"), F.col("title").alias("category")), "dst")
        .select("narrow", "category")
        .distinct()
    )
    mutual = beneath.select(F.col("category").alias("narrow"), F.col("narrow").alias("category"))
    beneath = beneath.join(mutual, ["narrow", "category"], "left_anti")
    held = members.where("category IS NOT NULL").select("page_id", "category").distinct()
    return (
        held.withColumnRenamed("category", "narrow")
        .join(beneath, "narrow")
        .join(held, ["page_id", "category"], "left_semi")
        .groupBy("page_id", "category")
        .agg(F.sort_array(F.collect_list("narrow")).alias("narrower"))
    )


REDUNDANT_CATEGORY_MEMBERSHIPS_SQL = _GRAPH_SQL + """, paths AS (
  SELECT src, dst FROM edges UNION SELECT p.src, e.dst FROM paths p JOIN edges e ON e.src = p.dst
), beneath AS (
  SELECT DISTINCT n.title AS narrow, w.title AS wide
  FROM paths p JOIN nodes n ON n.id = p.src JOIN nodes w ON w.id = p.dst
), held AS (SELECT DISTINCT page_id, category FROM categoryrebuilt WHERE category IS NOT NULL)
SELECT a.page_id, a.category, LIST(b.category ORDER BY b.category) AS narrower
FROM held a JOIN held b ON b.page_id = a.page_id JOIN beneath t ON t.narrow = b.category AND t.wide = a.category
WHERE NOT EXISTS (SELECT 1 FROM beneath r WHERE r.narrow = t.wide AND r.wide = t.narrow)
GROUP BY a.page_id, a.category
"""
