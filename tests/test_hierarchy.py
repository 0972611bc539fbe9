"""Graph walks against plain-Python breadth-first search."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wikilens.operators.joins import not_in
from wikilens.plans import hierarchy, leaves
from wikilens.sources.tables import WikiTables

PAGE_DDL = "page_id BIGINT, page_title STRING, page_namespace INT"
LINKS_DDL = "cl_from BIGINT, cl_to STRING, cl_type STRING"


def python_graph(pages, links):
    nodes = {pid: title for pid, title, ns in pages if ns == 14 and title is not None}
    by_title = defaultdict(list)
    for pid, title in nodes.items():
        by_title[title].append(pid)
    edges = defaultdict(set)
    for src, to, typ in links:
        if typ == "subcat" and src in nodes and to is not None:
            for dst in by_title.get(to, []):
                edges[src].add(dst)
    return nodes, edges


def bfs(start, edges):
    dist, queue = {}, deque([(start, 0)])
    seen = {start}
    while queue:
        node, d = queue.popleft()
        for nxt in edges.get(node, ()):
            if nxt not in dist:
                dist[nxt] = d + 1
            if nxt not in seen:
                seen.add(nxt)
                queue.append((nxt, d + 1))
    return dist


def expected_closure(nodes, edges):
    return {(u, v, d) for u in nodes for v, d in bfs(u, edges).items()}


def expected_depth(nodes, edges):
    roots = {u for u in nodes if not (edges.get(u, set()) - {u})}
    rev = defaultdict(set)
    for u, vs in edges.items():
        for v in vs:
            if u != v:
                rev[v].add(u)
    depth = {r: 0 for r in roots}
    queue = deque(roots)
    while queue:
        v = queue.popleft()
        for u in rev[v]:
            if u not in depth:
                depth[u] = depth[v] + 1
                queue.append(u)
    return {(u, nodes[u], depth.get(u)) for u in nodes}


def expected_components(nodes, edges):
    und = defaultdict(set)
    for u, vs in edges.items():
        for v in vs:
            und[u].add(v)
            und[v].add(u)
    out = set()
    for u in nodes:
        comp = {u} | set(bfs(u, und))
        out.add((u, min(comp), len(comp)))
    return out


def expected_cycles(nodes, edges):
    reach = {u: set(bfs(u, edges)) for u in nodes}
    out = set()
    for u in nodes:
        if u in reach[u]:
            group = {v for v in nodes if v in reach[u] and u in reach[v]}
            out.add((u, nodes[u], len(group), min(group)))
    return out


# A made-up hierarchy: a cycle 5 -> 6 -> 7 -> 5 hanging under root 1, a
# self-link on 8, a title held by two pages (3 and 9), a dangling link, a
# link to a missing title, a non-category page and a stray link type.
PAGES = [
    (1, "Root", 14), (2, "A", 14), (3, "B", 14), (4, "C", 14), (5, "X", 14), (6, "Y", 14), (7, "Z", 14),
    (8, "Self", 14), (9, "B", 14), (10, "Lonely", 14), (11, None, 14), (12, "Article", 0),
]
LINKS = [
    (2, "Root", "subcat"), (3, "Root", "subcat"), (4, "A", "subcat"), (4, "B", "subcat"), (4, "B", "subcat"),
    (5, "C", "subcat"), (6, "X", "subcat"), (7, "Y", "subcat"), (5, "Z", "subcat"), (8, "Self", "subcat"),
    (99, "Root", "subcat"), (2, "Missing", "subcat"), (12, "Root", "subcat"), (10, "Root", "Subcat"),
    (11, "A", "subcat"), (5, None, "subcat"),
]


@pytest.fixture
def small(spark):
    return spark.createDataFrame(PAGES, PAGE_DDL), spark.createDataFrame(LINKS, LINKS_DDL), python_graph(PAGES, LINKS)


def test_ancestor_pairs_small(small):
    page, links, (nodes, edges) = small
    got = {tuple(r) for r in hierarchy.category_ancestor_pairs(page, links).collect()}
    assert got == expected_closure(nodes, edges)


def test_depth_small(small):
    page, links, (nodes, edges) = small
    got = {tuple(r) for r in hierarchy.category_depth(page, links).collect()}
    assert got == expected_depth(nodes, edges)


def test_components_small(small):
    page, links, (nodes, edges) = small
    got = {tuple(r) for r in hierarchy.category_components(page, links).collect()}
    assert got == expected_components(nodes, edges)


def test_cycles_small(small):
    page, links, (nodes, edges) = small
    got = {tuple(r) for r in hierarchy.category_cycles(page, links).collect()}
    assert got == expected_cycles(nodes, edges)
    assert {r[0] for r in got} == {5, 6, 7, 8}


def test_subtree_page_counts_small(spark, small):
    page, links, (nodes, edges) = small
    members = spark.createDataFrame(
        [(100, "p", "C"), (101, "q", "C"), (100, "p", "X"), (102, "r", "B"), (103, "s", "Root"), (103, "s", "Root")],
        "page_id BIGINT, page_title STRING, category STRING",
    )
    got = {tuple(r) for r in hierarchy.category_subtree_page_counts(page, links, members).collect()}
    direct = defaultdict(set)
    for pid, _, cat in members.collect():
        for node, title in nodes.items():
            if title == cat:
                direct[node].add(pid)
    reach = {u: set(bfs(u, edges)) | {u} for u in nodes}
    expected = set()
    for v in nodes:
        pages = set()
        for u in nodes:
            if v in reach[u]:
                pages |= direct[u]
        expected.add((v, nodes[v], len(pages)))
    assert got == expected


def test_subtrees_of_categories_on_common_cycles(spark):
    """Thirty categories that are all beneath each other, one category above them and one beneath."""
    page = spark.createDataFrame([(i, f"c{i}", 14) for i in range(32)], PAGE_DDL)
    ring = [(i, f"c{j % 30}", "subcat") for i in range(30) for j in (i + 1, 7 * i + 3)]
    links = spark.createDataFrame([*ring, (4, "c30", "subcat"), (31, "c9", "subcat"), (31, "c31", "subcat")], LINKS_DDL)
    members = spark.createDataFrame(
        [(100 + i, "p", f"c{i}") for i in range(32)] + [(100, "p", "c31"), (100, "p", "c5")],
        "page_id BIGINT, page_title STRING, category STRING",
    )
    counts = {r.page_id: r.num_pages for r in hierarchy.category_subtree_page_counts(page, links, members).collect()}
    assert counts == {**dict.fromkeys(range(30), 31), 30: 32, 31: 2}
    edits = members.withColumn("author", F.expr("if(page_id < 110, 'b', if(page_id = 130, 'c', 'a'))"))
    best = hierarchy.category_subtree_top_authors(page, links, edits, k=2).collect()
    totals = defaultdict(dict)
    for r in best:
        totals[r.page_id][r.author] = r.num_edits
    assert totals == {**{i: {"a": 21, "b": 12} for i in range(31)}, 31: {"a": 1, "b": 1}}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_walks_on_exports(spark, folder):
    t = WikiTables(spark, data_dir(folder))
    pages = [tuple(r) for r in t.page.select("page_id", "page_title", "page_namespace").collect()]
    links = [tuple(r) for r in t.categorylinks.select("cl_from", "cl_to", "cl_type").collect()]
    nodes, edges = python_graph(pages, links)
    assert {tuple(r) for r in hierarchy.category_ancestor_pairs(t.page, t.categorylinks).collect()} == expected_closure(
        nodes, edges
    )
    assert {tuple(r) for r in hierarchy.category_depth(t.page, t.categorylinks).collect()} == expected_depth(
        nodes, edges
    )
    assert {tuple(r) for r in hierarchy.category_cycles(t.page, t.categorylinks).collect()} == expected_cycles(
        nodes, edges
    )
    assert {
        tuple(r) for r in hierarchy.category_components(t.page, t.categorylinks).collect()
    } == expected_components(nodes, edges)


@pytest.mark.parametrize(
    "left, right, expected",
    [
        (["a", "b", None], ["a"], ["b"]),
        (["a", "b", None], ["a", None], []),
        (["a", "b", None], [], ["a", "b", None]),
        (["a", "a", "c"], ["b", "b"], ["a", "a", "c"]),
    ],
)
def test_not_in_three_valued(spark, left, right, expected):
    l_df = spark.createDataFrame([(v,) for v in left], "k string")
    r_df = spark.createDataFrame([(v,) for v in right], "k string")
    got = [r.k for r in not_in(l_df, "k", r_df, "k").collect()]
    assert sorted(got, key=lambda v: (v is None, v or "")) == sorted(expected, key=lambda v: (v is None, v or ""))


def test_not_in_matches_sql_not_in(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    values = st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "A", "a "])), max_size=6)

    @settings(max_examples=25, deadline=None)
    @given(values, values)
    def check(left, right):
        l_df = spark.createDataFrame([(v,) for v in left], "k string")
        r_df = spark.createDataFrame([(v,) for v in right], "k string")
        l_df.createOrReplaceTempView("l_side")
        r_df.createOrReplaceTempView("r_side")
        sql = spark.sql("SELECT k FROM l_side WHERE k NOT IN (SELECT k FROM r_side)")
        def key(v):
            return (v is None, v or "")

        assert sorted((r.k for r in not_in(l_df, "k", r_df, "k").collect()), key=key) == sorted(
            (r.k for r in sql.collect()), key=key
        )

    check()


def test_not_in_is_not_a_broadcast_nested_loop(spark, capsys):
    l_df = spark.range(100).select(F.col("id").cast("string").alias("k"))
    r_df = spark.range(50).select(F.col("id").cast("string").alias("k"))
    not_in(l_df, "k", r_df, "k").explain()
    plan = capsys.readouterr().out
    assert "BroadcastNestedLoopJoin" not in plan and "LeftAnti" in plan


@pytest.mark.parametrize("seed", [1, 2])
def test_cycles_on_random_graph(spark, seed):
    import random

    rng = random.Random(seed)
    # A made-up dense category graph: many overlapping cycles, self-links, chains.
    n = 40
    pages = [(i, f"C{i}", 14) for i in range(1, n + 1)]
    links = []
    for _ in range(70):
        a, b = rng.randint(1, n), rng.randint(1, n)
        links.append((a, f"C{b}", "subcat"))
    page = spark.createDataFrame(pages, PAGE_DDL)
    link = spark.createDataFrame(links, LINKS_DDL)
    nodes, edges = python_graph(pages, links)
    got = {tuple(r) for r in hierarchy.category_cycles(page, link).collect()}
    assert got == expected_cycles(nodes, edges)
    assert len(got) > 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_subtree_page_counts_on_exports(spark, folder):
    t = WikiTables(spark, data_dir(folder))
    pages = [tuple(r) for r in t.page.select("page_id", "page_title", "page_namespace").collect()]
    links = [tuple(r) for r in t.categorylinks.select("cl_from", "cl_to", "cl_type").collect()]
    members = [tuple(r) for r in t.categoryrebuilt.select("page_id", "category").collect()]
    nodes, edges = python_graph(pages, links)
    by_title = defaultdict(set)
    for pid, cat in members:
        if cat is not None:
            by_title[cat].add(pid)
    direct = {v: by_title.get(title, set()) for v, title in nodes.items()}
    below = defaultdict(set)
    for u in nodes:
        for v in set(bfs(u, edges)) | {u}:
            below[v] |= direct[u]
    expected = {(v, nodes[v], len(below[v])) for v in nodes}
    got = {tuple(r) for r in hierarchy.category_subtree_page_counts(t.page, t.categorylinks, t.categoryrebuilt).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leaf_history_matches_leaves_of_each_month(spark, folder):
    from wikilens.functions.time import utc_month

    t = WikiTables(spark, data_dir(folder))
    history = dict(
        (r.month, r.num_leaves) for r in leaves.category_leaf_history(t.categorylinks, t.page).collect()
    )
    months = sorted(history)
    sample = sorted({months[0], months[len(months) // 3], months[len(months) // 2], months[-2], months[-1]})
    dated = t.categorylinks.where(F.col("cl_timestamp").isNotNull()).withColumn("m", utc_month(F.col("cl_timestamp")))
    for month in sample:
        present = dated.where(F.col("m") <= month).drop("m")
        assert history[month] == leaves.leaf_categories(present, t.page).count(), month


def test_leaf_history_small(spark):
    import datetime as dt

    def at(month):
        return dt.datetime(2020, month, 15, tzinfo=dt.timezone.utc)

    page = spark.createDataFrame([(1, "R"), (2, "A"), (3, "B"), (4, "S")], "page_id BIGINT, page_title STRING")
    # Made-up link history: A under R (Jan), B under A (Mar, so A stops being a leaf),
    # S links to itself (Feb, never a leaf), an undated link is ignored.
    links = spark.createDataFrame(
        [(2, "R", "subcat", at(1)), (4, "S", "subcat", at(2)), (3, "A", "subcat", at(3)), (3, "R", "subcat", None)],
        "cl_from BIGINT, cl_to STRING, cl_type STRING, cl_timestamp TIMESTAMP",
    )
    got = [tuple(r) for r in leaves.category_leaf_history(links, page).collect()]
    assert got == [("2020-01", 1), ("2020-02", 1), ("2020-03", 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_subtree_top_authors_on_exports(spark, folder):
    from collections import Counter

    t = WikiTables(spark, data_dir(folder))
    pages = [tuple(r) for r in t.page.select("page_id", "page_title", "page_namespace").collect()]
    links = [tuple(r) for r in t.categorylinks.select("cl_from", "cl_to", "cl_type").collect()]
    nodes, edges = python_graph(pages, links)
    per_title = defaultdict(Counter)
    for r in t.lastauthor.select("category", "author").collect():
        if r.category is not None and r.author is not None:
            per_title[r.category][r.author] += 1
    totals = defaultdict(Counter)
    beneath = defaultdict(set)
    for u, title in nodes.items():
        for v in set(bfs(u, edges)) | {u}:
            beneath[v].add(title)
    for v, titles in beneath.items():
        for title in titles:
            totals[v].update(per_title.get(title, Counter()))
    expected = set()
    for v, counter in totals.items():
        best = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        expected |= {(v, nodes[v], a, n) for a, n in best}
    got = {tuple(r) for r in hierarchy.category_subtree_top_authors(t.page, t.categorylinks, t.lastauthor).collect()}
    assert got == expected


def test_queries_on_empty_link_table(spark):
    page = spark.createDataFrame([(1, "A", 14), (2, "B", 14), (3, "x", 0)], PAGE_DDL)
    links = spark.createDataFrame([], "cl_from BIGINT, cl_to STRING, cl_type STRING, cl_timestamp TIMESTAMP")
    members = spark.createDataFrame([], "page_id BIGINT, page_title STRING, category STRING")
    assert hierarchy.category_ancestor_pairs(page, links).count() == 0
    assert {(r.page_id, r.depth) for r in hierarchy.category_depth(page, links).collect()} == {(1, 0), (2, 0)}
    assert hierarchy.category_cycles(page, links).count() == 0
    assert {(r.page_id, r.component_size) for r in hierarchy.category_components(page, links).collect()} == {
        (1, 1),
        (2, 1),
    }
    assert {tuple(r)[2] for r in hierarchy.category_subtree_page_counts(page, links, members).collect()} == {0}
    assert leaves.leaf_categories(links, page).count() == 0
    assert leaves.category_leaf_history(links, page).count() == 0
