"""Category importance and links to cut, against plain-Python checks on small and exported graphs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.conftest import data_dir
from wikilens.operators.graph import cycle_breaking_edges, page_rank
from wikilens.plans import hierarchy
from wikilens.sources.tables import WikiTables


def has_path(edges: dict, start, goal) -> bool:
    seen, todo = set(), [start]
    while todo:
        node = todo.pop()
        if node == goal:
            return True
        if node not in seen:
            seen.add(node)
            todo += edges.get(node, ())
    return False


def check_cut(edges: set, cut: set) -> None:
    """Without ``cut`` no cycle is left, and each of its edges would close one."""
    assert cut <= edges
    rest: dict = {}
    for a, b in edges - cut:
        rest.setdefault(a, []).append(b)
    assert not any(has_path(rest, b, a) for a, b in edges - cut)
    assert all(has_path(rest, b, a) for a, b in cut)


def random_edges(seed: int, nodes: int, n: int) -> set:
    rng = random.Random(seed)
    return {(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(n)}


@pytest.mark.parametrize("edges", [random_edges(1, 12, 22), {(i, (i + 1) % 9) for i in range(9)}, {(1, 2), (2, 3)}, {(5, 5)}], ids=["random", "ring", "tree", "self"])
def test_cut_edges_leave_no_cycle_and_none_is_in_vain(spark, edges):
    found = cycle_breaking_edges(spark.createDataFrame(sorted(edges), "src long, dst long"))
    check_cut(edges, {tuple(r) for r in found.collect()})


def dense_rank(nodes: list, edges: set) -> dict:
    """PageRank by solving the linear system."""
    at = {n: i for i, n in enumerate(nodes)}
    move = np.zeros((len(nodes), len(nodes)))
    for a, b in edges:
        if a != b:
            move[at[b], at[a]] = 1
    out = move.sum(axis=0)
    move = np.where(out > 0, move / np.maximum(out, 1), 1 / len(nodes))
    ranks = np.linalg.solve(np.eye(len(nodes)) - 0.85 * move, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, ranks, strict=True))


def test_page_rank_equals_linear_system(spark):
    edges = {(a, b) for a, b in random_edges(3, 25, 40) if a != b}
    nodes = spark.range(30).withColumnRenamed("id", "node")
    found = {r.node: r.rank for r in page_rank(nodes, spark.createDataFrame(sorted(edges), "src long, dst long")).collect()}
    assert found == pytest.approx(dense_rank(list(range(30)), edges), rel=1e-8)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_importance_and_cut_links_on_exports(spark, folder):
    t = WikiTables(spark, data_dir(folder))
    page, links = t.page, t.categorylinks
    nodes, edges = (df.collect() for df in hierarchy.category_graph(page, links))
    ids = sorted({r.node for r in nodes})
    found = {r.page_id: r.importance for r in hierarchy.category_importance(page, links).collect()}
    assert found == pytest.approx(dense_rank(ids, {tuple(r) for r in edges}), rel=1e-8)
    # Titles and pages as nodes: a link leads to a title, and a title to all of its pages.
    usable = {(r.cl_from, r.cl_to) for r in links.where("cl_type = 'subcat' AND cl_to IS NOT NULL").collect()} & {
        (i, title) for i in ids for title in {r.title for r in nodes}
    }
    cut = {tuple(r) for r in hierarchy.cycle_breaking_links(page, links).collect()}
    rest: dict = {r.title: [] for r in nodes}
    for r in nodes:
        rest[r.title].append(r.node)
    for child, parent in usable - cut:
        rest.setdefault(child, []).append(parent)
    assert cut <= usable
    assert not any(has_path(rest, parent, child) for child, parent in usable - cut)
    assert all(has_path(rest, parent, child) for child, parent in cut)
