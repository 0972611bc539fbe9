"""Properties over small random tables (hypothesis)."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import fixtures as fx
from wikilens.operators.ranking import top_k_per_group
from wikilens.plans import authors, leaves

names = st.sampled_from(["a", "b", "B", "c ", "", "é"])


def test_top_k_per_group_sizes(spark):
    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.tuples(names, st.integers(0, 5)), max_size=30), st.integers(1, 4))
    def check(rows, k):
        df = spark.createDataFrame(rows, "g string, v int") if rows else spark.createDataFrame([], "g string, v int")
        got = Counter(r.g for r in top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("g")], k).collect())
        sizes = Counter(g for g, _ in rows)
        assert got == Counter({g: min(k, n) for g, n in sizes.items()})

    check()


def test_partitioning_does_not_change_rankings(spark):
    edits = fx.lastauthor(spark)
    one = sorted(tuple(r) for r in authors.top_categories_per_author(edits.repartition(1)).collect())
    many = sorted(tuple(r) for r in authors.top_categories_per_author(edits.repartition(7, "category")).collect())
    assert one == many


@st.composite
def clean_trees(draw):
    """A made-up category tree with true counters, unique titles and members in every leaf."""
    n = draw(st.integers(2, 9))
    parents = [None] + [draw(st.integers(0, i - 1)) for i in range(1, n)]
    children = Counter(p for p in parents if p is not None)
    members = {}
    for i in range(n):
        members[i] = draw(st.integers(1 if children[i] == 0 else 0, 4))
    return parents, children, members


def test_stored_and_derived_leaves_agree_on_clean_trees(spark):
    @settings(max_examples=10, deadline=None)
    @given(clean_trees())
    def check(tree):
        parents, children, members = tree
        title = {i: f"T{i}" for i in range(len(parents))}
        page = spark.createDataFrame([(i + 1, title[i]) for i in title], fx.PAGE_DDL)
        links = spark.createDataFrame(
            [(i + 1, title[p], "subcat") for i, p in enumerate(parents) if p is not None], fx.LINKS_DDL
        )
        rows, pid = [], 1000
        for i, m in members.items():
            for _ in range(m):
                pid += 1
                rows.append((pid, f"P{pid}", title[i]))
        member_df = spark.createDataFrame(rows, fx.MEMBERS_DDL)
        category = spark.createDataFrame(
            [(i + 1, title[i], members[i] + children[i], children[i]) for i in title], fx.CATEGORY_DDL
        )
        stored = [tuple(r) for r in leaves.top_leaf_categories_stored(category).collect()]
        derived = [tuple(r) for r in leaves.top_leaf_categories_derived(links, page, member_df).collect()]
        assert stored == derived

    check()


def test_global_position_across_partitions(spark):
    import random

    from wikilens.operators.ranking import with_global_position

    rng = random.Random(5)
    rows = [(i, rng.randint(0, 20), rng.choice(["a", "b", None])) for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, score int, tag string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = with_global_position(df, [F.col("score").desc(), F.col("tag").asc_nulls_first(), F.col("id")])
        got = {r.id: r.position for r in ranked.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    order = sorted(rows, key=lambda r: (-r[1], r[2] is not None, r[2] or "", r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}
