"""Approximate queries checked against exact answers and their stated bounds."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir, duck
from wikilens.plans import approx
from wikilens.sources.tables import WikiTables


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_authors_within_bounds(spark, folder):
    path = data_dir(folder)
    got = {r.category: r.approx_authors for r in approx.approx_distinct_authors_per_category(WikiTables(spark, path).lastauthor).collect()}
    exact = dict(
        duck(path)
        .execute("SELECT category, COUNT(DISTINCT author) FROM lastauthor WHERE category IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    assert set(got) == set(exact)
    within5 = 0
    for cat, e in exact.items():
        a = got[cat]
        if e <= 20:
            assert abs(a - e) <= 1
        assert abs(a - e) <= 0.15 * e
        within5 += abs(a - e) <= 0.05 * e
    assert within5 >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_size_quantiles_rank_bounds(spark, folder):
    path = data_dir(folder)
    sizes = sorted(
        r[0]
        for r in duck(path)
        .execute("SELECT COUNT(*) FROM categoryrebuilt WHERE category IS NOT NULL GROUP BY category")
        .fetchall()
    )
    n = len(sizes)
    got = {r.quantile: r.num_rows for r in approx.approx_category_size_quantiles(WikiTables(spark, path).categoryrebuilt).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 1.0}
    assert got[1.0] == sizes[-1]
    for q in (0.5, 0.9, 0.99):
        v = got[q]
        assert v in sizes
        ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
        assert any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_heavy_categories_bounds(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    n = con.execute("SELECT COUNT(*) FROM lastauthor WHERE category IS NOT NULL").fetchall()[0][0]
    exact = dict(con.execute("SELECT category, COUNT(*) FROM lastauthor WHERE category IS NOT NULL GROUP BY 1").fetchall())
    got = {r.category: r.approx_rows for r in approx.approx_heavy_categories(WikiTables(spark, path).lastauthor).collect()}
    for cat, c in exact.items():
        if c >= 0.01 * n:
            assert cat in got
    for cat, a in got.items():
        assert exact[cat] >= 0.009 * n
        assert abs(a - exact[cat]) <= 0.001 * n


def test_heavy_categories_among_many_rare_ones(spark):
    # Made-up skewed edits: one category holds a third of the rows, 20,000 hold one each.
    rare = spark.range(20_000).selectExpr("concat('v', id) AS category")
    hot = spark.range(10_000).selectExpr("'hot' AS category")
    got = approx.approx_heavy_categories(hot.union(rare).repartition(3)).collect()
    assert [r.category for r in got] == ["hot"]
    assert abs(got[0].approx_rows - 10_000) <= 30


def test_sketches_without_names(spark):
    edits = spark.createDataFrame([("A", None), (None, "anna")], "category string, author string")
    assert [tuple(r) for r in approx.approx_distinct_authors_per_category(edits).collect()] == [("A", 0)]
    assert approx.approx_heavy_categories(edits.where("category IS NULL")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.1"])
def test_similar_categories_recall_and_precision(spark, folder):
    path = data_dir(folder)
    exact = {
        (a, b): j
        for a, b, j in duck(path)
        .execute(
            """
            WITH m AS (SELECT DISTINCT page_id, category FROM categoryrebuilt WHERE category IS NOT NULL),
                 s AS (SELECT category, COUNT(*) AS n FROM m GROUP BY category HAVING COUNT(*) >= 5)
            SELECT a.category, b.category, COUNT(*) / (sa.n + sb.n - COUNT(*))
            FROM m a JOIN m b ON a.page_id = b.page_id AND a.category < b.category
            JOIN s sa ON sa.category = a.category JOIN s sb ON sb.category = b.category
            GROUP BY a.category, b.category, sa.n, sb.n
            """
        )
        .fetchall()
    }
    got = {(r.category_a, r.category_b): r.approx_jaccard for r in approx.approx_similar_categories(WikiTables(spark, path).categoryrebuilt).collect()}
    wanted = {p for p, j in exact.items() if j >= 0.4}
    assert wanted, "the export should hold similar categories"
    assert len(wanted & set(got)) >= 0.9 * len(wanted)
    for p, j in got.items():
        assert exact[p] >= 0.2 and abs(j - exact[p]) <= 0.1


def test_exact_similarity_join_finds_every_pair(spark):
    import itertools
    import random

    from wikilens.operators.similarity import similar_sets_exact

    # Made-up small sets over a skewed universe: "hot" is in most sets.
    rng = random.Random(11)
    rows = []
    sets = {}
    for s in range(120):
        k = rng.randint(1, 6)
        elems = set(rng.sample([f"e{j}" for j in range(15)], k))
        if rng.random() < 0.7:
            elems.add("hot")
        sets[s] = elems
        rows += [(s, e) for e in elems]
    df = spark.createDataFrame(rows, "s long, e string")
    for t in (0.3, 0.5, 0.8):
        got = {(r.a, r.b): r.jaccard for r in similar_sets_exact(df, "s", "e", t, min_size=2).collect()}
        want = {}
        for a, b in itertools.combinations(sorted(sets), 2):
            x, y = sets[a], sets[b]
            if len(x) >= 2 and len(y) >= 2:
                j = len(x & y) / len(x | y)
                if j >= t:
                    want[(a, b)] = j
        assert set(got) == set(want)
        assert all(abs(got[p] - want[p]) < 1e-12 for p in want)


def test_similar_sets_are_scored_where_they_meet(spark):
    from wikilens.operators.similarity import similar_sets_exact

    rows = [(s, e) for s in range(30) for e in ("all", "many", f"own{s}")]
    found = similar_sets_exact(spark.createDataFrame(rows, "s long, e string"), "s", "e", 0.5)
    assert {(r.a, r.b) for r in found.collect()} == {(a, b) for b in range(30) for a in range(b)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.split("== Initial Plan ==")[-1].count("Exchange") <= 2  # the sets; candidate pairs are never shuffled
