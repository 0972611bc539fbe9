"""Recommenders on made-up data with a known structure, scored on held-out rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from wikilens.plans import recommend

LA = "page_id BIGINT, page_title STRING, category STRING, rev_id BIGINT, author STRING"


def clustered_edits(seed=3):
    """Two made-up communities: authors u* edit c0..c7, authors v* edit d0..d7."""
    rng = random.Random(seed)
    rows, held = [], {}
    i = 0
    for group, prefix, cats in (("u", "u", [f"c{j}" for j in range(8)]), ("v", "v", [f"d{j}" for j in range(8)])):
        for a in range(20):
            author = f"{prefix}{a}"
            mine = rng.sample(cats, 6)
            held[author] = mine[-1]
            for cat in mine[:-1]:
                for _ in range(rng.randint(1, 4)):
                    i += 1
                    rows.append((i, f"P{i}", cat, i, author))
    return rows, held


def test_author_recommendations_hold_out(spark):
    rows, held = clustered_edits()
    edits = spark.createDataFrame(rows, LA)
    recs = recommend.author_category_recommendations(edits, k=3).collect()
    by_author = {}
    for r in recs:
        by_author.setdefault(r.author, []).append(r)
    edited = {(r[4], r[2]) for r in rows}
    for author, items in by_author.items():
        assert len(items) <= 3
        assert sorted(i.position for i in items) == list(range(1, len(items) + 1))
        for item in items:
            assert (author, item.category) not in edited
        # The best recommendation comes from the author's own community.
        best = next(i for i in items if i.position == 1)
        assert best.category[0] == ("c" if author.startswith("u") else "d")
    assert len(by_author) == len(held)
    # The held-out category is among the three: chance alone would give 3 of 11.
    hits = sum(held[a] in {i.category for i in items} for a, items in by_author.items())
    assert hits >= 0.9 * len(held)


def test_heavy_author_still_gets_recommendations(spark):
    rows, _ = clustered_edits()
    # A made-up author who edited all but one category of both communities.
    n = len(rows)
    cats = [f"c{j}" for j in range(8)] + [f"d{j}" for j in range(7)]
    rows += [(n + j + 1, "X", c, n + j + 1, "heavy") for j, c in enumerate(cats)]
    recs = recommend.author_category_recommendations(spark.createDataFrame(rows, LA), k=2)
    heavy = [r.category for r in recs.where(F.col("author") == "heavy").collect()]
    assert heavy == ["d7"]


def test_category_suggestions_fill_missing_category(spark):
    # Made-up articles: ten share {A, B, C}; article 99 has only {A, B}.
    member_rows = [(p, f"P{p}", c) for p in range(10) for c in ("A", "B", "C")]
    member_rows += [(99, "P99", "A"), (99, "P99", "B"), (50, "P50", "Z"), (51, "P51", "Z")]
    members = spark.createDataFrame(member_rows, "page_id BIGINT, page_title STRING, category STRING")
    page = spark.createDataFrame(
        [(p, f"P{p}", 0, False) for p in list(range(10)) + [99, 50, 51]],
        "page_id BIGINT, page_title STRING, page_namespace INT, page_is_redirect BOOLEAN",
    )
    got = recommend.category_suggestions_for_pages(members, page).collect()
    assert [(r.page_id, r.category, r.position) for r in got] == [(99, "C", 1)]
    assert got[0].num_neighbours == 10


def test_category_suggestions_match_brute_force(spark):
    import itertools
    from collections import defaultdict
    from fractions import Fraction

    from tests.conftest import data_dir
    from wikilens.sources.tables import WikiTables

    t = WikiTables(spark, data_dir("sf0.01"))
    articles = {r.page_id for r in t.page.where("page_namespace = 0 AND NOT page_is_redirect").collect()}
    sets = defaultdict(set)
    for r in t.categoryrebuilt.collect():
        if r.category is not None and r.page_id in articles:
            sets[r.page_id].add(r.category)
    holders = defaultdict(list)
    for page_id, cats in sets.items():
        if cats:
            holders[frozenset(cats)].append(page_id)
    votes = defaultdict(lambda: defaultdict(lambda: [Fraction(0), 0]))
    for a, b in itertools.combinations(list(holders), 2):
        j = Fraction(len(a & b), len(a | b))
        if j >= Fraction(1, 2):
            for mine, theirs in ((a, b), (b, a)):
                for cat in theirs - mine:
                    vote = votes[mine][cat]
                    vote[0] += j * len(holders[theirs])
                    vote[1] += len(holders[theirs])
    expected = set()
    for mine, cats in votes.items():
        best = sorted(cats.items(), key=lambda kv: (-kv[1][0], kv[0]))[:3]
        for position, (cat, (_, neighbours)) in enumerate(best, 1):
            expected |= {(p, cat, neighbours, position) for p in holders[mine]}
    got = recommend.category_suggestions_for_pages(t.categoryrebuilt, t.page).collect()
    assert {(r.page_id, r.category, r.num_neighbours, r.position) for r in got} == expected


def test_wide_author_gets_only_unedited_categories(spark):
    # Made-up data: 150 categories, one author who edited 140 of them, and light
    # authors who each edited a few, so the wide author lands in its own degree bucket.
    rows, i = [], 0
    cats = [f"k{j:03d}" for j in range(150)]
    for cat in cats[:140]:
        i += 1
        rows.append((i, f"P{i}", cat, i, "wide"))
    for a in range(40):
        for cat in (cats[a % 150], cats[(a * 7) % 150], cats[140 + a % 10]):
            i += 1
            rows.append((i, f"P{i}", cat, i, f"light{a}"))
    recs = recommend.author_category_recommendations(spark.createDataFrame(rows, LA), k=3)
    wide = sorted((r.position, r.category) for r in recs.where(F.col("author") == "wide").collect())
    assert [p for p, _ in wide] == [1, 2, 3]
    assert all(c in cats[140:] for _, c in wide)


def test_recommenders_on_empty_input(spark):
    edits = spark.createDataFrame([(1, "P1", None, 1, "anna")], LA)
    recs = recommend.author_category_recommendations(edits)
    assert recs.count() == 0 and recs.columns == ["author", "category", "score", "position"]
    members = spark.createDataFrame([], "page_id BIGINT, page_title STRING, category STRING")
    page = spark.createDataFrame([], "page_id BIGINT, page_title STRING, page_namespace INT, page_is_redirect BOOLEAN")
    assert recommend.category_suggestions_for_pages(members, page).count() == 0


def test_best_unseen_equals_scoring_everything():
    rng = np.random.default_rng(5)
    for n_items in (3, 700, 3000):
        users, items = rng.normal(size=(60, 8)), rng.normal(size=(n_items, 8)) * rng.gamma(0.5, size=(n_items, 1))
        users[0] = 0  # all items tie
        seen = np.nonzero(rng.random((60, n_items)) < 0.3)
        scores = users @ items.T
        scores[seen] = -np.inf
        places, _ = recommend.best_unseen(users, items, seen, 5)
        for u in range(60):
            want = [i for i in np.lexsort((np.arange(n_items), -scores[u]))[:5] if scores[u, i] > -np.inf]
            assert places[u][places[u] >= 0].tolist() == want


def test_near_groups_part_items_by_place():
    rng = np.random.default_rng(6)
    corners = np.array([[0, 0, 5], [0, 5, 0], [5, 0, 0], [5, 5, 5]])
    items = corners[rng.permutation(np.repeat(np.arange(4), 250))] + rng.random((1000, 3)) / 10
    groups = recommend._near_groups(items, np.arange(1000), 250)
    assert sorted(np.concatenate(groups).tolist()) == list(range(1000))
    assert all(len(g) <= 250 and np.ptp(items[g], axis=0).max() < 0.2 for g in groups)
