"""The three ranking queries on hand-made tables with known answers."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import fixtures as fx
from wikilens.plans import authors, leaves


def ordered(df, *cols):
    return [tuple(r) for r in df.collect()]


def test_top_categories_per_author_ties_case_and_nulls(spark):
    result = authors.top_categories_per_author(fx.lastauthor(spark))
    got = sorted(
        (tuple(r) for r in result.collect()), key=lambda r: (r[0], -r[2], r[1])
    )
    assert got == [
        ("Anna", "Storia", 1),
        ("anna", "Storia", 4),
        ("anna", "Arte", 3),
        ("anna", "Fisica", 2),
        ("anna", "Musica", 2),
        ("anna", "Cinema", 1),
        ("bruno", "Città_d'Italia", 2),
        ("bruno", "Storia", 1),
    ]


def test_top_categories_per_author_k_and_schema(spark):
    result = authors.top_categories_per_author(fx.lastauthor(spark), k=1)
    assert result.schema.simpleString() == "struct<author:string,category:string,num_edits:bigint>"
    assert sorted(tuple(r) for r in result.collect()) == [
        ("Anna", "Storia", 1), ("anna", "Storia", 4), ("bruno", "Città_d'Italia", 2)
    ]


def test_on_null_error_fails(spark):
    with pytest.raises(PySparkException):
        authors.top_categories_per_author(fx.lastauthor(spark), on_null="error").collect()
    with pytest.raises(PySparkException):
        leaves.top_leaf_categories_stored(fx.category(spark), on_null="error").collect()


def test_on_null_error_passes_clean_input(spark):
    clean = fx.lastauthor(spark).where(F.col("author").isNotNull() & F.col("category").isNotNull())
    assert authors.top_categories_per_author(clean, on_null="error").count() == 8


def test_leaf_categories(spark):
    got = sorted(tuple(r) for r in leaves.leaf_categories(fx.links(spark), fx.page(spark)).collect())
    assert got == [
        (4, "Fisica"), (5, "Chimica"), (6, "Pittura"), (7, "Scultura"), (8, "Ottica"), (9, "Musei"), (10, "Vuota")
    ]


def test_stored_leaves(spark):
    got = ordered(leaves.top_leaf_categories_stored(fx.category(spark)))
    assert got == [("Isolata", 7), ("Fisica", 6), ("Chimica", 4), ("Ottica", 3), ("Pittura", 3)]
    top10 = ordered(leaves.top_leaf_categories_stored(fx.category(spark), k=10))
    assert len(top10) == 8 and top10[-1] == ("Vuota", 0)


def test_derived_leaves(spark):
    got = ordered(leaves.top_leaf_categories_derived(fx.links(spark), fx.page(spark), fx.members(spark)))
    assert got == [("Fisica", 6), ("Chimica", 4), ("Ottica", 3), ("Pittura", 3), ("Musei", 2)]
    top10 = ordered(leaves.top_leaf_categories_derived(fx.links(spark), fx.page(spark), fx.members(spark), k=10))
    assert len(top10) == 6 and "Vuota" not in [r[0] for r in top10]


BASE_Q3 = [("Fisica", 6), ("Chimica", 4), ("Ottica", 3), ("Pittura", 3), ("Musei", 2)]


@pytest.mark.parametrize(
    "page_extra, link_extra, member_extra, expected",
    [
        ([], [(4, None, "subcat")], [], []),
        ([], [(100, None, "page")], [], BASE_Q3),
        ([(13, None)], [(13, "Arte", "subcat")], [], BASE_Q3),
        ([(12, "Chimica")], [(12, "Scienza", "subcat")], [],
         [("Chimica", 8), ("Fisica", 6), ("Ottica", 3), ("Pittura", 3), ("Musei", 2)]),
        ([], [(4, "Fisica", "subcat")], [],
         [("Chimica", 4), ("Ottica", 3), ("Pittura", 3), ("Musei", 2), ("Scultura", 2)]),
        ([], [], [(1001 + 9 + 8 + 7, "P1025", "Fisica")],
         [("Fisica", 7), ("Chimica", 4), ("Ottica", 3), ("Pittura", 3), ("Musei", 2)]),
        ([], [], [(500, None, "Fisica")], BASE_Q3),
    ],
    ids=["null-parent", "null-page-link", "null-title", "two-ids-one-title", "self-link", "repeat-row", "null-member"],
)
def test_derived_leaf_variants(spark, page_extra, link_extra, member_extra, expected):
    result = leaves.top_leaf_categories_derived(
        fx.links(spark, link_extra), fx.page(spark, page_extra), fx.members(spark, member_extra)
    )
    assert ordered(result) == expected


def test_null_title_page_does_not_change_leaves(spark):
    base = sorted(tuple(r) for r in leaves.leaf_categories(fx.links(spark), fx.page(spark)).collect())
    extra = leaves.leaf_categories(fx.links(spark, [(13, "Arte", "subcat")]), fx.page(spark, [(13, None)]))
    assert sorted(tuple(r) for r in extra.collect()) == base


def test_stored_and_derived_agree_on_clean_tree(spark):
    # A made-up tree with true counters, unique titles, one parent each and a page per category.
    page = spark.createDataFrame([(1, "R"), (2, "A"), (3, "B"), (4, "C")], fx.PAGE_DDL)
    links = spark.createDataFrame([(2, "R", "subcat"), (3, "R", "subcat"), (4, "A", "subcat")], fx.LINKS_DDL)
    members = spark.createDataFrame(
        [(10, "x", "B"), (11, "y", "B"), (12, "z", "C"), (13, "w", "B")], fx.MEMBERS_DDL
    )
    category = spark.createDataFrame([(2, "A", 1, 1), (3, "B", 3, 0), (4, "C", 1, 0)], fx.CATEGORY_DDL)
    stored = ordered(leaves.top_leaf_categories_stored(category))
    derived = ordered(leaves.top_leaf_categories_derived(links, page, members))
    assert stored == derived == [("B", 3), ("C", 1)]


def test_activity_sessions_gap_boundary(spark):
    import datetime as dt

    def at(y, m, d, h=12):
        return dt.datetime(y, m, d, h, tzinfo=dt.timezone.utc)

    # Made-up revisions: a 30-day silence continues a streak, 31 days starts a new one.
    rows = [
        (1, "P1", "A", 1, "anna", at(2020, 1, 1)), (2, "P2", "A", 2, "anna", at(2020, 1, 1, 23)),
        (3, "P3", "A", 3, "anna", at(2020, 1, 31)), (4, "P4", "A", 4, "anna", at(2020, 3, 2)),
        (5, "P5", "A", 5, None, at(2020, 1, 1)),
    ]
    df = spark.createDataFrame(
        rows, "page_id BIGINT, page_title STRING, category STRING, rev_id BIGINT, author STRING, rev_timestamp TIMESTAMP"
    )
    got = sorted(tuple(r) for r in authors.author_activity_sessions(df).collect())
    assert got == [
        ("anna", dt.date(2020, 1, 1), dt.date(2020, 1, 31), 2, 3),
        ("anna", dt.date(2020, 3, 2), dt.date(2020, 3, 2), 1, 1),
    ]


def test_merge_last_author_keeps_latest_revision(spark):
    import datetime as dt

    ddl = "page_id BIGINT, category STRING, rev_id BIGINT, author STRING, rev_timestamp TIMESTAMP"
    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    current = spark.createDataFrame([(1, "A", 5, "anna", t1), (2, None, 7, "bo", t1)], ddl)
    # A stale row, a newer revision, a tie on rev_id decided by time, and a NULL author.
    incoming = spark.createDataFrame(
        [(1, "A", 4, "old", t2), (2, None, 8, None, t1), (3, "B", 1, "x", t1), (3, "B", 1, "y", t2)], ddl
    )
    merged = sorted(
        (tuple(r) for r in authors.merge_last_author(current, incoming).collect()), key=lambda r: r[0]
    )
    assert merged == [(1, "A", 5, "anna", t1), (2, None, 8, None, t1), (3, "B", 1, "y", t2)]
    again = authors.merge_last_author(authors.merge_last_author(current, incoming), incoming)
    assert sorted((tuple(r) for r in again.collect()), key=lambda r: r[0]) == merged
