"""Physical plans have the intended shape: per-group limits, pushed filters, no Python rows."""

from __future__ import annotations

from tests.conftest import data_dir
from wikilens.plans import authors, leaves
from wikilens.sources.tables import WikiTables


def plan_of(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_top_categories_per_author_plan(spark, capsys):
    t = WikiTables(spark, data_dir("sf0.001"))
    plan = plan_of(authors.top_categories_per_author(t.lastauthor), capsys)
    assert "WindowGroupLimit" in plan
    assert "HashAggregate" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Only the two columns the query needs are read.
    assert "ReadSchema: struct<category:string,author:string>" in plan


def test_stored_leaves_plan(spark, capsys):
    t = WikiTables(spark, data_dir("sf0.001"))
    plan = plan_of(leaves.top_leaf_categories_stored(t.category), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(cat_subcats), EqualTo(cat_subcats,0)" in plan


def test_derived_leaves_plan(spark, capsys):
    t = WikiTables(spark, data_dir("sf0.001"))
    plan = plan_of(leaves.top_leaf_categories_derived(t.categorylinks, t.page, t.categoryrebuilt), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "EqualTo(cl_type,subcat)" in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_top_authors_per_category_limits_before_shuffle(spark, capsys):
    t = WikiTables(spark, data_dir("sf0.001"))
    plan = plan_of(authors.top_authors_per_category(t.lastauthor), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_distinct_member_counts_spread_hot_titles(spark, capsys):
    from wikilens.plans import links

    t = WikiTables(spark, data_dir("sf0.001"))
    plan = plan_of(links.category_page_counter_drift(t.category, t.categorylinks), capsys)
    # The first shuffle is on (title, member), so one huge category is spread out
    # before the per-title count.
    assert "hashpartitioning(cat_title" in plan and ", cl_from" in plan
    assert "PushedFilters: [In(cl_type, [page,subcat])" in plan


def test_sessions_order_days_not_rows(spark, capsys):
    t = WikiTables(spark, data_dir("sf0.001"))
    plan = plan_of(authors.author_activity_sessions(t.lastauthor), capsys)
    tree = plan[: plan.index("\n(1) ")]
    # Below the window (later in the top-down tree) the rows are already counted per day.
    below_window = tree[tree.index("Window") :]
    assert "HashAggregate" in below_window
    assert "ReadSchema: struct<author:string,rev_timestamp:timestamp>" in plan
