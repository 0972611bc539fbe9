"""Who edited what when, on made-up rows: results on odd rows, and how often rows are shuffled."""

from __future__ import annotations

import datetime
import re

from tests.conftest import same_rows
from wikilens.plans import authors, history

EDITS = "page_id long, category string, rev_id long, author string, rev_timestamp timestamp"


def day(n: int) -> datetime.datetime:
    return datetime.datetime(2020, 1, n)


def shuffles(df, capsys) -> list[str]:
    """The partitioning of each shuffle in the plan, without column numbers."""
    df.explain("formatted")
    return re.findall(r"Arguments: (hashpartitioning\(.*?\))", re.sub(r"#\d+L?", "", capsys.readouterr().out))


def worklists(spark, k: int):
    edits = [
        # Article 1 is in both of Ada's categories; its row in A came twice.
        (1, "A", 10, "Bob", day(1)), (1, "A", 10, "Bob", day(1)), (1, "B", 10, "Bob", day(1)),
        (2, "A", 20, None, day(2)), (3, "B", 30, "Bob", day(3)), (4, "B", 40, "Cy", day(4)), (5, None, 50, "Cy", day(1)),
        (8, "A", 80, "Ada", day(1)), (9, "B", 90, "Ada", day(1)), (9, "Hidden", 90, "Ada", day(1)), (6, "Hidden", 60, "Bob", day(1)),
        (7, "A", 70, None, day(5)),
    ]
    page = spark.createDataFrame([(100, "Hidden", 14), (101, None, 14)], "page_id long, page_title string, page_namespace int")
    props = spark.createDataFrame([(100, "hiddencat"), (101, "hiddencat")], "pp_page long, pp_propname string")
    return history.author_worklists(spark.createDataFrame(edits, EDITS), page, props, k)


def test_an_article_in_two_categories_takes_one_place_in_a_worklist(spark):
    found = sorted((r.author, r.page_id, r.last_edited) for r in worklists(spark, 3).collect())
    assert [x for x in found if x[0] == "Ada"] == [("Ada", 1, day(1)), ("Ada", 2, day(2)), ("Ada", 3, day(3))]
    assert [x[1] for x in found if x[0] == "Bob"] == [2, 8, 9]
    assert [x[1] for x in found if x[0] == "Cy"] == [1, 3, 9]


def test_worklists_shuffle_candidates_once(spark, capsys):
    found = shuffles(worklists(spark, 3), capsys)
    assert "hashpartitioning(author, 8)" in found
    assert not [x for x in found if "author, page_id" in x]


def linked(spark):
    links = [
        # Each of the first three links came twice, not always in a row.
        (1, "A", day(3), "page"), (1, None, day(3), "page"), (1, "A", None, "page"), (1, "B", day(3), "page"),
        (1, "A", day(3), "page"), (1, None, day(3), "page"), (1, "A", None, "page"),
        (1, "A", day(5), "page"), (1, "A", day(1), "page"), (2, "A", day(3), "page"), (1, "C", day(3), "subcat"),
    ]
    earlier = [(1, "A", 10, "Ada", day(1)), (1, "B", 10, "Ada", day(1)), (1, "A", 20, "Bob", day(3))]
    later = [(1, "A", 10, "Ada", day(1)), (1, "A", 21, None, day(3)), (3, "A", 30, "Cy", day(1))]
    return history.last_editor_when_linked(
        spark.createDataFrame(links, "cl_from long, cl_to string, cl_timestamp timestamp, cl_type string"),
        [spark.createDataFrame(later, EDITS), spark.createDataFrame(earlier, EDITS)],
    )


def test_repeated_links_count_once_and_take_the_revision_before_them(spark):
    ada = (10, "Ada", day(1))
    expected = [
        (1, "A", day(3), *ada), (1, "B", day(3), *ada), (1, None, day(3), *ada), (1, "A", day(5), 21, None, day(3)),
        (1, "A", day(1), None, None, None), (1, "A", None, None, None, None), (2, "A", day(3), None, None, None),
    ]
    assert same_rows(linked(spark).collect(), expected)


def test_links_are_shuffled_once(spark, capsys):
    found = shuffles(linked(spark), capsys)
    assert "hashpartitioning(page_id, 8)" in found
    assert not [x for x in found if "cl_from" in x]


def churn(spark):
    before = [
        (1, "A", 10, "Ada", day(1)), (2, "A", 20, "Bob", day(1)), (2, "A", 20, "Bob", day(1)), (3, "A", 30, "", day(1)),
        (4, "A", 40, None, day(1)), (5, None, 50, "Ada", day(1)), (1, "B", 10, "Ada", day(1)), (6, "C", 60, "Ada", day(1)),
    ]
    after = [
        (1, "A", 11, "Ada", day(2)), (2, "A", 20, "Bob", day(1)), (2, "A", 21, "bob", day(2)), (3, "A", 30, "", day(1)),
        (4, "A", 41, "Ada", day(2)), (5, None, 51, "Bob", day(2)), (1, "B", 11, "Bob", day(2)), (1, "B", 11, "Cy", day(1)), (7, "C", 70, "Ada", day(1)),
    ]
    return authors.author_category_churn(spark.createDataFrame(before, EDITS), spark.createDataFrame(after, EDITS))


def test_churn_compares_named_last_editors_of_articles_in_both_exports(spark):
    assert same_rows(churn(spark).collect(), [("A", 3, 1, 1 / 3), ("B", 1, 1, 1.0)])
