"""Importing a sister wiki's memberships, against a plain-Python version."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from wikilens.jobs import cleaning as jobs
from wikilens.plans import cleaning
from wikilens.sources.tables import WikiTables


def normal(title: str) -> str:
    return re.sub("^_|_$", "", re.sub("[ \t_-]+", "_", unicodedata.normalize("NFC", title).lower()))


def one_apart(a: str, b: str) -> bool:
    """Equal, or different by one inserted, removed or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return len(b) - len(a) <= 1 and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def merged(own: list, imported: list, pages: set) -> set:
    mine, theirs = defaultdict(set), defaultdict(set)
    for page, title in own:
        if title is not None:
            mine[title].add(page)
    for page, title in imported:
        if title is not None and page in pages:
            theirs[title].add(page)
    out = {(p, t, False) for t, ps in mine.items() for p in ps}
    forms = {t: normal(t) for t in mine}
    for title, ps in theirs.items():
        form = normal(title)
        found = []
        for t, qs in mine.items():
            share = len(ps & qs) / min(len(ps), len(qs))
            if share >= 0.5 and one_apart(form, forms[t]):
                found.append((-share, -len(qs), t.encode(), t))
        if found:
            out |= {(p, min(found)[3], True) for p in ps - mine[min(found)[3]]}
    return out


# Made-up titles: spellings one character apart, too few shared articles, ties, no match.
OWN = [(1, "Città"), (2, "Città"), (3, "Città"), (1, "Arte"), (1, "Arti"), (4, "Fiumi"), (5, "Fiumi"), (6, None), (1, "Città"), (9, "A"), (8, "")]
IMPORTED = [(1, "citta"), (2, "citta"), (7, "citta"), (1, "Art-"), (8, "Art-"), (4, "Fiume"), (7, "Fiume"), (8, "Fiume"), (1, "Laghi"), (2, None), (99, "Arte"), (9, "_"), (7, "_")]


def test_small_import(spark):
    page = spark.createDataFrame([(i,) for i in range(1, 10)], "page_id long")
    own, imported = (spark.createDataFrame(r, "page_id long, category string") for r in (OWN, IMPORTED))
    judged = cleaning.judged_import(own, imported, page)
    found = [tuple(r) for r in cleaning.merged_memberships(own, judged).collect()]
    assert len(found) == len(set(found)) and set(found) == merged(OWN, IMPORTED, set(range(1, 10)))
    assert (7, "Città", True) in found
    reasons = {(r.page_id, r.category): r.reason for r in judged.collect()}
    assert reasons[2, None] == "no category" and reasons[99, "Arte"] == "no such page" and reasons[1, "Laghi"] == "no matching category"


def test_titles_meet_without_broadcasting_their_forms(spark):
    own = spark.createDataFrame([(1, "arte"), (2, "fiumi"), (3, "")], "own_id long, own_normal string")
    imported = spark.createDataFrame([(1, "arti"), (2, "fiume"), (3, "fium"), (4, "laghi"), (5, "a")], "imported_id long, imported_normal string")
    alike = cleaning.titles_alike(own, imported)
    assert {tuple(r) for r in alike.collect()} == {(1, 1), (2, 2), (2, 3), (3, 5)}
    assert "Broadcast" not in alike._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_import_on_exports(spark, folder):
    t = WikiTables(spark, data_dir(folder))
    rows = [[tuple(r) for r in df.select("page_id", "category").collect()] for df in (t.categoryrebuilt, t.read("categoryimport"))]
    expected = merged(*rows, {r.page_id for r in t.page.collect()})
    assert {tuple(r) for r in jobs.import_category_memberships(spark, data_dir(folder)).select("page_id", "category", "is_new").collect()} == expected
