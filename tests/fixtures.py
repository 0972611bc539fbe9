"""Small hand-made wiki tables with known answers.

All titles, authors and ids are made up for the tests. ``edits`` and
``members`` entries end with a repeat count: each expands to that many rows
with a fresh id ``i`` used as page_id and rev_id and the title ``P<i>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EDITS = [
    ("anna", "Storia", 4), ("anna", "Arte", 3), ("anna", "Musica", 2), ("anna", "Fisica", 2),
    ("anna", "Teatro", 1), ("anna", "Sport", 1), ("anna", "Cinema", 1), ("Anna", "Storia", 1),
    ("bruno", "Città_d'Italia", 2), ("bruno", "Storia", 1), ("bruno", None, 3), (None, "Arte", 1),
]
MEMBERS = [
    ("Radice", 9), ("Scienza", 8), ("Isolata", 7), ("Fisica", 6), ("Chimica", 4),
    ("Pittura", 3), ("Ottica", 3), ("Scultura", 2), ("Musei", 2),
]
PAGE = [
    (1, "Radice"), (2, "Scienza"), (3, "Arte"), (4, "Fisica"), (5, "Chimica"), (6, "Pittura"),
    (7, "Scultura"), (8, "Ottica"), (9, "Musei"), (10, "Vuota"), (11, "Isolata"), (100, "Voce"),
]
LINKS = [
    (2, "Radice", "subcat"), (3, "Radice", "subcat"), (4, "Scienza", "subcat"),
    (5, "Scienza", "subcat"), (6, "Arte", "subcat"), (7, "Arte", "subcat"),
    (8, "Scienza", "subcat"), (8, "Arte", "subcat"), (9, "Arte", "subcat"),
    (10, "Arte", "subcat"), (999, "Radice", "subcat"), (100, "Fisica", "page"),
]
CATEGORY = [
    (1, "Radice", 9, 3), (2, "Scienza", 8, 3), (3, "Arte", 0, 5), (4, "Fisica", 6, 0),
    (5, "Chimica", 4, 0), (6, "Pittura", 3, 0), (7, "Scultura", 2, 0), (8, "Ottica", 3, 0),
    (9, "Musei", 2, 0), (10, "Vuota", 0, 0), (11, "Isolata", 7, 0),
    (20, "Ignota", 99, None), (21, None, 98, 0), (22, "Rotta", None, 0),
]

LASTAUTHOR_DDL = "page_id BIGINT, page_title STRING, category STRING, rev_id BIGINT, author STRING"
MEMBERS_DDL = "page_id BIGINT, page_title STRING, category STRING"
PAGE_DDL = "page_id BIGINT, page_title STRING"
LINKS_DDL = "cl_from BIGINT, cl_to STRING, cl_type STRING"
CATEGORY_DDL = "cat_id BIGINT, cat_title STRING, cat_pages INT, cat_subcats INT"


def lastauthor(spark: SparkSession) -> DataFrame:
    rows, i = [], 0
    for author, cat, n in EDITS:
        for _ in range(n):
            i += 1
            rows.append((i, f"P{i}", cat, i, author))
    return spark.createDataFrame(rows, LASTAUTHOR_DDL)


def members(spark: SparkSession, extra: list | None = None) -> DataFrame:
    rows, i = [], 1000
    for cat, n in MEMBERS:
        for _ in range(n):
            i += 1
            rows.append((i, f"P{i}", cat))
    return spark.createDataFrame(rows + (extra or []), MEMBERS_DDL)


def page(spark: SparkSession, extra: list | None = None) -> DataFrame:
    return spark.createDataFrame(PAGE + (extra or []), PAGE_DDL)


def links(spark: SparkSession, extra: list | None = None) -> DataFrame:
    return spark.createDataFrame(LINKS + (extra or []), LINKS_DDL)


def category(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(CATEGORY, CATEGORY_DDL)
