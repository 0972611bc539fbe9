"""Side effects of the jobs: written tables, upserts, quarantine and report files."""

from __future__ import annotations

import datetime
import glob
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import fixtures as fx
from tests.conftest import data_dir, duck, same_rows
from wikilens.functions.text import is_ip_address
from wikilens.jobs import reports, tables
from wikilens.plans import leaves
from wikilens.plans.authors import AUTHOR_CATEGORY_CHURN_SQL
from wikilens.sources.tables import WikiTables


def test_current_last_author_rerun_leaves_table_unchanged(spark, tmp_dir):
    path = data_dir("odd")
    table = os.path.join(tmp_dir, "current")
    first = tables.current_last_author(spark, path, table_path=table).collect()
    again = tables.current_last_author(spark, path, table_path=table).collect()
    assert same_rows(first, again)


def test_current_last_author_keeps_an_export_that_was_replaced(spark, tmp_dir):
    columns = "page_id long, page_title string, category string, rev_id long, author string, rev_timestamp timestamp"
    table, when = os.path.join(tmp_dir, "current"), datetime.datetime(2020, 1, 1)
    for page in (1, 2, 2):
        export = spark.createDataFrame([(page, "P", "C", page, "A", when)], columns)
        export.write.mode("overwrite").parquet(os.path.join(tmp_dir, "lastauthor.parquet"))
        found = tables.current_last_author(spark, tmp_dir, table_path=table)
    assert sorted(r.page_id for r in found.collect()) == [1, 2]


def test_author_category_churn_equals_sql(spark):
    folder = data_dir("odd")
    con = duck(folder)
    con.execute(f"CREATE OR REPLACE VIEW lastauthor_previous AS SELECT * FROM '{folder}/lastauthor_previous.parquet'")
    assert same_rows(tables.author_category_churn(spark, folder).collect(), con.execute(AUTHOR_CATEGORY_CHURN_SQL).fetchall())


def test_reports_return_names_that_look_like_null_marks(spark, tmp_dir):
    named = spark.createDataFrame([("\\N", 1)], "category string, num_pages long")
    assert reports.leaf_report(spark, named, os.path.join(tmp_dir, "r")).first().category == "\\N"


def test_null_member_fails_the_derived_report_on_request(spark):
    page = spark.createDataFrame([(1, "A", 14), (2, "B", 14)], "page_id long, page_title string, page_namespace int")
    links = spark.createDataFrame([(1, "B", "subcat")], "cl_from long, cl_to string, cl_type string")
    members = spark.createDataFrame([("x", "A"), (None, "A")], "page_title string, category string")
    assert leaves.top_leaf_categories_derived(links, page, members).collect() == [("A", 1)]
    with pytest.raises(PySparkException):
        leaves.top_leaf_categories_derived(links, page, members, on_null="error").collect()


def test_line_breaks_are_no_part_of_an_ip_address(spark):
    # Made-up addresses.
    names = spark.createDataFrame([("192.0.2.1",), ("192.0.2.1\n",), ("192.0.2.1\r",)], "author string")
    assert [r[0] for r in names.select(is_ip_address(F.col("author"))).collect()] == [True, False, False]


def test_current_last_author_upserts_a_second_export(spark, tmp_dir):
    table = os.path.join(tmp_dir, "current")
    small = tables.current_last_author(spark, data_dir("sf0.001"), table_path=table).collect()
    merged = tables.current_last_author(spark, data_dir("odd"), table_path=table).collect()
    keys_small = {(r.page_id, r.category) for r in small}
    keys_merged = {(r.page_id, r.category) for r in merged}
    assert keys_small <= keys_merged
    assert all(r.rev_id >= 0 for r in merged)


def test_edit_line_rejects_quarantine(spark, tmp_dir):
    path = data_dir("odd")
    quarantine = os.path.join(tmp_dir, "quarantine")
    summary = tables.edit_line_rejects(spark, path, quarantine_path=quarantine)
    kept = spark.read.parquet(quarantine)
    assert kept.count() == sum(r.num_lines for r in summary.collect())
    assert kept.where("num_fields >= 5").count() == 0


def test_rebuilt_membership_replaces_previous_table(spark, tmp_dir):
    path = data_dir("sf0.001")
    out = os.path.join(tmp_dir, "membership")
    once = tables.rebuild_category_membership(spark, path, table_path=out).count()
    twice = tables.rebuild_category_membership(spark, path, table_path=out).count()
    assert once == twice > 0


def test_report_write_error_fails_the_job(spark, tmp_dir):
    path = os.path.join(tmp_dir, "r")
    df = spark.createDataFrame([("A", 1)], "category string, num_pages long")
    reports.leaf_report(spark, df, path)
    with pytest.raises(PySparkException):
        reports.leaf_report(spark, df, path, mode="error")


def test_author_report_rows_by_author_then_rank(spark, tmp_dir):
    fx.lastauthor(spark).createOrReplaceTempView("fixture_lastauthor")
    out = os.path.join(tmp_dir, "FirstQueryResults")
    reports.run_top_categories_per_author(spark, out, table="fixture_lastauthor")
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            body = fh.read().splitlines()
        assert body[0] == "Autore\tCategoria\tNum modifiche"
        lines += [line.split("\t") for line in body[1:]]
    assert [(a, c, int(n)) for a, c, n in lines] == [
        ("Anna", "Storia", 1),
        ("anna", "Storia", 4), ("anna", "Arte", 3), ("anna", "Fisica", 2), ("anna", "Musica", 2), ("anna", "Cinema", 1),
        ("bruno", "Città_d'Italia", 2), ("bruno", "Storia", 1),
    ]


def test_subcat_edges_written_as_table(spark, tmp_dir):
    path = data_dir("sf0.001")
    out = os.path.join(tmp_dir, "edges")
    rows = tables.subcat_edges(spark, path, table_path=out).collect()
    t = WikiTables(spark, path)
    assert len(rows) == t.categorylinks.where("cl_type = 'subcat'").join(
        t.page.selectExpr("page_id AS cl_from"), "cl_from"
    ).count()
