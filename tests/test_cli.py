"""The command line runs reports from catalog tables and queries over export folders."""

from __future__ import annotations

import glob
import os

from tests.conftest import data_dir
from wikilens.__main__ import main
from wikilens.sources.tables import register_parquet_tables


def test_report_from_catalog(spark, tmp_dir):
    register_parquet_tables(spark, data_dir("sf0.001"), ["category"])
    assert main(["report", "stored-leaves", "--table", "category", "--out", tmp_dir]) == 0
    parts = glob.glob(os.path.join(tmp_dir, "SecondQueryResults", "part-*"))
    with open(parts[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "Category\tNumOfPages" and len(lines) == 6


def test_query_to_parquet(spark, tmp_dir):
    out = os.path.join(tmp_dir, "wanted")
    assert main(["query", "wanted_categories", "--data-dir", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["category", "num_links", "num_members"]


def test_text_report(spark, tmp_dir):
    text = os.path.join(tmp_dir, "edits.tsv")
    with open(text, "w", encoding="utf-8") as fh:
        fh.write("1\tP1\tStoria\t1\tanna\n2\tP2\n")
    assert main(["report", "authors-from-text", "--text", text, "--out", tmp_dir]) == 0
    parts = glob.glob(os.path.join(tmp_dir, "FirstQueryResults", "part-*"))
    body = ""
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            body += fh.read()
    assert "Autore\tCategoria\tNum modifiche\n" in body and "anna\tStoria\t1\n" in body


def test_query_names_resolve_to_entry_points():
    from wikilens.__main__ import find_query
    from wikilens.jobs import operations

    for name in ("scan_table", "scan_tsv", "write_report", "project_by_position"):
        assert find_query(name) is getattr(operations, name) and find_query(name).__module__ == operations.__name__
