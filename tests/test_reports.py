"""Raw text input and tab-separated reports."""

from __future__ import annotations

import glob
import os

from pyspark.sql import types as T

from wikilens.jobs import reports
from wikilens.sinks.report import read_report, write_report
from wikilens.sources.edit_lines import parse_edit_lines


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_parse_edit_lines(spark):
    # Made-up raw lines: complete, trailing empty author, too short, blank, extra field, CR at end.
    got = parse_edit_lines(
        lines(spark, ["1\tP1\tStoria\t1\tanna", "1\tP1\tStoria\t1\t", "1\tP1", "", "2\tP2\tArte\t2\tbo\textra", "3\tP\tX\t3\tc\r"])
    ).collect()
    assert [tuple(r) for r in got] == [("anna", "Storia"), ("", "Storia"), ("bo", "Arte"), ("c\r", "X")]


def test_text_job_drops_short_lines(spark, tmp_dir):
    df = lines(spark, ["1\tP1\tStoria\t1\tanna", "1\tP1", "2\tP2\tStoria\t2\tanna", "3\tP3\tArte\t3\tanna"])
    got = reports.run_top_categories_per_author_from_text(spark, df, os.path.join(tmp_dir, "r")).collect()
    assert sorted(tuple(r) for r in got) == [("anna", "Arte", 1), ("anna", "Storia", 2)]


def read_lines(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8", newline="") as fh:
            out.append(fh.read())
    return out


SCHEMA = T.StructType([T.StructField("category", T.StringType()), T.StructField("num_pages", T.LongType())])


def test_report_header_and_order(spark, tmp_dir):
    df = spark.createDataFrame([("Fisica", 6), ("Chimica", 4), ("Musei", 2)], SCHEMA)
    path = os.path.join(tmp_dir, "SecondQueryResultsAdv")
    back = reports.leaf_report(spark, df, path)
    assert read_lines(path) == ["Category\tNumOfPages\nFisica\t6\nChimica\t4\nMusei\t2\n"]
    assert [tuple(r) for r in back.collect()] == [("Fisica", 6), ("Chimica", 4), ("Musei", 2)]


def test_empty_report_has_header(spark, tmp_dir):
    path = os.path.join(tmp_dir, "empty")
    write_report(spark.createDataFrame([], SCHEMA), path, ("Category", "NumOfPages"))
    assert "".join(read_lines(path)) == "Category\tNumOfPages\n"


def test_append_repeats_rows_and_headers(spark, tmp_dir):
    df = spark.createDataFrame([("A", 1)], SCHEMA).coalesce(1)
    path = os.path.join(tmp_dir, "appended")
    write_report(df, path, ("Category", "NumOfPages"), mode="append")
    write_report(df, path, ("Category", "NumOfPages"), mode="append")
    parts = read_lines(path)
    assert len(parts) == 2 and all(p == "Category\tNumOfPages\nA\t1\n" for p in parts)
    assert read_report(spark, path, SCHEMA).count() == 2


def test_overwrite_rerun_gives_same_report(spark, tmp_dir):
    df = spark.createDataFrame([("A", 1), ("B", 2)], SCHEMA)
    path = os.path.join(tmp_dir, "again")
    reports.leaf_report(spark, df, path)
    first = read_lines(path)
    reports.leaf_report(spark, df, path)
    assert read_lines(path) == first


def test_awkward_values_round_trip(spark, tmp_dir):
    values = ["trailing ", " leading", "tab\there", 'quote"inside', "new\nline", "cr\r", "", "plain"]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], SCHEMA)
    path = os.path.join(tmp_dir, "awkward")
    write_report(df, path, ("Category", "NumOfPages"))
    back = sorted(tuple(r) for r in read_report(spark, path, SCHEMA).collect())
    assert back == sorted((v, i) for i, v in enumerate(values))


def test_text_files_keep_carriage_returns(spark, tmp_dir):
    # Made-up raw export: CRLF endings, a blank line, a short line and a tab inside a title.
    path = os.path.join(tmp_dir, "edits.tsv")
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("1\tP1\tStoria\t1\tanna\r\n\n2\tP2\n3\tP\t3\tArte\t3\tbo\n4\tP4\tStoria\t4\tanna\r\n")
    out = os.path.join(tmp_dir, "report")
    got = reports.top_categories_per_author_from_text_files(spark, path, out).collect()
    assert sorted(tuple(r) for r in got) == [("3", "3", 1), ("anna\r", "Storia", 2)]
