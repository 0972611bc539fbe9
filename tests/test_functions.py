"""Column functions: IP detection, normalisation and UTC calendar buckets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wikilens.functions.text import is_ip_address, normalize_author_name, normalize_category_title
from wikilens.functions.time import utc_date, utc_month
from wikilens.plans import audits, authors

# Addresses made up for the test, mostly from the documentation ranges.
IPS = [
    "192.0.2.1", "255.255.255.255", "0.0.0.0", "2001:DB8:0:D86E:0:0:0:32D", "2001:db8::1", "::1", "::",
    "fe80::", "1:2:3:4:5:6:7:8", "1::8", "::ffff:192.0.2.128", "64:ff9b::192.0.2.33", "1:2:3:4:5:6:1.2.3.4",
]
NOT_IPS = [
    "256.1.1.1", "1.2.3", "1.2.3.4.5", "01.2.3.4", " 192.0.2.1", "192.0.2.1 ", "1:2:3:4:5:6:7:8:9", "1::2::3",
    "12345::", "gggg::", "Anna", "", "1.2.3.4/24", ":1:2", "1:2:3:4:5:6:7::8:9",
]


def test_ip_detection(spark):
    df = spark.createDataFrame([(v, True) for v in IPS] + [(v, False) for v in NOT_IPS] + [(None, False)], "a string, want boolean")
    wrong = df.where(is_ip_address(F.col("a")) != F.col("want")).collect()
    assert wrong == []


def test_author_normalisation(spark):
    # Made-up author spellings: composed vs decomposed accent, case, surrounding spaces.
    df = spark.createDataFrame([("Niccolò",), ("Niccolò",), (" niccolò ",), ("Other",), ("",)], "author string")
    got = {r[0] for r in df.select(normalize_author_name("author")).collect()}
    assert got == {"niccolò", "other", ""}


def test_category_normalisation(spark):
    df = spark.createDataFrame([("città d'Italia ",), ("Città_d'Italia",), ("Città d'Italia",)], "t string")
    got = {r[0] for r in df.select(normalize_category_title("t")).collect()}
    assert got == {"Città_d'Italia"}


def test_name_variants_groups(spark):
    rows = [(i, "P", "C", i, a) for i, a in enumerate(["Bob", "bob", "Bob ", "Alice", "Bob", None])]
    df = spark.createDataFrame(rows, "page_id BIGINT, page_title STRING, category STRING, rev_id BIGINT, author STRING")
    got = [tuple(r) for r in authors.author_name_variants(df).collect()]
    assert got == [("bob", ["Bob", "Bob ", "bob"])]


def test_title_variants_across_tables(spark):
    category = spark.createDataFrame([("Storia",)], "cat_title string")
    links = spark.createDataFrame([("storia",), ("Storia ",), (None,)], "cl_to string")
    members = spark.createDataFrame([("Storia",), ("Arte",)], "category string")
    got = [tuple(r) for r in audits.category_title_variants(category, links, members).collect()]
    assert got == [("Storia", ["Storia", "Storia ", "storia"])]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_utc_buckets_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        t = dt.datetime(2021, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
        row = spark.createDataFrame([(t,)], "ts timestamp").select(
            utc_month(F.col("ts")).alias("m"), utc_date(F.col("ts")).alias("d")
        ).first()
        assert row.m == "2021-01" and row.d == dt.date(2021, 1, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_null_audit_rejects_moved_columns(spark):
    bad = spark.createDataFrame([(1, "t", 3, "x", "c")], "page_id long, page_title string, rev_id long, category string, author string")
    with pytest.raises(ValueError, match="lastauthor"):
        audits.input_null_audit({"lastauthor": bad})


def test_cluster_settings_scale_partitions():
    from wikilens.session import cluster_settings

    small = cluster_settings(10 * 1024**2, total_cores=8)
    big = cluster_settings(100 * 1024**4, total_cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, folder=None):
        self.master = master
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = path.rstrip("/") + "/context-id"


class _Session:
    def __init__(self, conf_value, master, folder=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(master, folder)


def test_checkpoint_root_rules():
    from wikilens.config import checkpoint_root

    assert checkpoint_root(_Session("hdfs:///shared/wl/", "yarn")) == "hdfs:///shared/wl"
    assert checkpoint_root(_Session(None, "yarn", "hdfs:///ck/abc")) == "hdfs:///ck"
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(None, "yarn"))
    local = _Session(None, "local[4]")
    root = checkpoint_root(local)
    assert local.sparkContext.getCheckpointDir().startswith(root) and checkpoint_root(local) == root
