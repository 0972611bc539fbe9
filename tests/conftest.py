"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the exports (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

WIKI_TABLES = ("page", "category", "categorylinks", "categoryrebuilt", "lastauthor", "edit_lines")


def data_dir(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} does not exist")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="wikilens-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("wikilens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        # A non-UTC session zone checks that calendar buckets are taken in UTC.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="wikilens-case-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the wiki tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in (*WIKI_TABLES, "page_props", "lastauthor_previous", "categoryimport"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def normalize(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list | tuple):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        import datetime

        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in df.collect()]


def sort_key(row):
    return tuple((v is None, str(type(v)), v) for v in row)


def same_rows(actual, expected) -> bool:
    a = sorted((tuple(normalize(v) for v in r) for r in actual), key=sort_key)
    b = sorted((tuple(normalize(v) for v in r) for r in expected), key=sort_key)
    return a == b
