"""The six wiki inputs and how jobs reach them.

Jobs read tables from the session catalog by name, as a warehouse job would.
``register_parquet_tables`` exposes a folder of ``<name>.parquet`` exports as
temp views (optionally under a prefix, so they shadow no catalog table), and
``WikiTables`` reads them directly when no catalog is wanted.
Scans stay lazy so Catalyst prunes columns and pushes filters into parquet.
"""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WIKI_TABLES = ("page", "category", "categorylinks", "categoryrebuilt", "lastauthor", "edit_lines")

# Columns the ranking jobs read by position: (table, 0-based ordinal, name, type).
# A table whose layout moved would silently feed the wrong column, so
# validate_positional_columns checks these before anything runs.
POSITIONAL_COLUMNS = (
    ("lastauthor", 2, "category", T.StringType()),
    ("lastauthor", 4, "author", T.StringType()),
    ("category", 1, "cat_title", T.StringType()),
    ("category", 2, "cat_pages", T.IntegerType()),
    ("categoryrebuilt", 1, "page_title", T.StringType()),
    ("categoryrebuilt", 2, "category", T.StringType()),
)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table (or temp view) by possibly qualified name."""
    return spark.table(name)


def register_parquet_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = WIKI_TABLES, prefix: str = ""
) -> dict[str, str]:
    """Expose ``<data_dir>/<name>.parquet`` as temp views named ``<prefix><name>``.

    Returns the view name of each table.
    """
    views = {}
    for name in names:
        view = f"{prefix}{name}"
        spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet")).createOrReplaceTempView(view)
        views[name] = view
    return views


def export_view_prefix(data_dir: str) -> str:
    """A view-name prefix unique to an export folder, so its views shadow no catalog table."""
    return "wikilens_" + hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10] + "_"


class WikiTables:
    """Lazy readers for the wiki tables stored as ``<name>.parquet`` in one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return posixpath.join(self.data_dir, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def page(self) -> DataFrame:
        return self.read("page")

    @property
    def category(self) -> DataFrame:
        return self.read("category")

    @property
    def categorylinks(self) -> DataFrame:
        return self.read("categorylinks")

    @property
    def categoryrebuilt(self) -> DataFrame:
        return self.read("categoryrebuilt")

    @property
    def lastauthor(self) -> DataFrame:
        return self.read("lastauthor")

    @property
    def edit_lines(self) -> DataFrame:
        return self.read("edit_lines")


def validate_positional_columns(tables: dict[str, DataFrame]) -> None:
    """Fail when a column that is read by position is missing or has another type.

    Only the schema is inspected; no data is read.
    """
    problems = []
    for table, ordinal, name, dtype in POSITIONAL_COLUMNS:
        if table not in tables:
            continue
        fields = tables[table].schema.fields
        if ordinal >= len(fields):
            problems.append(f"{table}: no column at position {ordinal} (expected {name})")
            continue
        field = fields[ordinal]
        if field.name != name or field.dataType != dtype:
            problems.append(
                f"{table}: position {ordinal} is {field.name} {field.dataType.simpleString()}, "
                f"expected {name} {dtype.simpleString()}"
            )
    if problems:
        raise ValueError("input schema check failed: " + "; ".join(problems))


def project_by_position(df: DataFrame, positions: Iterable[int], names: Iterable[str]) -> DataFrame:
    """Select columns by 0-based ordinal and give them names."""
    cols = df.columns
    return df.select(*[F.col(cols[i]).alias(n) for i, n in zip(positions, names, strict=True)])
