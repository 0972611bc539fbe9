"""Validation reports: NULL audit, spelling variants and rejected raw lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikilens.functions.text import normalize_category_title
from wikilens.sources.edit_lines import rejected_edit_lines
from wikilens.sources.tables import validate_positional_columns

AUDITED_TABLES = ("page", "category", "categorylinks", "categoryrebuilt", "lastauthor")


def input_null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NULLs of every column of every table, one scan per table.

    Fails first if a column that the ranking jobs read by position is missing
    or has another type. Each table is read once: all its NULL counts are one
    aggregate, then unpivoted into rows.
    """
    validate_positional_columns(tables)
    parts = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("__rows")] + [
            F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"__n{i}") for i, c in enumerate(cols)
        ]
        stacked = F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("num_nulls"))
                    for i, c in enumerate(cols)
                ]
            )
        )
        parts.append(
            df.agg(*aggs).select(F.lit(name).alias("table_name"), F.col("__rows").alias("num_rows"), stacked.alias("c"))
        )
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", F.col("c.column_name").alias("column_name"), "num_rows", F.col("c.num_nulls").alias("num_nulls")
    )


def category_title_variants(category: DataFrame, links: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct title spellings that meet after normalisation, grouped.

    Spellings are de-duplicated across the three tables before the Python
    normalisation step, so each runs once per distinct title.
    """
    spellings = (
        category.select(F.col("cat_title").alias("spelling"))
        .unionAll(links.select(F.col("cl_to").alias("spelling")))
        .unionAll(members.select(F.col("category").alias("spelling")))
        .where(F.col("spelling").isNotNull())
        .distinct()
    )
    return (
        spellings.withColumn("normalized", normalize_category_title(F.col("spelling")))
        .groupBy("normalized")
        .agg(F.sort_array(F.collect_list("spelling")).alias("variants"))
        .where(F.size("variants") >= 2)
    )


def edit_line_rejects(lines: DataFrame) -> DataFrame:
    """Distinct raw lines with fewer than five fields, their field count and frequency."""
    return rejected_edit_lines(lines).groupBy("value", "num_fields").agg(F.count(F.lit(1)).alias("num_lines"))


EDIT_LINE_REJECTS_SQL = """
SELECT value, CAST(len(string_split(value, chr(9))) AS INTEGER) AS num_fields, COUNT(*) AS num_lines
FROM edit_lines
WHERE len(string_split(value, chr(9))) < 5
GROUP BY value
"""


# Column names of the audited exports, in table order; used to state the audit in SQL.
AUDITED_COLUMNS = {
    "page": ["page_id", "page_title", "page_namespace", "page_is_redirect", "page_len", "page_touched"],
    "category": ["cat_id", "cat_title", "cat_pages", "cat_subcats", "cat_files"],
    "categorylinks": ["cl_from", "cl_to", "cl_type", "cl_sortkey", "cl_timestamp"],
    "categoryrebuilt": ["page_id", "page_title", "category"],
    "lastauthor": ["page_id", "page_title", "category", "rev_id", "author", "rev_timestamp"],
}

INPUT_NULL_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, COUNT(*) AS num_rows, "
    f"COUNT(*) - COUNT({col}) AS num_nulls FROM {table}"
    for table, cols in AUDITED_COLUMNS.items()
    for col in cols
)

CATEGORY_TITLE_VARIANTS_SQL = """
WITH s AS (SELECT cat_title AS t FROM category UNION SELECT cl_to FROM categorylinks
           UNION SELECT category FROM categoryrebuilt),
     n AS (SELECT t, replace(trim(nfc_normalize(t),
                  chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160)), ' ', '_') AS u
           FROM s WHERE t IS NOT NULL)
SELECT upper(left(u, 1)) || substr(u, 2) AS normalized, LIST(t ORDER BY t) AS variants
FROM n GROUP BY 1 HAVING COUNT(*) >= 2
"""
