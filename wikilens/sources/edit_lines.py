"""Raw last-editor lines: headerless, tab-separated, no quoting.

Each line is ``page_id, page_title, category, rev_id, author``. Fields are
split on every tab, kept verbatim (quotes, spaces and a trailing carriage
return included), and an empty field is an empty string. A line with fewer
than five fields cannot name an author; it is quarantined, not guessed at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_FIELDS = 5
TAB = "\t"


def scan_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one ``value`` row per line (no header, no parsing).

    Lines end at ``\n`` only, so a carriage return before it stays part of
    the last field, as the export wrote it.
    """
    return spark.read.option("lineSep", "\n").text(path)


def _fields(value: Column) -> Column:
    # limit -1 keeps trailing empty fields, so "a\tb\t" has three fields.
    return F.split(value, TAB, -1)


def edit_line_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``fields`` (the split line) and ``num_fields`` to each line."""
    fields = _fields(F.col(value_col))
    return lines.withColumn("fields", fields).withColumn("num_fields", F.size("fields"))


def parse_edit_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines with five or more fields as ``(author, category)``; shorter lines are dropped.

    Field 5 (1-based) is the author and field 3 the category. ``get`` returns
    NULL rather than failing under ANSI mode, but the length filter already
    guarantees both fields exist.
    """
    fields = _fields(F.col(value_col))
    return (
        lines.select(fields.alias("f"))
        .where(F.size("f") >= MIN_FIELDS)
        .select(F.get("f", 4).alias("author"), F.get("f", 2).alias("category"))
    )


def rejected_edit_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines with fewer than five fields, with their field count (one row per line)."""
    return (
        lines.select(F.col(value_col).alias("value"))
        .withColumn("num_fields", F.size(_fields(F.col("value"))).cast("int"))
        .where(F.col("num_fields") < MIN_FIELDS)
    )
