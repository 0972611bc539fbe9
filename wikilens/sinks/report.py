"""Tab-separated reports: a header line, then one line per row.

A report is a folder of part files written in one ``DataFrameWriter`` commit
to a shared path, each part with its own header. Sort the rows just before
writing; a range-partitioned sort keeps the parts in order. Fields holding a
tab, quote, newline or carriage return are quoted, surrounding spaces are
kept, and a NULL is written as U+FFFF, which is no character and so no value's
text. Write errors fail the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARK = "\uffff"

_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def format_report_line(*cols: str) -> F.Column:
    """Fields joined by tabs, the line format of a report (NULLs must be handled first)."""
    return F.concat_ws("\t", *[F.col(c).cast("string") for c in cols])


def write_report(df: DataFrame, path: str, header: Sequence[str], mode: str = "overwrite") -> None:
    """Write ``df`` as a tab-separated report whose header is ``header``.

    ``mode`` is a Spark save mode: ``overwrite`` replaces the report,
    ``append`` adds part files (each with a header), ``error`` refuses an
    existing path.
    """
    if len(header) != len(df.columns):
        raise ValueError(f"header has {len(header)} names for {len(df.columns)} columns")
    (
        df.toDF(*header)
        .write.mode(mode)
        .options(**_OPTIONS)
        .option("emptyValue", '""')
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by ``write_report`` back with the given schema."""
    return (
        spark.read.schema(schema)
        .options(**_OPTIONS)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "true")
        .csv(path)
    )
