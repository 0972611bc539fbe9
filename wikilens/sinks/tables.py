"""Derived tables written as parquet, replacing the previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a parquet table at ``path`` in one commit."""
    df.write.mode(mode).parquet(path)
