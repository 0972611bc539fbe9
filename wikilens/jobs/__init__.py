"""Entry points: each takes ``(spark, data_dir)``, reads the wiki tables stored
there as ``<name>.parquet``, runs one query and returns its DataFrame.

The three ranking reports read their inputs from the session catalog by table
name, as warehouse jobs do; their ``data_dir`` entry points register the parquet
exports under those names first.
"""
