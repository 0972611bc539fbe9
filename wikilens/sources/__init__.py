"""Readers for the wiki tables: catalog tables, parquet folders and raw text lines."""

from wikilens.sources.tables import (
    WIKI_TABLES,
    WikiTables,
    register_parquet_tables,
    scan_table,
    validate_positional_columns,
)
from wikilens.sources.edit_lines import edit_line_fields, parse_edit_lines, scan_tsv

__all__ = [
    "WIKI_TABLES",
    "WikiTables",
    "edit_line_fields",
    "parse_edit_lines",
    "register_parquet_tables",
    "scan_table",
    "scan_tsv",
    "validate_positional_columns",
]
