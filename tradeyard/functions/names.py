"""Quoting for identifiers and literals that come from files, configuration or data."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tradeyard.errors import InvalidRequest


def quoted(name: str) -> str:
    """Quote a single identifier so that dots, hyphens and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_table_name(name: str) -> str:
    """Quote a table name of the form ``table`` or ``database.table``."""
    return ".".join(quoted(part) for part in name.split("."))


def sanitize_name(name: str) -> str:
    """Normalize a folder or table name to a lowercase identifier that every catalog accepts."""
    return re.sub(r"[^a-z0-9]", "_", name.lower())


def sql_text(value: str | None) -> str:
    """Format a string as an escaped Spark SQL literal."""
    if value is None:
        return "NULL"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not used in any of ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def require_columns(df: DataFrame, col_names: Iterable[str]) -> None:
    """Raise ``InvalidRequest`` if any of ``col_names`` is missing from ``df``."""
    available = df.columns
    if missing := [name for name in col_names if name not in available]:
        raise InvalidRequest(f"unknown columns {missing}; the input has {available}")
