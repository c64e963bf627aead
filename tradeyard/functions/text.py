"""String cleaning and normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    regexp_like,
    replace,
    trim,
)

from tradeyard.functions.names import column, quoted, sql_text

# Missing-value markers written by spreadsheets and dataframe tools; the pandas default NA values.
BLANK_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def folder_value(name: str) -> Column:
    """Return the named column as a partition value: cast to string, with empty strings as null."""
    return empty_to_null(column(name).cast("string"))


def trim_to_null(text: Column | str) -> Column:
    """Trim surrounding spaces (but not tabs) and return null if the result is empty."""
    return empty_to_null(trim(text))


def blank_to_null(name: str) -> Column:
    """Return the named column with null wherever it exactly matches one of ``BLANK_MARKERS``."""
    markers = ", ".join(map(sql_text, BLANK_MARKERS))
    return expr(f"CASE WHEN {quoted(name)} NOT IN ({markers}) THEN {quoted(name)} END")


def is_not_blank(text: Column | str) -> Column:
    """Return whether the string contains a non-whitespace character; false for null."""
    return coalesce(regexp_like(text, lit(r"\S")), lit(False))


def normalize_key(text: Column | str) -> Column:
    """Normalize a name or id for matching: lowercase, trimmed, and null if empty."""
    return trim_to_null(lower(text))


def normalize_key_loosely(text: Column | str) -> Column:
    """Lowercase the string and remove all spaces and hyphens."""
    return replace(replace(lower(text), lit("-")), lit(" "))
