"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

from tradeyard.functions.names import column, unique_column_name


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(col_name).cast("string")), lit(""))


def text_hash(col_name: str) -> Column:
    """Return a 16-byte content hash of a text column. Unlike an ID, it is never null or ambiguous."""
    return substring(unhex(sha2(sanitize_text(col_name), 256)), 1, 16)


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns of the same name.

    The struct goes through ``explode``, so it is evaluated once however its fields are used.
    """
    temp_col = unique_column_name("result", df)
    df = df.withColumn(temp_col, explode(array(struct_expr)))
    field_names = df.schema[temp_col].dataType.names
    return df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def filter_with_operator(
    df: DataFrame,
    input_cols: Sequence[str],
    filter_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``filter_func``, exposing only ``input_cols`` so it cannot overwrite other columns."""
    return filter_func(df.select(*input_cols, struct("*").alias("whole_row"))).select(
        "whole_row.*"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for an expression that references it multiple times."""
    return transform(array(value), lambda x: body(x))[0]
