"""Column cleaning, row ID generation and load metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, uuid

from tradeyard.functions.dates import day_first_timestamp
from tradeyard.functions.names import column, require_columns
from tradeyard.functions.text import trim_to_null


def clean_columns(
    df: DataFrame,
    *,
    trim: Sequence[str] = (),
    codes: Sequence[str] = (),
    dates: Sequence[str] = (),
) -> DataFrame:
    """Clean the given string columns, preserving all other columns and the column order.

    Args:
        trim: Columns to strip of leading and trailing spaces.
        codes: Columns to trim, replacing empty strings with null.
        dates: Columns to parse from dd-MM-yyyy to midnight UTC. Invalid dates become null.
    """
    require_columns(df, [*trim, *codes, *dates])
    rules = ((trim, F.trim), (codes, trim_to_null), (dates, day_first_timestamp))
    return df.withColumns(
        {name: rule(column(name)) for names, rule in rules for name in names}
    )


def with_uuid(df: DataFrame, output_col: str) -> DataFrame:
    """Add a column with a random UUID for each row.

    Spark fixes the seed when the plan is built, so a retried task generates the same IDs as long
    as its row order is unchanged. Apply this to a file scan, before any shuffle.
    """
    return df.withColumn(output_col, uuid())


def with_load_metadata(df: DataFrame, source: str) -> DataFrame:
    """Add a constant ``load_source`` and a ``loaded_at`` timestamp shared by the whole load."""
    return df.withColumns(
        {"load_source": lit(source), "loaded_at": current_timestamp()}
    )
