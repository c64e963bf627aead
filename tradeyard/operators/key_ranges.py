"""Gap detection and balanced range splitting for a unique integer key."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit

from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import column
from tradeyard.functions.sketches import approx_quantiles
from tradeyard.operators.chunks import find_range_index
from tradeyard.operators.ordered import running_last, with_running_aggregates


def find_key_gaps(df: DataFrame, key: str) -> DataFrame:
    """Return each range of missing integers between the minimum and maximum key."""
    keys_df = df.select(column(key).alias("key"))
    lagged_df = with_running_aggregates(
        keys_df, ["key"], {"previous": running_last(col("key"), inclusive=False)}
    )
    gap_start = col("previous") + 1
    gap_end = col("key") - 1
    return lagged_df.filter(gap_start < col("key")).select(
        gap_start.alias("first_missing"),
        gap_end.alias("last_missing"),
        (gap_end - gap_start + 1).alias("missing_count"),
    )


def compute_balanced_key_ranges(df: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """Split the key into consecutive, non-empty ranges with approximately equal row counts.

    Boundaries come from a quantile sketch and exact counts from a second scan, so no sort is
    needed. An input with fewer than ``num_ranges`` rows gets one range per row.
    """
    if num_ranges < 1:
        raise InvalidRequest("there must be at least one range")
    keys_df = df.select(column(key).cast("bigint").alias("key"))
    probabilities = [i / num_ranges for i in range(1, num_ranges + 1)]
    range_ends = sorted(
        set(keys_df.agg(approx_quantiles(col("key"), probabilities)).first()[0] or [])
    )
    range_starts = [end + 1 for end in range_ends[:-1]]
    boundaries = from_json(lit(json.dumps(range_starts)), "array<bigint>")
    return keys_df.groupBy(
        find_range_index(col("key"), boundaries, len(range_starts)).alias("range_no")
    ).agg(
        F.min("key").alias("first_id"),
        F.max("key").alias("last_id"),
        count("*").alias("row_count"),
    )
