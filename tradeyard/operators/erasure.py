"""Row deletion by key. Keys are PII, so they stay in DataFrames and out of query plans and logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import column, require_columns
from tradeyard.operators.joins import skew_aware_join, prefilter_by_broadcast

_JOIN_KEY = "_key"


def drop_matching_keys(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose ``key`` has an exact match in ``keys_df``. Null and empty keys never match."""
    return skew_aware_join(
        _with_join_key(df, key),
        _get_distinct_valid_keys(keys_df),
        _JOIN_KEY,
        "left_anti",
    ).drop(_JOIN_KEY)


def count_matches_per_key(
    df: DataFrame, key: str, keys_df: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Count the rows matching each key in ``keys_df``, grouped by the ``per`` columns.

    An unmatched key produces one row with a null count. Key values are omitted from the result.
    """
    valid_keys_df = _get_distinct_valid_keys(keys_df)
    candidates_df = prefilter_by_broadcast(
        _with_join_key(df, key), valid_keys_df, _JOIN_KEY
    )
    counts_df = candidates_df.groupBy(_JOIN_KEY, *map(column, per)).agg(
        count("*").alias("rows")
    )
    return valid_keys_df.join(counts_df, _JOIN_KEY, "left").drop(_JOIN_KEY)


def count_matches(df: DataFrame, key: str, keys_df: DataFrame) -> tuple[int, int]:
    """Return the number of matched rows in ``df`` and of unmatched keys in ``keys_df``."""
    totals = F.sum("rows"), count_if(col("rows").isNull())
    matched_row_count, unmatched_key_count = (
        count_matches_per_key(df, key, keys_df).agg(*totals).first()
    )
    return matched_row_count or 0, unmatched_key_count


def _with_join_key(df: DataFrame, key: str) -> DataFrame:
    require_columns(df, [key])
    return df.withColumn(_JOIN_KEY, column(key))


def _get_distinct_valid_keys(keys_df: DataFrame) -> DataFrame:
    if len(keys_df.columns) != 1:
        raise InvalidRequest(f"a list of keys has one column, not {keys_df.columns}")
    return (
        keys_df.toDF(_JOIN_KEY).filter(col(_JOIN_KEY).cast("string") != "").distinct()
    )
