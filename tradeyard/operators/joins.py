"""Joins between a large, potentially skewed input and a lookup table with one row per key.

Adaptive query execution (AQE) detects skewed partitions by compressed size. Repetitive rows
compress so well that AQE misses them, so this module detects hot keys by row count and salts them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from tradeyard.functions.names import column, unique_column_name
from tradeyard.runtime.session import (
    is_small_enough_to_broadcast,
    get_shuffle_partitions,
)

# Counting keys by hash bucket bounds the data collected to the driver and keeps the raw keys,
# which may be PII, on the executors.
_NUM_BUCKETS = 65_536
_SAMPLE_FRACTION = 0.01
# A hot key's target split size is this fraction of a task's rows, but at least MIN_ROWS_PER_SPLIT.
_SPLIT_FRACTION = 0.25
MIN_ROWS_PER_SPLIT = 10_000


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting hot keys to avoid skewed tasks.

    If Spark estimates ``lookup_df`` to be within the broadcast threshold, this is a plain join.
    Otherwise an extra scan of the join keys detects hot keys. Their rows are distributed across
    several tasks, and the matching lookup row is replicated to each one.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        keys_like: A DataFrame with the same join keys as ``df`` that is cheaper to scan.
    """
    on = [on] if isinstance(on, str) else list(on)
    if is_small_enough_to_broadcast(lookup_df):
        return df.join(lookup_df, on, how)
    bucket = _hash_bucket(on)
    salt_counts = _compute_salt_counts(df if keys_like is None else keys_like, bucket)
    if not salt_counts:
        return df.join(lookup_df, on, how)

    salt_count_map = from_json(lit(json.dumps(salt_counts)), "map<string, int>").cast(
        "map<bigint, int>"
    )
    num_salts = coalesce(try_element_at(salt_count_map, bucket), lit(1))
    salt_col = unique_column_name("salt", df, lookup_df)
    # Unlike a random salt, the partition ID is stable across task retries.
    salted_df = df.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, salt_col], how).drop(salt_col)


def prefilter_by_broadcast(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` if it can be broadcast; otherwise return ``df`` unchanged.

    This is a shuffle-free optimization for an aggregation that is later joined to ``keys_df``.
    """
    if not is_small_enough_to_broadcast(keys_df):
        return df
    return df.join(keys_df, on if isinstance(on, str) else list(on), "left_semi")


def build_hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching hot keys and their hash collisions, or ``None`` if no skew."""
    salt_counts = _compute_salt_counts(df, _hash_bucket(keys))
    return _hash_bucket(keys).isin(*salt_counts) if salt_counts else None


def _hash_bucket(keys: Sequence[str]) -> Column:
    # Cast to string so both join sides hash a key to the same bucket, even if one has a wider type.
    return pmod(
        xxhash64(*[column(name).cast("string") for name in keys]), lit(_NUM_BUCKETS)
    )


def _compute_salt_counts(df: DataFrame, bucket: Column) -> dict[int, int]:
    """Return the number of salt values for each bucket that needs more than one."""
    sample_df = df.select(bucket.alias("bucket")).sample(_SAMPLE_FRACTION, seed=0)
    bucket_counts = dict(sample_df.groupBy("bucket").count().collect())
    samples_per_task = sum(bucket_counts.values()) / get_shuffle_partitions(
        df.sparkSession
    )
    split_size = max(
        samples_per_task * _SPLIT_FRACTION, MIN_ROWS_PER_SPLIT * _SAMPLE_FRACTION
    )
    return {
        bucket_id: math.ceil(count / split_size)
        for bucket_id, count in bucket_counts.items()
        if count > split_size
    }
