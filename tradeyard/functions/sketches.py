"""Sketch-based approximate aggregates with fixed-size state, regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
)

# Exact up to this many values; beyond that, the rank error is about 0.02% of the value count.
_QUANTILE_SKETCH_SIZE = 16_384
# 2**14 registers give a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14


def coalesce_for_sketches(df: DataFrame) -> DataFrame:
    """Coalesce the input to at most two partitions per core, without a shuffle.

    Every task sends its sketches to the task that merges them, so the partition count should scale
    with cluster size rather than data volume.
    """
    return df.coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)


def approx_quantiles(integer_col: Column, probabilities: Sequence[float]) -> Column:
    """Return an array with an input value for each quantile, or null if there are no values.

    Unlike ``percentile_approx``, this does not convert to double, so large values stay exact.
    """
    sketch = kll_sketch_agg_bigint(integer_col, _QUANTILE_SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit([float(p) for p in probabilities])
    )
    return when(count(integer_col) > 0, quantiles)


def approx_distinct_count(*cols: Column) -> Column:
    """Estimate the number of distinct combinations of ``cols``, counting null as a value."""
    # Hash each column first so that ("a", null) and (null, "a") do not collide.
    row_hash = xxhash64(*map(xxhash64, cols))
    return hll_sketch_estimate(hll_sketch_agg(row_hash, _DISTINCT_SKETCH_BITS))
