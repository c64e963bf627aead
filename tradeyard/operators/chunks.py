"""Range partitioning of ordered data into contiguous chunks of similar size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    collect_list,
    from_json,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from tradeyard.functions.names import column

CHUNK_COLUMN = "_chunk"

ROWS_PER_CHUNK = 1_000_000
# Past this limit chunks grow instead, keeping the boundary array small enough to embed in a plan.
MAX_CHUNKS = 65_536
_CHUNKS_PER_CORE = 2
_SAMPLES_PER_CHUNK = 20


def build_sort_key(order_by: Sequence[str]) -> Column:
    """Return a single column with the same ascending sort order as the ``order_by`` columns."""
    return column(order_by[0]) if len(order_by) == 1 else struct(*map(column, order_by))


def with_chunk_id(
    df: DataFrame, order_by: Sequence[str], num_chunks: int | None = None
) -> tuple[DataFrame, int]:
    """Add ``CHUNK_COLUMN``, non-decreasing in ``order_by``, and also return the chunk count.

    Range boundaries are sampled, so sparse or clustered keys do not unbalance the chunks. The
    boundaries are embedded in the plan as literals, so unlike a partition ID, a row's chunk ID is
    stable across query branches and task retries.
    """
    sort_key = build_sort_key(order_by)
    boundaries, num_boundaries = _sample_range_boundaries(
        df.select(sort_key.alias("key")), num_chunks
    )
    return (
        df.withColumn(
            CHUNK_COLUMN, find_range_index(sort_key, boundaries, num_boundaries)
        ),
        num_boundaries + 1,
    )


def find_range_index(key: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Return the number of ``boundaries`` (a sorted constant array) less than or equal to ``key``.

    The binary search is implemented as a fold over halving step sizes. With one projection per
    step, the expression would triple in size at each step wherever the optimizer inlines it.
    """

    def advance(index: Column, step: Column) -> Column:
        return when(
            try_element_at(boundaries, index + step) <= key, index + step
        ).otherwise(index)

    steps = [1 << bit for bit in reversed(range(num_boundaries.bit_length()))]
    return aggregate(lit(steps).cast("array<int>"), lit(0), advance)


def _sample_range_boundaries(
    keys_df: DataFrame, num_chunks: int | None
) -> tuple[Column, int]:
    """Return a sorted constant array of range boundaries and its length."""
    row_count = keys_df.count()
    if num_chunks is None:
        num_cores = keys_df.sparkSession.sparkContext.defaultParallelism
        num_chunks = min(
            max(num_cores * _CHUNKS_PER_CORE, row_count // ROWS_PER_CHUNK), MAX_CHUNKS
        )
    fraction = min(1.0, num_chunks * _SAMPLES_PER_CHUNK / max(row_count, 1))
    sample_df = keys_df.sample(fraction, seed=0).agg(
        sort_array(collect_list("key")).alias("keys")
    )
    stride = greatest(ceil(size("keys") / num_chunks), lit(1))
    boundary_keys = F.filter(
        "keys", lambda _, index: (index > 0) & (index % stride == 0)
    )
    boundaries_json, num_boundaries = sample_df.select(
        to_json(boundary_keys), size(boundary_keys)
    ).first()
    boundaries = from_json(
        lit(boundaries_json), ArrayType(keys_df.schema["key"].dataType)
    )
    return sort_array(boundaries), num_boundaries
