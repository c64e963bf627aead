"""Order-dependent operators that scale to inputs and groups of any size.

A standard window function processes a whole group, or the whole input, in a single task. These
operators range-partition the data into chunks instead. Each chunk is aggregated into a summary
row, the summaries of preceding chunks are folded into a seed row, and each chunk is then scanned
independently from its seed. The input rows are shuffled only once.

The ``order_by`` columns must uniquely identify a row within its group, and a single-column sort
key must not be null. The input must be deterministic because it is evaluated more than once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    last,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tradeyard.functions.names import column, require_columns
from tradeyard.operators.chunks import CHUNK_COLUMN, build_sort_key, with_chunk_id

_IS_ROW = "_is_row"
_BLOCK_ROWS = 50_000


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A running aggregate that can resume from a partial aggregate of the preceding rows.

    Attributes:
        value: The expression to aggregate. Nulls must not affect the result.
        fold: The aggregate function, applied over a window.
        summarise: Reduces a chunk's unordered values and sort keys to a partial aggregate that
            ``fold`` consumes in place of the chunk's rows.
        partition_by: Columns that define independently aggregated groups.
        inclusive: Whether the current row's value is included.
    """

    value: Column
    fold: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]
    partition_by: tuple[str, ...]
    inclusive: bool


def running_sum(value: Column, partition_by: Sequence[str] = ()) -> RunningAggregate:
    """Define the cumulative sum of ``value``, including the current row."""
    return RunningAggregate(
        value, F.sum, lambda values, _: F.sum(values), tuple(partition_by), True
    )


def running_last(
    value: Column, partition_by: Sequence[str] = (), *, inclusive: bool = True
) -> RunningAggregate:
    """Define the running last non-null ``value``, including the current row if ``inclusive``."""
    return RunningAggregate(
        value,
        lambda values: last(values, ignorenulls=True),
        lambda values, sort_key: max_by(values, when(values.isNotNull(), sort_key)),
        tuple(partition_by),
        inclusive,
    )


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    num_chunks: int | None = None,
) -> DataFrame:
    """Add or replace one column for each running aggregate in ``aggregates``.

    Chunks map to partitions one-to-one and in order. Without grouping columns the result is
    therefore globally sorted, as are files written directly from it.
    """
    aggs_by_col = {f"_value_{i}": agg for i, agg in enumerate(aggregates.values())}
    chunked_df, chunk_count = with_chunk_id(df, order_by, num_chunks)
    chunked_df = chunked_df.withColumns(
        {_IS_ROW: lit(True)}
        | {value_col: agg.value for value_col, agg in aggs_by_col.items()}
    )
    seeded_df = chunked_df
    for partition_by in dict.fromkeys(agg.partition_by for agg in aggs_by_col.values()):
        group_aggs = {
            value_col: agg
            for value_col, agg in aggs_by_col.items()
            if agg.partition_by == partition_by
        }
        seeds_df = _build_seed_rows(chunked_df, order_by, partition_by, group_aggs)
        seeded_df = seeded_df.unionByName(seeds_df, allowMissingColumns=True)

    windows = {
        # Seed rows have a null _IS_ROW, so they sort before the data rows in their chunk.
        (partition_by, inclusive): Window.partitionBy(
            CHUNK_COLUMN, *map(column, partition_by)
        )
        .orderBy(_IS_ROW, *map(column, order_by))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        for partition_by, inclusive in {
            (agg.partition_by, agg.inclusive) for agg in aggs_by_col.values()
        }
    }
    output_cols = {
        name: agg.fold(col(value_col)).over(windows[agg.partition_by, agg.inclusive])
        for name, (value_col, agg) in zip(aggregates, aggs_by_col.items())
    }
    result_df = seeded_df.repartitionById(chunk_count, CHUNK_COLUMN).withColumns(
        output_cols
    )
    return result_df.filter(_IS_ROW).drop(CHUNK_COLUMN, _IS_ROW, *aggs_by_col)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str = "row_no",
    *,
    partition_by: Sequence[str] = (),
    start: int = 0,
    num_chunks: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers within each group, beginning at ``start``."""
    numbered_df = with_running_aggregates(
        df, order_by, {output_col: running_sum(lit(1), partition_by)}, num_chunks
    )
    return numbered_df.withColumn(output_col, column(output_col) + (start - 1))


def forward_fill(
    df: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
    *,
    partition_by: Sequence[str] = (),
    restart: Column | None = None,
    num_chunks: int | None = None,
) -> DataFrame:
    """Replace each null with the last preceding non-null value in the same column.

    Leading nulls stay null. Values propagate across the whole input, but the fill resets for each
    ``partition_by`` group and at each row where ``restart`` is true. By default, all columns not
    in ``order_by`` or ``partition_by`` are filled.
    """
    if columns is None:
        columns = [
            name for name in df.columns if name not in (*order_by, *partition_by)
        ]
    require_columns(df, [*order_by, *partition_by, *columns])
    if restart is None:
        fill_aggs = {name: running_last(column(name), partition_by) for name in columns}
        return with_running_aggregates(df, order_by, fill_aggs, num_chunks)

    # Wrapping in a struct lets a null in a restart row propagate like any other value.
    def wrap_in_struct(name: str) -> Column:
        return when(
            restart | column(name).isNotNull(), struct(column(name).alias("value"))
        )

    fill_aggs = {
        name: running_last(wrap_in_struct(name), partition_by) for name in columns
    }
    filled_df = with_running_aggregates(df, order_by, fill_aggs, num_chunks)
    return filled_df.withColumns({name: column(name)["value"] for name in columns})


def get_first_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows with their ``row_no``. Each task emits at most that many."""
    top_df = df.orderBy(*map(column, order_by)).limit(limit)
    collected_rows = collect_list(
        struct(build_sort_key(order_by), struct("*").alias("row"))
    )
    numbered_df = top_df.agg(sort_array(collected_rows)["row"].alias("rows")).select(
        posexplode("rows")
    )
    return numbered_df.select(col("pos").alias("row_no"), "col.*")


def get_rows_at_positions(
    df: DataFrame,
    order_by: Sequence[str],
    positions: Sequence[int],
    num_chunks: int | None = None,
) -> DataFrame:
    """Return the row at each zero-based position, with ``asked_position`` and ``row_no`` columns.

    Positions wrap around, so -1 is the last row. Only chunks that contain a requested row are
    shuffled and sorted.
    """
    chunked_df, _ = with_chunk_id(df, order_by, num_chunks)
    chunk_size = col("_size")
    chunk_start = col("_start")
    row_no = col("row_no")
    running_window = Window.orderBy(CHUNK_COLUMN)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunk_offsets_df = (
        chunked_df.groupBy(CHUNK_COLUMN)
        .agg(count("*").alias("_size"))
        .withColumn("_start", F.sum(chunk_size).over(running_window) - chunk_size)
        .withColumn("_total", F.sum(chunk_size).over(full_window))
    )
    requested_positions = lit(list(positions)).cast("array<bigint>")

    def get_positions_between(lower: Column, upper: Column) -> Column:
        return F.filter(
            requested_positions,
            lambda position: pmod(position, "_total").between(lower, upper),
        )

    # At most one chunk matches each position, which bounds the broadcast size.
    matching_chunks_df = chunk_offsets_df.filter(
        size(get_positions_between(chunk_start, chunk_start + chunk_size - 1)) > 0
    )
    chunk_row_no = row_number().over(
        Window.partitionBy(CHUNK_COLUMN).orderBy(*map(column, order_by))
    )
    numbered_df = chunked_df.join(
        broadcast(matching_chunks_df), CHUNK_COLUMN
    ).withColumn("row_no", chunk_start + chunk_row_no - 1)
    position = explode(get_positions_between(row_no, row_no)).alias("asked_position")
    return numbered_df.select(position, row_no, *map(column, df.columns))


def with_trailing_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    window_size: int,
    aggregates: Mapping[str, Column],
    *,
    partition_by: Sequence[str] = (),
    block_size: int = _BLOCK_ROWS,
) -> DataFrame:
    """Add aggregates over the ``window_size`` rows preceding each row in its group.

    Groups are split into blocks, and the last rows of each block are replicated into the next so
    that windows can span block boundaries.
    """
    block_size = max(block_size, window_size)
    numbered_df = with_row_number(df, order_by, "_position", partition_by=partition_by)
    primary_block = expr(f"_position div {block_size}")
    last_block = expr(f"(_position + {window_size}) div {block_size}")
    blocks_df = numbered_df.withColumn(
        "_block", explode(sequence(primary_block, last_block))
    )
    window = (
        Window.partitionBy("_block", *map(column, partition_by))
        .orderBy("_position")
        .rowsBetween(-window_size, -1)
    )
    result_df = blocks_df.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    return result_df.filter(col("_block") == primary_block).drop("_block", "_position")


def _build_seed_rows(
    chunked_df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    aggs_by_col: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one row per group and chunk, aggregating the group's rows in all preceding chunks."""
    sort_key = build_sort_key(order_by)
    group_cols = [column(name) for name in partition_by]
    summaries_df = chunked_df.groupBy(CHUNK_COLUMN, *group_cols).agg(
        *[
            agg.summarise(col(value_col), sort_key).alias(value_col)
            for value_col, agg in aggs_by_col.items()
        ]
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(CHUNK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return summaries_df.withColumns(
        {
            value_col: agg.fold(col(value_col)).over(preceding_window)
            for value_col, agg in aggs_by_col.items()
        }
    )
