"""Benchmark the write and read performance of each storage layout on the real feed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from tradeyard.catalog.entries import unregister_table
from tradeyard.errors import InvalidRequest
from tradeyard.feeds.trades import to_typed_trades
from tradeyard.operators.checks import require_equal_counts
from tradeyard.plans.timings import run_timed
from tradeyard.runtime import filesystem
from tradeyard.runtime.workspace import new_work_folder, stored, make_unique_name
from tradeyard.sinks.buckets import create_bucketed_table
from tradeyard.sinks.files import write_parquet
from tradeyard.sources.parquet_files import read_parquet
from tradeyard.sources.tables import load_table

# Queries run against every layout: one benefits from partition pruning, the other from bucketing.
READ_BENCHMARKS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "read_one_currency": lambda trades: trades.filter(col("trade_ccy") == "EUR"),
    "sum_by_counterparty": lambda trades: trades.groupBy("counterparty_id").sum(
        "trade_amount"
    ),
}


class Timing(NamedTuple):
    """The duration of one write or read of a layout."""

    layout: str
    writers: int
    step: str
    seconds: float
    file_count: int
    row_count: int


def compare_layout_timings(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    writer_counts: Sequence[int] | None = None,
) -> DataFrame:
    """Benchmark each layout per writer count, append the timings to ``target`` and return its rows.

    Trades are cast and materialized up front so that only the layout is measured. Steps run
    sequentially to avoid resource contention. Writer counts default to half and all of the cores.
    """
    cores = spark.sparkContext.defaultParallelism
    writer_counts = sorted(set(writer_counts or (max(1, cores // 2), cores)))
    if writer_counts[0] < 1:
        raise InvalidRequest("a layout needs at least one writer")
    benchmark_dir = new_work_folder(spark, "layout_trials")
    try:
        with stored(
            to_typed_trades(load_table(spark, data_dir, "fx_trades")), "trades"
        ) as trades:
            timings = [
                timing._asdict()
                for num_writers in writer_counts
                for timing in _benchmark_layouts(
                    trades,
                    num_writers,
                    filesystem.join(benchmark_dir, str(num_writers)),
                )
            ]
    finally:
        filesystem.remove_work_folder(spark, benchmark_dir)
    timings_df = spark.createDataFrame(pa.Table.from_pylist(timings))
    return write_parquet(
        timings_df.withColumn("measured_at", current_timestamp()),
        target or new_work_folder(spark, "layout_timings"),
        mode="append",
    )


def _benchmark_layouts(
    trades: DataFrame, num_writers: int, output_dir: str
) -> Iterator[Timing]:
    spark = trades.sparkSession
    table = make_unique_name("layout_trial")
    partitioned_path = filesystem.join(output_dir, "partitioned")

    def flat(path: str) -> DataFrame:
        return write_parquet(trades, path, files=num_writers)

    def partitioned(path: str) -> DataFrame:
        # Every task writes to every partition, producing the small files that compaction merges.
        trades.repartition(num_writers).write.partitionBy("trade_ccy").parquet(path)
        return read_parquet(spark, path, trades.schema)

    def compacted(path: str) -> DataFrame:
        small_files_df = read_parquet(spark, partitioned_path, trades.schema)
        return write_parquet(small_files_df, path, partition_by=["trade_ccy"])

    def bucketed(path: str) -> DataFrame:
        return create_bucketed_table(
            trades, table, path, buckets=num_writers, bucket_by="counterparty_id"
        )

    row_count = trades.count()
    try:
        for write_layout in (flat, partitioned, compacted, bucketed):
            name = write_layout.__name__
            written_df, seconds = run_timed(
                partial(write_layout, filesystem.join(output_dir, name))
            )
            require_equal_counts(
                row_count, written_df.count(), f"trades and rows of layout {name}"
            )
            counts = len(written_df.inputFiles()), row_count
            yield Timing(name, num_writers, "write", seconds, *counts)
            for step, query in READ_BENCHMARKS.items():
                _, seconds = run_timed(
                    query(written_df).write.format("noop").mode("overwrite").save
                )
                yield Timing(name, num_writers, step, seconds, *counts)
    finally:
        unregister_table(spark, table)
