"""Write trades to directories of CSV or JSON files, and read back daily partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tradeyard.errors import InvalidRequest
from tradeyard.feeds.trades import FOLDER_MAPPING, read_trade_files
from tradeyard.functions.casts import to_amount, to_long
from tradeyard.functions.names import require_columns
from tradeyard.operators.checks import RowCountObserver
from tradeyard.operators.cleaning import clean_columns
from tradeyard.operators.joins import skew_aware_join
from tradeyard.operators.mapping import apply_mapping
from tradeyard.operators.slices import repartition_evenly
from tradeyard.plans.transforms import (
    Frames,
    Transform,
    apply_transform,
    pick,
    unchanged,
)
from tradeyard.runtime import filesystem
from tradeyard.runtime.session import run_concurrently
from tradeyard.runtime.workspace import new_work_folder
from tradeyard.schemas import NUMBERED_LINE_SCHEMA, TRADE_FIELDS
from tradeyard.sinks.files import (
    file_part_number,
    write_csv,
    write_json_lines,
    write_parquet,
)
from tradeyard.sources.csv_files import read_csv, read_partitioned_csv
from tradeyard.sources.csv_format import MULTILINE_CSV, STANDARD_CSV, CsvFormat
from tradeyard.sources.json_files import read_lines
from tradeyard.sources.tables import load_table

DAILY_PARTITION_COLUMNS = ("trade_date", "ccy")


@dataclass(frozen=True)
class OutputFolder:
    """The target path and partition keys for one named output of a transform."""

    name: str
    target: str
    keys: Sequence[str] = ()


def trades_to_csv_folder(
    spark: SparkSession,
    source: str,
    target: str,
    files: int = 10,
    csv_format: CsvFormat = STANDARD_CSV,
    transform: Transform = unchanged,
) -> DataFrame:
    """Cast the trades, write evenly sized CSV files, verify the row count and return the output.

    ``transform`` receives the typed rows as "trades", and its first output is written instead.
    """
    filesystem.require_disjoint_paths(spark, source, target)
    observer = RowCountObserver(
        _load_typed_trades(spark, source, csv_format, transform)
    )
    write_csv(observer.rows, target, files=files)
    written_df = read_csv(
        spark, target, observer.rows.schema, csv_format.standardised()
    )
    observer.require(written_df.count(), "lines read and lines written")
    return written_df


def trades_to_folders(
    spark: SparkSession,
    source: str,
    target: str,
    keys: Sequence[str] = ("ccy",),
    csv_format: CsvFormat = STANDARD_CSV,
    transform: Transform = unchanged,
) -> DataFrame:
    """Cast the trades, write them partitioned by ``keys`` and return totals per partition.

    Keys are not normalized, so padded values and invalid dates get their own partitions.
    ``transform`` can change that: it receives the typed rows as "trades", and its first output,
    which must retain their numeric columns, is written instead. Totals are computed from the
    written files.
    """
    filesystem.require_disjoint_paths(spark, source, target)
    trades = _load_typed_trades(spark, source, csv_format, transform)
    write_csv(trades, target, partition_by=keys)
    return (
        read_partitioned_csv(spark, target, trades.schema, csv_format.standardised())
        .groupBy(*keys)
        .agg(
            count("*").alias("line_count"),
            F.sum("amount").alias("total_amount"),
            count("trader_id").alias("with_trader"),
            count("cpty_id").alias("with_cpty"),
        )
    )


def split_by_known_counterparty(inputs: Frames) -> Frames:
    """Join trades to their counterparty's region and split into "known" and "unknown" outputs."""
    trades = clean_columns(pick(inputs, "trades"), codes=["ccy"]).drop(
        "guid", "trader_id"
    )
    regions_df = pick(inputs, "counterparties").select(
        "cpty_id", struct("region").alias("firm")
    )
    joined_df = skew_aware_join(trades, regions_df, "cpty_id")
    is_known = col("firm").isNotNull()
    splits = {
        "known": joined_df.filter(is_known),
        "unknown": joined_df.filter(~is_known),
    }
    return {
        name: df.select(*trades.columns, "firm.region") for name, df in splits.items()
    }


def transform_trades_to_named_folders(
    spark: SparkSession,
    source: str,
    counterparties: DataFrame,
    outputs: Sequence[OutputFolder],
    transform: Transform = split_by_known_counterparty,
    csv_format: CsvFormat = STANDARD_CSV,
) -> None:
    """Write each listed transform output as CSV files with headers, using its own partition keys.

    The transform receives "counterparties" and "trades", with the amount and counterparty id
    already cast. Nothing is written if a listed output or partition key is missing from its result.
    """
    filesystem.require_disjoint_paths(
        spark, source, *[output.target for output in outputs]
    )
    lines = read_trade_files(spark, source, csv_format)
    trades = lines.withColumns(
        {"amount": to_amount("amount"), "cpty_id": to_long("cpty_id")}
    )
    results = apply_transform(
        transform, {"trades": trades, "counterparties": counterparties}
    )
    for output in outputs:
        require_columns(pick(results, output.name), output.keys)
    writes = [
        partial(
            write_csv, results[output.name], output.target, partition_by=output.keys
        )
        for output in outputs
    ]
    run_concurrently(spark, *writes)


def _load_typed_trades(
    spark: SparkSession, source: str, csv_format: CsvFormat, transform: Transform
) -> DataFrame:
    trades = apply_mapping(read_trade_files(spark, source, csv_format), FOLDER_MAPPING)
    return pick(apply_transform(transform, {"trades": trades}))


def store_trades_by_day(spark: SparkSession, data_dir: str, target: str) -> None:
    """Write the raw feed partitioned by trimmed date and currency, for ``read_trade_day``."""
    lines = load_table(spark, data_dir, "fx_trades").select("line_id", *TRADE_FIELDS)
    write_csv(
        clean_columns(lines, codes=DAILY_PARTITION_COLUMNS),
        target,
        partition_by=DAILY_PARTITION_COLUMNS,
    )


def read_trade_day(
    spark: SparkSession, source: str, trade_date: str, ccy: str | None = None
) -> DataFrame:
    """Read one day's amounts directly from its partition, optionally for a single currency."""
    partition_filter = {"trade_date": trade_date} | (
        {} if ccy is None else {"ccy": ccy}
    )
    lines = read_partitioned_csv(
        spark, source, NUMBERED_LINE_SCHEMA, MULTILINE_CSV, only=partition_filter
    )
    return lines.select(
        "line_id", *DAILY_PARTITION_COLUMNS, to_amount("amount").alias("amount")
    )


def trades_to_json_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the raw feed as JSON Lines with string values, and return the written lines."""
    target = target or new_work_folder(spark, "json_trades")
    write_json_lines(
        load_table(spark, data_dir, "fx_trades").select(*TRADE_FIELDS), target
    )
    return read_lines(spark, target).select(col("body").alias("record"))


_JSON_MEMBERS = ", ".join(
    f"""'"{name}":' || to_json({name})""" for name in TRADE_FIELDS
)
JSON_RECORDS_SQL = f"""
    SELECT '{{' || concat_ws(',', {_JSON_MEMBERS}) || '}}' AS record FROM fx_trades
"""


def rebalance_trades(
    spark: SparkSession, data_dir: str, target: str | None = None, slices: int = 6
) -> DataFrame:
    """Repartition the feed evenly into ``slices`` files and return row counts before and after.

    Rows are distributed round-robin rather than by key, so large files and high-volume traders
    cannot cause skew.
    """
    if slices < 1:
        raise InvalidRequest("there must be at least one slice")
    lines = load_table(spark, data_dir, "fx_trades")
    written_df = write_parquet(
        repartition_evenly(lines, slices), target or new_work_folder(spark, "slices")
    )
    counts_df = (
        lines.select(lit("before"), "file_name", lit(1))
        .union(
            written_df.select(lit("after"), file_part_number().cast("string"), lit(1))
        )
        .union(
            spark.range(slices).select(lit("after"), col("id").cast("string"), lit(0))
        )
        .toDF("stage", "slice", "lines")
    )
    return counts_df.groupBy("stage", "slice").agg(F.sum("lines").alias("line_count"))
