"""Streaming jobs for the trade feeds. Each job returns the contents of its target on completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, date_diff, lit

from tradeyard.feeds.trades import (
    parse_json_trades,
    split_parsed_trades,
    to_typed_trades,
)
from tradeyard.functions.casts import to_amount, to_long
from tradeyard.functions.dates import parse_day_first_date, utc_date
from tradeyard.functions.text import normalize_key, trim_to_null
from tradeyard.operators.joins import skew_aware_join
from tradeyard.runtime import filesystem
from tradeyard.runtime.session import cached
from tradeyard.schemas import NUMBERED_LINE_SCHEMA, TABLE_SCHEMAS, TRADE_FIELDS
from tradeyard.sinks.files import append_load
from tradeyard.sinks.versioned import VersionedTable
from tradeyard.sources.csv_files import read_csv
from tradeyard.sources.csv_format import STANDARD_CSV, CsvFormat
from tradeyard.sources.parquet_files import create_empty_df, read_parquet
from tradeyard.streaming.inbox import Inbox

LATE_AFTER_DAYS = 7

DAILY_TOTALS_SCHEMA = (
    "trade_day date, trade_ccy string, trade_count bigint, sum_trade_amount decimal(28,2), "
    "late_count bigint"
)
ENRICHED_TRADE_SCHEMA = (
    "line_id bigint, trade_amount decimal(18,2), trade_ccy string, counterparty_id bigint, "
    "short_name string, region string"
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Keep unbounded state on disk, with changelog checkpointing so each batch uploads only its changes.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_new_trade_files(
    spark: SparkSession, inbox: Inbox, target: str, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Parse new CSV files of numbered trade lines and append to Parquet, partitioned by currency.

    The stream only tracks file paths; each micro-batch is read with the batch CSV reader. A
    malformed record fails the job before any of its batch is written.
    """
    filesystem.require_disjoint_paths(spark, inbox.folder, target)
    empty_df = create_empty_df(spark, NUMBERED_LINE_SCHEMA)

    def load_batch(files: DataFrame, load_id: str) -> None:
        # Safe to collect: the stream already holds this batch's paths on the driver.
        if paths := [path for (path,) in files.collect()]:
            options = {
                "types": {"line_id": "bigint"},
                "required": empty_df.drop("guid").columns,
            }
            lines = read_csv(spark, paths, None, csv_format, **options)
            aligned_df = empty_df.unionByName(lines, allowMissingColumns=True)
            append_load(
                to_typed_trades(aligned_df, "line_id", "guid"),
                target,
                load_id,
                ["trade_ccy"],
            )

    inbox.process(
        inbox.stream(spark, _FILE_SCHEMA, "binaryFile").select("path"), load_batch
    )
    return read_parquet(
        spark, target, to_typed_trades(empty_df, "line_id", "guid").schema
    )


def stream_distinct_trades(spark: SparkSession, inbox: Inbox, target: str) -> DataFrame:
    """Deduplicate incoming trades and append them to ``target``, keeping corrections.

    Rows without a guid cannot be deduplicated and are all kept. Duplicates can arrive at any
    time, so state never expires. The number of state store partitions is set by
    ``spark.sql.shuffle.partitions`` on the first run and cannot be changed later.
    """
    filesystem.require_disjoint_paths(spark, inbox.folder, target)
    lines = inbox.stream(spark, TABLE_SCHEMAS["fx_trades"]).select(
        normalize_key("guid").alias("guid"),
        *[trim_to_null(f).alias(f) for f in TRADE_FIELDS[1:]],
    )
    # Aggregate instead of using dropDuplicates, which shuffles every copy of a trade to one task.
    # The batch timestamp is stable across replays, and a trade is new in this batch if its min
    # and max batch timestamps are equal.
    flagged_df = (
        lines.filter(col("guid").isNotNull())
        .withColumn("batch_time", current_timestamp())
        .groupBy(*TRADE_FIELDS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    deduped_df = (
        flagged_df.filter("is_new")
        .drop("is_new")
        .union(lines.filter(col("guid").isNull()))
    )
    inbox.process(
        deduped_df,
        lambda batch_df, load_id: append_load(batch_df, target, load_id),
        "update",
        _ROCKSDB_STATE_STORE_CONF,
    )
    return read_parquet(spark, target, lines.schema)


def stream_daily_currency_totals(
    spark: SparkSession, inbox: Inbox, target: str
) -> DataFrame:
    """Incrementally update trade totals per day and currency, with no cutoff for late data.

    The report table serves as the aggregation state: each batch is merged into it, and it records
    the latest load ID so that a replayed batch is not counted twice.
    """
    filesystem.require_disjoint_paths(spark, inbox.folder, target)
    report = VersionedTable(spark, target, DAILY_TOTALS_SCHEMA)

    def merge_batch(lines: DataFrame, load_id: str) -> None:
        dated_df = lines.withColumn("trade_day", parse_day_first_date("trade_date"))
        is_late = date_diff(utc_date("delivered_at"), "trade_day") > LATE_AFTER_DAYS
        increments = dated_df.filter(col("trade_day").isNotNull()).select(
            "trade_day",
            trim_to_null("ccy"),
            lit(1),
            to_amount("amount"),
            is_late.cast("bigint"),
        )
        metric_cols = ("trade_count", "sum_trade_amount", "late_count")
        grouped = report.read().union(increments).groupBy("trade_day", "trade_ccy")
        report.replace(
            grouped.agg(*[F.sum(name).alias(name) for name in metric_cols]), load_id
        )

    lines = inbox.stream(spark, TABLE_SCHEMAS["fx_trades"])
    inbox.process(
        lines.select("delivered_at", "amount", "ccy", "trade_date"), merge_batch
    )
    return report.read()


def stream_enriched_json_trades(
    spark: SparkSession,
    inbox: Inbox,
    counterparties: DataFrame,
    target: str,
    rejects: str,
) -> DataFrame:
    """Enrich incoming JSON trades with counterparty name and region and append them to ``target``.

    Trades with a missing or unmatched counterparty are kept. Non-blank lines that are not JSON
    objects are written to ``rejects``.
    """
    filesystem.require_disjoint_paths(spark, inbox.folder, target, rejects)
    lookup_df = counterparties.select(
        col("cpty_id").alias("counterparty_id"), "short_name", "region"
    )

    def enrich_batch(batch_df: DataFrame, load_id: str) -> None:
        with cached(batch_df):
            valid_df, malformed_df = split_parsed_trades(batch_df)
            trades = valid_df.select(
                "line_id",
                to_amount("amount").alias("trade_amount"),
                trim_to_null("ccy").alias("trade_ccy"),
                to_long("cpty_id").alias("counterparty_id"),
            )
            append_load(
                skew_aware_join(trades, lookup_df, "counterparty_id"), target, load_id
            )
            append_load(malformed_df, rejects, load_id)

    inbox.process(
        parse_json_trades(inbox.stream(spark, TABLE_SCHEMAS["trade_json_lines"])),
        enrich_batch,
    )
    return read_parquet(spark, target, ENRICHED_TRADE_SCHEMA)
