"""Jobs that bucket trades by their lookup or join key."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tradeyard import duckdb_sql as sql
from tradeyard.catalog.entries import read_table
from tradeyard.feeds.trades import read_trade_files
from tradeyard.runtime import filesystem
from tradeyard.runtime.session import run_concurrently
from tradeyard.runtime.workspace import new_work_folder, make_unique_name
from tradeyard.schemas import TRADE_FIELDS
from tradeyard.sinks.buckets import (
    file_bucket_id,
    create_bucketed_table,
    read_bucketed_table,
)
from tradeyard.sources.csv_format import STANDARD_CSV, CsvFormat
from tradeyard.sources.tables import load_table


def bucket_trades_by_guid(
    spark: SparkSession,
    source: str,
    table: str,
    path: str,
    buckets: int = 5,
    csv_format: CsvFormat = STANDARD_CSV,
) -> DataFrame:
    """Write raw trades partitioned by currency, bucketed by guid; return them with ``bucket_no``."""
    filesystem.require_disjoint_paths(spark, source, path)
    raw_df = read_trade_files(spark, source, csv_format).select(*TRADE_FIELDS)
    bucketed_df = create_bucketed_table(
        raw_df, table, path, buckets=buckets, bucket_by="guid", partition_by=["ccy"]
    )
    return bucketed_df.select(*TRADE_FIELDS, file_bucket_id().alias("bucket_no"))


def bucket_sorted_trades(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    path: str | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Bucket booked trades by counterparty, sorted by amount; return them with ``bucket_no``."""
    bucketed_df = create_bucketed_table(
        load_table(spark, data_dir, "booked_trades"),
        table or make_unique_name("sorted_trades"),
        path or new_work_folder(spark, "sorted_trades"),
        buckets=buckets,
        bucket_by="counterparty_id",
        sort_by=["trade_amount"],
    )
    return bucketed_df.withColumn("bucket_no", file_bucket_id())


def counterparty_exposure(
    spark: SparkSession,
    data_dir: str,
    prefix: str | None = None,
    target: str | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Write co-bucketed ``<prefix>_booked_trades`` and ``<prefix>_cpty``, and report exposure."""
    prefix = prefix or make_unique_name("exposure")
    target = target or new_work_folder(spark, "exposure")

    def write_bucketed(name: str, bucket_key: str) -> None:
        df = load_table(spark, data_dir, name)
        path = filesystem.join(target, name)
        create_bucketed_table(
            df, f"{prefix}_{name}", path, buckets=buckets, bucket_by=bucket_key
        )

    run_concurrently(
        spark,
        partial(write_bucketed, "booked_trades", "counterparty_id"),
        partial(write_bucketed, "cpty", "cpty_id"),
    )
    return report_exposure(spark, f"{prefix}_booked_trades", f"{prefix}_cpty")


def report_exposure(
    spark: SparkSession, trade_table: str, counterparty_table: str
) -> DataFrame:
    """Return net and gross amounts per currency for all counterparties, even those without trades.

    Co-bucketed tables need no shuffle, but each bucket is then read by a single task. If a trade
    bucket is too large for that, the scan is split across all tasks and only totals are shuffled.
    """
    trades_df = read_bucketed_table(spark, trade_table).filter(
        col("counterparty_id").isNotNull()
    )
    positions_df = trades_df.groupBy("counterparty_id", "trade_ccy").agg(
        count("*").alias("trade_count"),
        F.sum("trade_amount").alias("net_amount"),
        F.sum(F.abs("trade_amount")).alias("gross_amount"),
    )
    counterparties_df = read_table(spark, counterparty_table)
    return positions_df.join(
        counterparties_df, col("counterparty_id") == col("cpty_id"), "full"
    ).select(
        coalesce("counterparty_id", "cpty_id").alias("counterparty_id"),
        "trade_ccy",
        col("cpty_id").isNotNull().alias("is_known"),
        "short_name",
        coalesce("trade_count", lit(0)).alias("trade_count"),
        "net_amount",
        "gross_amount",
    )


EXPOSURE_SQL = f"""
    SELECT coalesce(trades.counterparty_id, cpty_id) AS counterparty_id, trade_ccy,
           cpty_id IS NOT NULL AS is_known, short_name,
           count(trade_id) AS trade_count,
           {sql.total("trade_amount")} AS net_amount,
           {sql.total("abs(trade_amount)")} AS gross_amount
    FROM (SELECT * FROM booked_trades WHERE counterparty_id IS NOT NULL) AS trades
    FULL JOIN cpty ON cpty_id = trades.counterparty_id
    GROUP BY ALL
"""
