"""Publish trades as partitioned catalog tables and keep those tables up to date."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from tradeyard import duckdb_sql as sql
from tradeyard.catalog.entries import add_partitions, read_table
from tradeyard.errors import InvalidRequest
from tradeyard.feeds.trades import PUBLISHING_MAPPING, read_trade_files, to_typed_trades
from tradeyard.functions.casts import to_amount
from tradeyard.functions.dates import utc_month
from tradeyard.functions.text import trim_to_null
from tradeyard.operators.checks import require_no_rows
from tradeyard.operators.mapping import apply_mapping
from tradeyard.runtime import filesystem
from tradeyard.runtime.workspace import new_work_folder, make_unique_name
from tradeyard.schemas import LISTED_CURRENCIES, TABLE_SCHEMAS
from tradeyard.sinks.files import write_parquet
from tradeyard.sinks.partitions import PartitionedTable
from tradeyard.sinks.tables import (
    append_with_identity,
    create_table,
    publish_table,
    replace_table,
    restore_table,
)
from tradeyard.sources.csv_format import STANDARD_CSV, CsvFormat
from tradeyard.sources.tables import load_table


def publish_trades_table(
    spark: SparkSession,
    source: str,
    table: str,
    path: str,
    csv_format: CsvFormat = STANDARD_CSV,
) -> DataFrame:
    """Append the trade files to a Parquet table partitioned by currency, and return the table."""
    filesystem.require_disjoint_paths(spark, source, path)
    trades = apply_mapping(
        read_trade_files(spark, source, csv_format), PUBLISHING_MAPPING
    )
    return publish_table(trades, table, path, ["ccy"]).select(*trades.columns)


def publish_trade_load(
    spark: SparkSession, lines: DataFrame, table: str, path: str
) -> DataFrame:
    """Append any batch with ``amount`` and ``ccy``, evolving the table schema for new columns."""
    typed_df = lines.withColumns(
        {"amount": to_amount("amount"), "ccy": trim_to_null("ccy")}
    )
    publish_table(typed_df, table, path, ["ccy"])
    return read_table(spark, table)


def route_trades_to_listed_currencies(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    target: str | None = None,
    currencies: Sequence[str] = LISTED_CURRENCIES,
    strict: bool = False,
) -> DataFrame:
    """Rebuild a trade table with exactly one partition per listed currency.

    The table is written to ``<target>/table`` and all other trades are rejected to
    ``<target>/refused``. With ``strict``, any rejected trade fails the job before anything is
    written. Returns the union of both, with a null ``partition_name`` for rejected trades.
    """
    table = table or make_unique_name("listed_trades")
    target = target or new_work_folder(spark, "listed_trades")
    trades = load_table(spark, data_dir, "booked_trades")
    is_listed = col("trade_ccy").isin(*currencies)
    unlisted_df = trades.filter(~is_listed | col("trade_ccy").isNull())
    if strict:
        require_no_rows(unlisted_df, "trades in a currency that has no partition")

    rejected_df = write_parquet(
        unlisted_df, filesystem.join(target, "refused"), mode="overwrite"
    )
    replace_table(
        trades.filter(is_listed), table, filesystem.join(target, "table"), ["trade_ccy"]
    )
    add_partitions(spark, table, [{"trade_ccy": code} for code in currencies])
    routed_df = read_table(spark, table).withColumn(
        "partition_name", lower("trade_ccy")
    )
    return rejected_df.unionByName(routed_df, allowMissingColumns=True)


ROUTED_TRADES_SQL = f"""
    SELECT * REPLACE ({sql.to_utc("trade_date")} AS trade_date),
           CASE WHEN trade_ccy IN {LISTED_CURRENCIES} THEN lower(trade_ccy) END AS partition_name
    FROM booked_trades
"""


def publish_monthly_trades(
    spark: SparkSession, trades: DataFrame, table: str, path: str
) -> None:
    """Append the dates and amounts of typed trades to a table that is partitioned by month."""
    publish_table(_with_trade_month(trades), table, path, ["trade_month"])


def backfill_trade_month(
    spark: SparkSession,
    lines: DataFrame,
    month: str,
    table: str,
    path: str | None = None,
) -> DataFrame:
    """Overwrite one month's partition from the feed and return totals for every month.

    Other partitions are untouched, and the month keeps its existing rows if the write fails. If
    ``path`` is given, a table missing from the catalog is re-registered.
    """
    if not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
        raise InvalidRequest(f"a month is written yyyy-MM, unlike {month!r}")
    feed_df = _with_trade_month(to_typed_trades(lines))
    monthly_table = PartitionedTable(spark, table, path)
    monthly_table.replace_partitions(
        [(month,)], feed_df.filter(col("trade_month") == month)
    )
    return (
        monthly_table.read()
        .groupBy("trade_month")
        .agg(
            count("*").alias("trade_count"),
            F.sum("trade_amount").alias("sum_trade_amount"),
        )
    )


def append_trades_with_identity(
    spark: SparkSession, lines: DataFrame, table: str, path: str | None = None
) -> DataFrame:
    """Append feed lines to a file-based trade table, continuing its surrogate key sequence.

    Keys are assigned in ``line_id`` order; trader and counterparty ids are dropped. If ``path`` is
    given, a table missing from the catalog is re-registered, or created if it never existed.
    """
    if path is not None and not restore_table(spark, table, path):
        create_table(spark, table, TABLE_SCHEMAS["booked_trades"], path)
    feed_df = to_typed_trades(lines, "line_id")
    append_with_identity(
        feed_df.drop("trader_id", "counterparty_id"), table, "trade_id", ["line_id"]
    )
    return read_table(spark, table)


def _with_trade_month(trades: DataFrame) -> DataFrame:
    return trades.select(
        "trade_date", "trade_amount", utc_month("trade_date").alias("trade_month")
    )
