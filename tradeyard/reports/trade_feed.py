"""Exploratory reports on the raw trade feed, and control totals for reconciling loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tradeyard import duckdb_sql as sql
from tradeyard.functions.casts import AMOUNT_TOTAL_TYPE, to_amount, to_long
from tradeyard.functions.dates import parse_day_first_date
from tradeyard.functions.text import trim_to_null
from tradeyard.operators.cleaning import clean_columns
from tradeyard.operators.ordered import (
    get_first_rows,
    running_sum,
    with_running_aggregates,
)
from tradeyard.sources.tables import load_table


def preview_first_trades(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the first ``count`` feed lines with raw and cleaned values, for manual inspection."""
    trades_df = load_table(spark, data_dir, "fx_trades").select(
        "line_id", "amount", "ccy", "trader_id", "trade_date"
    )
    preview_df = get_first_rows(trades_df, ["line_id"], count).select(
        "row_no",
        "line_id",
        col("amount").alias("raw_amount"),
        col("ccy").alias("raw_ccy"),
        col("trade_date").alias("raw_date"),
        "amount",
        "ccy",
        "trader_id",
        "trade_date",
    )
    return clean_columns(
        preview_df, trim=["amount", "ccy", "trader_id"], dates=["trade_date"]
    )


FIRST_TRADES_SQL = f"""
    SELECT (row_number() OVER (ORDER BY line_id) - 1)::INTEGER AS row_no, line_id,
           amount AS raw_amount, ccy AS raw_ccy, trade_date AS raw_date,
           trim(amount, ' ') AS amount, trim(ccy, ' ') AS ccy, trim(trader_id, ' ') AS trader_id,
           ({sql.to_date("trade_date")})::TIMESTAMP AS trade_date
    FROM fx_trades
    ORDER BY line_id
    LIMIT 20
"""


def number_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based row numbers in ``line_id`` order, globally and per file."""
    trades_df = load_table(spark, data_dir, "fx_trades").select("line_id", "file_name")
    counters = {
        "row_no": running_sum(lit(1)),
        "row_in_file": running_sum(lit(1), ["file_name"]),
    }
    numbered_df = with_running_aggregates(trades_df, ["line_id"], counters)
    return numbered_df.withColumns({name: col(name) - 1 for name in counters})


LINE_NUMBERS_SQL = """
    SELECT line_id, file_name,
           row_number() OVER (ORDER BY line_id) - 1 AS row_no,
           row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS row_in_file
    FROM fx_trades
"""


def trade_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of control totals that any complete copy of the feed must match."""
    trades_df = load_table(spark, data_dir, "fx_trades")
    typed_df = trades_df.select(
        to_amount("amount").alias("amount"),
        parse_day_first_date("trade_date").alias("day"),
    )
    return typed_df.agg(
        F.count("*").alias("line_count"),
        F.count("amount").alias("count_amount"),
        F.sum("amount").alias("sum_amount"),
        F.count("day").alias("count_trade_date"),
        F.min("day").alias("min_trade_date"),
        F.max("day").alias("max_trade_date"),
    )


CONTROL_TOTALS_SQL = f"""
    SELECT count(*) AS line_count,
           count(amount) AS count_amount, {sql.total("amount")} AS sum_amount,
           count(day) AS count_trade_date, min(day) AS min_trade_date, max(day) AS max_trade_date
    FROM (SELECT {sql.amount("amount")} AS amount, {sql.to_date("trade_date")} AS day FROM fx_trades)
"""


def amount_by_counterparty_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade amounts by counterparty region and currency.

    Unmatched trades are retained with a ``match_status`` of "missing" or "unknown". Trades are
    pre-aggregated per counterparty, so a hot key contributes only a few rows to the join.
    """
    trades_df = load_table(spark, data_dir, "fx_trades")
    counterparty_totals_df = trades_df.groupBy(
        to_long("cpty_id").alias("cpty_id"), trim_to_null("ccy").alias("trade_ccy")
    ).agg(F.count("*").alias("trades"), F.sum(to_amount("amount")).alias("amount"))
    counterparties_df = load_table(spark, data_dir, "cpty").withColumn(
        "is_known", lit(True)
    )
    match_status = (
        when(col("cpty_id").isNull(), "missing")
        .when(col("is_known"), "matched")
        .otherwise("unknown")
    )
    return (
        counterparty_totals_df.join(counterparties_df, "cpty_id", "left")
        .groupBy(match_status.alias("match_status"), "region", "trade_ccy")
        .agg(
            F.sum("trades").alias("trade_count"),
            F.count("cpty_id").alias("cpty_count"),
            F.sum("amount").cast(AMOUNT_TOTAL_TYPE).alias("sum_trade_amount"),
        )
    )


AMOUNT_BY_REGION_SQL = f"""
    WITH lines AS (
        SELECT {sql.to_integer("cpty_id", "BIGINT")} AS id, {sql.code("ccy")} AS trade_ccy,
               {sql.amount("amount")} AS amount
        FROM fx_trades
    )
    SELECT CASE WHEN id IS NULL THEN 'missing' WHEN cpty_id IS NULL THEN 'unknown' ELSE 'matched'
           END AS match_status,
           region, trade_ccy, count(*) AS trade_count, count(DISTINCT id) AS cpty_count,
           {sql.total("amount")} AS sum_trade_amount
    FROM lines LEFT JOIN cpty ON cpty_id = id
    GROUP BY ALL
"""
