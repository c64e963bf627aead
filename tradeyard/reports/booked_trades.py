"""Totals, rankings and amount percentiles of booked trades. Currencies are never converted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    grouping,
    lit,
    unix_date,
    when,
)

from tradeyard import duckdb_sql as sql
from tradeyard.functions.casts import AMOUNT_TOTAL_TYPE
from tradeyard.functions.dates import utc_date
from tradeyard.operators.aggregate import aggregate, get_top_n_per_group
from tradeyard.operators.quantiles import approx_percentiles
from tradeyard.sources.tables import load_table

OVERVIEW_AGGREGATES = (
    ("trade_amount", "sum"),
    ("trade_amount", "avg"),
    ("trade_amount", "min"),
    ("trade_amount", "max"),
    ("trade_amount", "count"),
    ("trade_date", "max"),
)


def aggregate_trades_by_spec(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[str] = ("trade_type", "trade_ccy"),
    aggregates: Sequence[Sequence[str]] = OVERVIEW_AGGREGATES,
) -> DataFrame:
    """Run an ad hoc aggregation, applying ``(column, aggregate)`` pairs to each group of trades."""
    return aggregate(load_table(spark, data_dir, "booked_trades"), groups, aggregates)


TRADE_OVERVIEW_SQL = f"""
    SELECT trade_type, trade_ccy,
           {sql.total("trade_amount")} AS sum_trade_amount,
           sum(trade_amount)::DOUBLE / count(trade_amount) AS avg_trade_amount,
           min(trade_amount) AS min_trade_amount,
           max(trade_amount) AS max_trade_amount,
           count(trade_amount) AS count_trade_amount,
           max({sql.to_utc("trade_date")}) AS max_trade_date
    FROM booked_trades
    GROUP BY trade_type, trade_ccy
"""


def amount_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade totals per trader and currency, per trader, per currency and overall.

    ``level`` distinguishes a subtotal from a group whose trader or currency is actually null.
    Trades are pre-aggregated at the finest grain, so the grouping sets only expand those totals.
    """
    trades = load_table(spark, data_dir, "booked_trades")
    base_totals = trades.groupBy("trader_id", "trade_ccy").agg(
        F.count("*").alias("trades"), F.sum("trade_amount").alias("amount")
    )
    agg_exprs = (
        coalesce(F.sum("trades"), lit(0)).alias("trade_count"),
        F.sum("amount").cast(AMOUNT_TOTAL_TYPE).alias("sum_trade_amount"),
    )
    level = (
        when(grouping("trader_id") == 1, "ccy")
        .when(grouping("trade_ccy") == 1, "trader")
        .otherwise("trader_ccy")
    )
    grouping_sets = [["trader_id", "trade_ccy"], ["trader_id"], ["trade_ccy"]]
    subtotals = base_totals.groupingSets(grouping_sets, "trader_id", "trade_ccy").agg(
        level.alias("level"), *agg_exprs
    )
    # Use a global aggregate: an empty grouping set would return no row for an empty table.
    grand_total = base_totals.agg(lit("all").alias("level"), *agg_exprs)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", "trader_id", "trade_ccy", "trade_count", "sum_trade_amount"
    )


AMOUNT_SUBTOTALS_SQL = f"""
    SELECT ['trader_ccy', 'trader', 'ccy', 'all'][grouping(trader_id, trade_ccy) + 1] AS level,
           trader_id, trade_ccy,
           count(*) AS trade_count,
           {sql.total("trade_amount")} AS sum_trade_amount
    FROM booked_trades
    GROUP BY CUBE (trader_id, trade_ccy)
"""


def daily_currency_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily, rolling seven-day and cumulative amount per currency and UTC day.

    The windows run over daily totals, so each window partition has at most one row per day.
    """
    trades = load_table(spark, data_dir, "booked_trades")
    daily_totals = (
        trades.filter(col("trade_date").isNotNull() & col("trade_amount").isNotNull())
        .groupBy("trade_ccy", utc_date("trade_date").alias("trade_day"))
        .agg(
            F.count("*").alias("trade_count"), F.sum("trade_amount").alias("day_amount")
        )
    )
    window = Window.partitionBy("trade_ccy").orderBy(unix_date("trade_day"))
    frames = {
        "week_amount": window.rangeBetween(-6, 0),
        "running_amount": window.rangeBetween(Window.unboundedPreceding, 0),
    }
    return daily_totals.withColumns(
        {
            name: F.sum("day_amount").over(frame).cast(AMOUNT_TOTAL_TYPE)
            for name, frame in frames.items()
        }
    )


DAILY_RUNNING_TOTALS_SQL = f"""
    WITH days AS (
        SELECT trade_ccy, {sql.to_utc("trade_date")}::DATE AS trade_day,
               count(*) AS trade_count, {sql.total("trade_amount")} AS day_amount
        FROM booked_trades
        WHERE trade_date IS NOT NULL AND trade_amount IS NOT NULL
        GROUP BY ALL
    )
    SELECT *,
           (sum(day_amount) OVER (calendar RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(28,2)
               AS week_amount,
           (sum(day_amount) OVER calendar)::DECIMAL(28,2) AS running_amount
    FROM days
    WINDOW calendar AS (PARTITION BY trade_ccy ORDER BY trade_day)
"""


def top_counterparties_per_trader(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Rank each trader's top counterparties by total signed amount; ties go to the smaller ID.

    Names are joined after ranking, so only the top rows need a lookup.
    """
    trades = load_table(spark, data_dir, "booked_trades")
    totals = (
        trades.dropna(subset=["trader_id", "counterparty_id", "trade_amount"])
        .groupBy("trader_id", "counterparty_id")
        .agg(
            F.count("*").alias("trade_count"),
            F.sum("trade_amount").alias("sum_trade_amount"),
        )
    )
    sort_order = [desc("sum_trade_amount"), asc("counterparty_id")]
    ranked = get_top_n_per_group(totals, ["trader_id"], sort_order, count, "rank_no")
    counterparties = load_table(spark, data_dir, "cpty").withColumnRenamed(
        "cpty_id", "counterparty_id"
    )
    return ranked.join(counterparties, "counterparty_id", "left").select(
        "trader_id",
        "rank_no",
        "counterparty_id",
        "full_name",
        "trade_count",
        "sum_trade_amount",
    )


TOP_COUNTERPARTIES_SQL = f"""
    WITH totals AS (
        SELECT trader_id, counterparty_id,
               count(*) AS trade_count, {sql.total("trade_amount")} AS sum_trade_amount
        FROM booked_trades
        WHERE trader_id IS NOT NULL AND counterparty_id IS NOT NULL AND trade_amount IS NOT NULL
        GROUP BY ALL
    )
    SELECT trader_id,
           (row_number() OVER ranking)::INTEGER AS rank_no,
           counterparty_id, full_name, trade_count, sum_trade_amount
    FROM totals LEFT JOIN cpty ON cpty_id = counterparty_id
    WINDOW ranking AS (PARTITION BY trader_id ORDER BY sum_trade_amount DESC, counterparty_id)
    QUALIFY rank_no <= 5
"""


def estimate_amount_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate trade amount percentiles per currency using fixed-size sketches."""
    trades = load_table(spark, data_dir, "booked_trades")
    return approx_percentiles(trades, ["trade_ccy"], "trade_amount", percents).select(
        "trade_ccy",
        "percent",
        col("value_count").alias("trade_count"),
        col("value").alias("amount"),
    )
