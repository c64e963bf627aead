"""Reports on the trade table's primary key, which bookmarks and parallel reads depend on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeyard.operators.key_ranges import compute_balanced_key_ranges, find_key_gaps
from tradeyard.sources.tables import load_table


def find_trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in ``trade_id``; bookmark-based reads miss trades inserted into a gap later."""
    return find_key_gaps(load_table(spark, data_dir, "booked_trades"), "trade_id")


TRADE_ID_GAPS_SQL = """
    SELECT previous + 1 AS first_missing,
           trade_id - 1 AS last_missing,
           trade_id - previous - 1 AS missing_count
    FROM (SELECT trade_id, lag(trade_id) OVER (ORDER BY trade_id) AS previous FROM booked_trades)
    WHERE previous + 1 < trade_id
"""


def balanced_trade_id_ranges(
    spark: SparkSession, data_dir: str, ranges: int = 16
) -> DataFrame:
    """Split ``trade_id`` into ranges of near-equal row count; equal-width ranges would be skewed."""
    return compute_balanced_key_ranges(
        load_table(spark, data_dir, "booked_trades"), "trade_id", ranges
    )
