"""Profiling reports on the raw trade feed, used to choose cleaning rules and a partition layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradeyard import duckdb_sql as sql
from tradeyard.functions.text import trim_to_null
from tradeyard.operators.profile import (
    estimate_folder_counts,
    find_frequent_values,
    get_partition_sizes,
    profile_columns,
)
from tradeyard.schemas import TRADE_FIELDS
from tradeyard.sources.tables import load_table

KEY_COLUMNS = ("ccy", "trade_date", "trader_id", "cpty_id", "guid")
FOLDER_CANDIDATES = (*KEY_COLUMNS, "trade_date/ccy", "trade_date/ccy/trader_id")


def profile_trade_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null, empty, padded and distinct counts and its most frequent value."""
    return profile_columns(load_table(spark, data_dir, "fx_trades"), TRADE_FIELDS)


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT AS null_count,
           coalesce(sum(times) FILTER (value = ''), 0)::BIGINT AS empty_count,
           coalesce(sum(times) FILTER (value <> trim(value, ' ')), 0)::BIGINT AS padded_count,
           count(value) AS distinct_count,
           max(length(value))::INTEGER AS max_length,
           first(value ORDER BY times DESC, value) FILTER (value IS NOT NULL) AS top_value,
           coalesce(max(times) FILTER (value IS NOT NULL), 0) AS top_count
    FROM (SELECT {name} AS value, count(*) AS times FROM fx_trades GROUP BY ALL)
    """ for name in TRADE_FIELDS)


def estimate_partition_counts(
    spark: SparkSession, data_dir: str, candidates: Sequence[str] = FOLDER_CANDIDATES
) -> DataFrame:
    """Estimate the directory count of each candidate layout; ``/`` separates partition columns."""
    raw_trades = load_table(spark, data_dir, "fx_trades")
    return estimate_folder_counts(
        raw_trades, [candidate.split("/") for candidate in candidates]
    )


def find_hot_trade_keys(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = KEY_COLUMNS,
    share: float = 0.01,
) -> DataFrame:
    """Find the trimmed key values frequent enough to skew a partition or writer task."""
    raw_trades = load_table(spark, data_dir, "fx_trades")
    hot_keys = find_frequent_values(
        raw_trades, {name: trim_to_null(name) for name in columns}, share
    )
    return hot_keys.toDF("column_name", "key_value", "line_count")


HOT_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {sql.code(name)} AS key_value, count(*) AS line_count
    FROM fx_trades
    GROUP BY key_value
    HAVING count(*) * 100 >= (SELECT count(*) FROM fx_trades)
    """ for name in KEY_COLUMNS)


def partition_profile(
    spark: SparkSession, data_dir: str, partitions: int = 6
) -> DataFrame:
    """Return row counts per Spark partition, as "scanned" and as "shuffled" into ``partitions``.

    Without a shuffle, a job's parallelism is limited to the number of scan partitions.
    """
    raw_trades = load_table(spark, data_dir, "fx_trades")
    scanned = get_partition_sizes(raw_trades).select(lit("scanned").alias("stage"), "*")
    shuffled = get_partition_sizes(raw_trades.repartition(partitions)).withColumn(
        "stage", lit("shuffled")
    )
    return scanned.unionByName(shuffled)
