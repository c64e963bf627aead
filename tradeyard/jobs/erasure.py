"""Jobs that apply and audit erasure requests for people or trades.

Keys are matched exactly, and null or empty keys never match. Keys are personal data, so they are
only handled as DataFrame rows and never appear in these jobs' query plans, messages or logs.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tradeyard.catalog.entries import read_table
from tradeyard.feeds.accounts import SPOT_CHECK_POSITIONS, read_account_files
from tradeyard.feeds.erasure_requests import ACCOUNT_KEY, TRADE_KEY, get_erasure_keys
from tradeyard.feeds.trades import read_trade_files
from tradeyard.functions.names import column
from tradeyard.functions.text import normalize_key_loosely
from tradeyard.operators.checks import RowCountObserver
from tradeyard.operators.erasure import count_matches, drop_matching_keys
from tradeyard.operators.joins import skew_aware_join, prefilter_by_broadcast
from tradeyard.runtime import filesystem
from tradeyard.runtime.session import run_concurrently
from tradeyard.runtime.workspace import materialize, new_work_folder, stored
from tradeyard.sinks.files import write_csv, write_parquet
from tradeyard.sinks.partitions import PartitionedTable
from tradeyard.sinks.tables import publish_table
from tradeyard.sinks.upserts import KEY_SHARD, delete_keys, with_key_shard
from tradeyard.sources.csv_files import SOURCE_LOCATION
from tradeyard.sources.csv_format import STANDARD_CSV, CsvFormat
from tradeyard.sources.line_numbers import numbered_lines
from tradeyard.sources.tables import load_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureCounts:
    """Row counts of an erasure; ``unmatched_keys`` counts the distinct keys that matched no row."""

    rows_before: int
    rows_after: int
    unmatched_keys: int


def write_erased_copy(
    df: DataFrame, key_col: str, keys_df: DataFrame, target: str
) -> ErasureCounts:
    """Write the rows whose key is not in ``keys_df`` as CSV with a header, ``key_col`` first."""
    ordered_cols = sorted(df.columns, key=lambda name: name != key_col)
    retained = RowCountObserver(
        drop_matching_keys(df, key_col, keys_df).select(*map(column, ordered_cols))
    )
    _, (erased_count, unmatched_count) = run_concurrently(
        df.sparkSession,
        lambda: write_csv(retained.rows, target),
        lambda: count_matches(df, key_col, keys_df),
    )
    counts = ErasureCounts(
        retained.count + erased_count, retained.count, unmatched_count
    )
    log.info("erased by %s: %s", key_col, counts)
    return counts


def erase_account_holders(
    spark: SparkSession,
    source: str,
    requests: DataFrame,
    target: str,
    csv_format: CsvFormat = STANDARD_CSV,
) -> ErasureCounts:
    """Copy the account files, excluding all rows of holders who requested erasure."""
    filesystem.require_disjoint_paths(spark, source, target)
    accounts = read_account_files(spark, source, csv_format)
    return write_erased_copy(
        accounts, ACCOUNT_KEY, get_erasure_keys(requests, ACCOUNT_KEY), target
    )


def erase_holders_at_positions(
    spark: SparkSession,
    source: str,
    target: str,
    positions: Sequence[int] = SPOT_CHECK_POSITIONS,
    csv_format: CsvFormat = STANDARD_CSV,
) -> ErasureCounts:
    """Copy the account files, excluding the holders at the given zero-based row positions.

    This allows testing an erasure without specifying a personal ID number. Positions wrap around
    if the input has fewer rows.
    """
    filesystem.require_disjoint_paths(spark, source, target)
    accounts = read_account_files(spark, source, csv_format, extra=[SOURCE_LOCATION])
    with numbered_lines(accounts.select(ACCOUNT_KEY, SOURCE_LOCATION)) as numbered_df:
        row_count = max(numbered_df.count(), 1)
        selected_df = numbered_df.filter(
            col("row_no").isin([pos % row_count for pos in positions])
        )
        with stored(selected_df.select(ACCOUNT_KEY), "keys") as keys_df:
            return write_erased_copy(
                accounts.drop(SOURCE_LOCATION), ACCOUNT_KEY, keys_df, target
            )


def delete_trades_by_guid(
    spark: SparkSession,
    source: str,
    requests: DataFrame,
    target: str,
    csv_format: CsvFormat = STANDARD_CSV,
) -> ErasureCounts:
    """Copy the trade files, excluding all rows whose guid matches an erasure request."""
    filesystem.require_disjoint_paths(spark, source, target)
    trades_df = read_trade_files(spark, source, csv_format)
    return write_erased_copy(
        trades_df, TRADE_KEY, get_erasure_keys(requests, TRADE_KEY), target
    )


def publish_accounts(
    spark: SparkSession, accounts: DataFrame, table: str, path: str, shards: int = 16
) -> DataFrame:
    """Append accounts to a table partitioned by currency and key shard for efficient erasure."""
    sharded_df = with_key_shard(accounts, ACCOUNT_KEY, shards)
    publish_table(sharded_df, table, path, ["ccy", KEY_SHARD])
    return read_table(spark, table)


def erase_from_partitioned_accounts(
    spark: SparkSession, requests: DataFrame, table: str, path: str | None = None
) -> DataFrame:
    """Erase the requested holders from an account table in place; return counts per currency.

    Only partitions with a match are rewritten, and a rerun completes an interrupted erasure.
    If ``path`` is given, this works even if the table has since been dropped from the catalog.
    """
    accounts_table = PartitionedTable(spark, table, path)
    counts_before_df = materialize(
        accounts_table.read().groupBy("ccy").agg(count("*").alias("before")), "counts"
    )
    delete_keys(accounts_table, ACCOUNT_KEY, get_erasure_keys(requests, ACCOUNT_KEY))

    remaining_df = accounts_table.read().select(
        "ccy", col("balance").cast("decimal(28,0)")
    )
    rows_before = F.sum("before")
    rows_after = count_if(col("before").isNull())
    return (
        counts_before_df.unionByName(remaining_df, allowMissingColumns=True)
        .groupBy("ccy")
        .agg(
            rows_before.alias("rows_before"),
            (rows_before - rows_after).alias("rows_erased"),
            rows_after.alias("rows_after"),
            F.sum("balance").alias("balance_after"),
        )
    )


def erasure_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the number of exact and near matches for each erasure request.

    A near match is a row whose key differs only in case, spaces or hyphens. It is probably the
    same person or trade, but would not be erased. The audit output contains no keys.
    """
    accounts = load_table(spark, data_dir, "bank_accounts").select(
        lit(ACCOUNT_KEY), ACCOUNT_KEY
    )
    trades = load_table(spark, data_dir, "fx_trades").select(lit(TRADE_KEY), TRADE_KEY)
    stored_keys_df = _with_normalized_keys(
        accounts.union(trades).toDF("key_name", "key_value")
    )
    requests = _with_normalized_keys(load_table(spark, data_dir, "erasure_requests"))

    join_keys = ["key_name", "is_exact", "spelling"]
    candidates_df = prefilter_by_broadcast(
        stored_keys_df.filter(col("spelling") != ""),
        requests.select(*join_keys),
        join_keys,
    )
    match_counts_df = skew_aware_join(
        requests,
        candidates_df.groupBy(*join_keys).agg(count("*").alias("rows")),
        join_keys,
    )

    def get_match_count(condition: Column) -> Column:
        return coalesce(F.max(when(condition, col("rows"))), lit(0))

    exact_count = get_match_count(col("is_exact"))
    near_count = greatest(get_match_count(~col("is_exact")) - exact_count, lit(0))
    match_status = (
        when(exact_count > 0, "matched")
        .when(near_count > 0, "near_only")
        .otherwise("not_found")
    )
    is_valid = col("key_name").isin(ACCOUNT_KEY, TRADE_KEY) & (col("key_value") != "")
    audit_df = match_counts_df.groupBy("request_id").agg(
        when(bool_or(is_valid), match_status).otherwise("invalid").alias("status"),
        exact_count.alias("exact_rows"),
        near_count.alias("near_rows"),
    )
    return write_parquet(audit_df, target or new_work_folder(spark, "erasure_audit"))


def _with_normalized_keys(keys_df: DataFrame) -> DataFrame:
    """Explode each ``key_value`` into an exact and a normalized row, to count both in one pass."""
    exact = struct(lit(True).alias("is_exact"), col("key_value").alias("spelling"))
    normalized = struct(
        lit(False).alias("is_exact"),
        normalize_key_loosely("key_value").alias("spelling"),
    )
    return keys_df.select("*", inline(array(exact, normalized)))


ERASURE_AUDIT_SQL = """
    WITH requests AS (
        SELECT DISTINCT request_id, key_name, key_value,
               coalesce(key_name IN ('cpr', 'guid') AND key_value <> '', false) AS is_valid,
               regexp_replace(lower(key_value), '[ -]', '', 'g') AS loose
        FROM erasure_requests
    ),
    held AS (
        SELECT 'cpr' AS kind, cpr AS value FROM bank_accounts
        UNION ALL
        SELECT 'guid', guid FROM fx_trades
    ),
    counted AS (
        SELECT request_id, is_valid,
               count(*) FILTER (is_valid AND value = key_value) AS exact_rows,
               count(*) FILTER (value <> key_value AND loose <> '') AS near_rows
        FROM requests
        LEFT JOIN held ON kind = key_name AND regexp_replace(lower(value), '[ -]', '', 'g') = loose
        GROUP BY ALL
    )
    SELECT request_id,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN exact_rows > 0 THEN 'matched'
                WHEN near_rows > 0 THEN 'near_only'
                ELSE 'not_found'
           END AS status,
           exact_rows, near_rows
    FROM counted
"""
