"""Streaming job that applies data erasure requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradeyard.feeds.erasure_requests import ACCOUNT_KEY, TRADE_KEY, get_erasure_keys
from tradeyard.runtime import filesystem
from tradeyard.runtime.session import run_concurrently
from tradeyard.schemas import TABLE_SCHEMAS
from tradeyard.sinks.files import append_load
from tradeyard.sinks.partitions import PartitionedTable
from tradeyard.sinks.upserts import delete_keys
from tradeyard.sources.parquet_files import read_parquet
from tradeyard.streaming.inbox import Inbox


def stream_erasure_requests(
    spark: SparkSession,
    inbox: Inbox,
    account_table: str,
    trade_table: str,
    handled: str,
) -> DataFrame:
    """Apply erasure requests to two partitioned catalog tables; return all processed request IDs.

    A batch's request IDs are written to ``handled`` only after both deletes succeed. Deletes are
    idempotent, so an interrupted batch is safe to retry. Keys are never logged.
    """
    filesystem.require_disjoint_paths(spark, inbox.folder, handled)
    tables_by_key = {ACCOUNT_KEY: account_table, TRADE_KEY: trade_table}

    def delete_from_table(key: str, requests: DataFrame) -> None:
        delete_keys(
            PartitionedTable(spark, tables_by_key[key]),
            key,
            get_erasure_keys(requests, key),
        )

    def process_batch(requests: DataFrame, load_id: str) -> None:
        run_concurrently(
            spark, *[partial(delete_from_table, key, requests) for key in tables_by_key]
        )
        append_load(requests.select("request_id"), handled, load_id)

    inbox.process(inbox.stream(spark, TABLE_SCHEMAS["erasure_requests"]), process_batch)
    return read_parquet(spark, handled, "request_id bigint").distinct()
