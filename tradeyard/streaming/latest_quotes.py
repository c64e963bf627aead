"""Streaming job that maintains a table of the latest quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeyard.feeds.quotes import parse_quotes
from tradeyard.operators.aggregate import get_latest_per_key
from tradeyard.runtime import filesystem
from tradeyard.schemas import TABLE_SCHEMAS
from tradeyard.sinks.versioned import VersionedTable
from tradeyard.streaming.inbox import Inbox

LATEST_QUOTES_SCHEMA = (
    "symbol string, exchange string, quoted_at timestamp, file_id bigint, quote_no int, "
    "last_price double, bid double, ask double"
)


def stream_latest_quotes(spark: SparkSession, inbox: Inbox, target: str) -> DataFrame:
    """Upsert the latest quote per symbol and exchange into ``target`` and return the table.

    Existing and incoming quotes are ranked by event time, then by file ID and position in the
    file, so neither a late-arriving file nor a replayed batch can overwrite a newer quote.
    """
    filesystem.require_disjoint_paths(spark, inbox.folder, target)
    table = VersionedTable(spark, target, LATEST_QUOTES_SCHEMA)

    def upsert_batch(files: DataFrame, load_id: str) -> None:
        quotes = (
            parse_quotes(
                files, ["symbol", "exchange", "datetime", "last", "bid", "ask"]
            )
            .dropna(subset=["symbol", "datetime"])
            .withColumnsRenamed({"datetime": "quoted_at", "last": "last_price"})
        )
        candidates = table.read().unionByName(quotes)
        order_cols = ["quoted_at", "file_id", "quote_no"]
        table.replace(
            get_latest_per_key(candidates, ["symbol", "exchange"], order_cols), load_id
        )

    inbox.process(inbox.stream(spark, TABLE_SCHEMAS["quote_files"]), upsert_batch)
    return table.read().drop("quote_no")
