"""Streaming tests that simulate a worst-case crash: after a batch is written, before its commit."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward_tables import CPTY, utc_datetime
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    list_data_files,
    make_df,
    stopped_at,
    write_files,
)
from tests.trade_files import HEADER
from tradeyard.catalog.entries import read_table
from tradeyard.schemas import TABLE_SCHEMAS
from tradeyard.sinks.table_folders import TableFolder
from tradeyard.sinks.tables import publish_table
from tradeyard.sinks.versioned import VersionedTable
from tradeyard.streaming import trades
from tradeyard.streaming.erasure_requests import stream_erasure_requests
from tradeyard.streaming.inbox import Inbox, reset_inbox
from tradeyard.streaming.latest_quotes import stream_latest_quotes


@pytest.fixture
def inbox(tmp_path, state_dir):
    (tmp_path / "inbox").mkdir()
    return Inbox(str(tmp_path / "inbox"), state_dir)


@pytest.fixture
def deliver(spark, inbox):
    file_ids = count()

    def write_input_file(table_name, *rows):
        path = Path(inbox.folder, f"{next(file_ids)}.parquet")
        pq.write_table(make_arrow_table(TABLE_SCHEMAS[table_name], rows), path)

    return write_input_file


def deliver_csv(inbox, line_id):
    text = f"line_id,{HEADER}{line_id},g,FXSPOT, 1.005, EUR,03-07-2021,009,null\n"
    write_files(Path(inbox.folder), {"day/.arriving": text})
    return Path(inbox.folder, "day/.arriving").rename(
        Path(inbox.folder, f"day/{line_id}.csv")
    )


def test_each_file_is_loaded_exactly_once_until_reset(spark, inbox, target):
    run = partial(trades.stream_new_trade_files, spark, inbox, target)
    parsed_values = (
        "g",
        "FXSPOT",
        Decimal("1.01"),
        "EUR",
        datetime(2021, 7, 3),
        9,
        None,
    )
    assert_rows_equal(run(), [])
    deliver_csv(inbox, 1)
    with stopped_at(trades, "append_load", after=True):
        run()
    # Simulate a file copied in with its original, much older modification time.
    os.utime(deliver_csv(inbox, 2), (10**9, 10**9))
    assert_rows_equal(run(), [(1, *parsed_values), (2, *parsed_values)])
    assert run().count() == 2
    reset_inbox(spark, inbox.state_dir)
    assert run().count() == 4


def test_unclosed_quote_fails_stream_until_file_is_fixed(spark, inbox, target):
    file = deliver_csv(inbox, 1)
    valid_csv = file.read_text()
    # Deliberately corrupt the file with an unclosed quote.
    file.write_text(valid_csv.replace("null", '"null') + valid_csv.splitlines()[1])
    with pytest.raises(Exception, match="malformed line"):
        trades.stream_new_trade_files(spark, inbox, target)
    file.write_text(valid_csv)
    assert trades.stream_new_trade_files(spark, inbox, target).count() == 1


def test_backlog_is_split_into_micro_batches(spark, inbox, target):
    for line_id in range(3):
        deliver_csv(inbox, line_id)
    assert (
        trades.stream_new_trade_files(
            spark, replace(inbox, batch_bytes=1), target
        ).count()
        == 3
    )
    assert len({file.parent for file in list_data_files(target)}) == 3


def test_polling_stream_picks_up_new_files_while_running(spark, inbox, target):
    with ThreadPoolExecutor() as pool:
        polling_inbox = replace(inbox, poll_seconds=1)
        future = pool.submit(
            trades.stream_new_trade_files, spark, polling_inbox, target
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        deliver_csv(inbox, 1)
        try:
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().count() == 1


def test_deduplicates_trades_across_batches_and_restarts(spark, inbox, deliver, target):
    run = partial(trades.stream_distinct_trades, spark, inbox, target)
    trade = {"guid": "a", "amount": "1"}
    blank_guid_trade = {"guid": " ", "amount": "9"}
    deliver("fx_trades", trade, trade, blank_guid_trade, blank_guid_trade)
    run()
    deliver(
        "fx_trades",
        {"guid": " A", "amount": "1 ", "ccy": ""},
        {"guid": "a", "amount": "2"},
    )
    with stopped_at(trades, "append_load", after=True):
        run()
    deliver("fx_trades", trade, {"guid": "a", "amount": "2"}, blank_guid_trade)
    assert_rows_equal(
        run().select("guid", "amount"), [("a", "1"), ("a", "2"), *[(None, "9")] * 3]
    )


def test_daily_totals_include_late_data_and_count_each_batch_once(
    spark, inbox, deliver, target
):
    def make_trade(delivered_at, trade_date="01-06-2021"):
        return {
            "delivered_at": utc_datetime(delivered_at),
            "trade_date": trade_date,
            "amount": "10",
        }

    run = partial(trades.stream_daily_currency_totals, spark, inbox, target)
    deliver(
        "fx_trades",
        make_trade("2021-06-08T23:59:59"),
        make_trade("2021-06-01", "00-06-2021"),
    )
    with stopped_at(VersionedTable, "replace", after=True):
        run()
    deliver("fx_trades", make_trade("2021-06-09"), make_trade("2022-01-01"))
    assert_rows_equal(run(), [(date(2021, 6, 1), None, 3, Decimal(30), 2)])


def test_json_trades_are_enriched_or_rejected_exactly_once(
    spark, inbox, deliver, tmp_path, target
):
    cpty_df = make_df(spark, TABLE_SCHEMAS["cpty"], CPTY)
    rejects_path = str(tmp_path / "rejects")
    run = partial(
        trades.stream_enriched_json_trades, spark, inbox, cpty_df, target, rejects_path
    )
    # The truncated JSON line is synthetic test data.
    deliver(
        "trade_json_lines", (1, "f", '{"cpty_id": 1}'), (2, "f", "{cut"), (3, "f", " ")
    )
    with stopped_at(trades, "append_load", after=True):
        run()
    deliver("trade_json_lines", (4, "f", '{"cpty_id": "404", "ccy": " EUR"}'))
    assert_rows_equal(
        run(), [(1, None, None, 1, "ACME", "North"), (4, None, "EUR", 404, None, None)]
    )
    assert_rows_equal(
        spark.read.parquet(rejects_path).select("line_id", "bad_line"), [(2, "{cut")]
    )


def test_erasure_requests_are_marked_processed_only_after_both_tables_are_purged(
    spark, inbox, deliver, tmp_path, table, target
):
    for key in ("cpr", "guid"):
        df = make_df(
            spark,
            f"{key} string, ccy string",
            [("x", "EUR"), ("y", "EUR"), ("z", None)],
        )
        publish_table(df, table + key, str(tmp_path / key), ["ccy"])
    run = partial(
        stream_erasure_requests, spark, inbox, f"{table}cpr", f"{table}guid", target
    )
    deliver("erasure_requests", (1, "cpr", "x"), (2, "guid", "y"), (3, "name", "z"))
    with stopped_at(TableFolder, "_complete"):
        run()
    assert not Path(target).exists()

    deliver("erasure_requests", (1, "cpr", "x"), (4, "cpr", "z"))
    assert_rows_equal(run(), [(1,), (2,), (3,), (4,)])
    assert_rows_equal(read_table(spark, f"{table}cpr"), [("y", "EUR")])
    assert_rows_equal(read_table(spark, f"{table}guid"), [("x", "EUR"), ("z", None)])


def test_older_quote_does_not_overwrite_newer_quote(spark, inbox, deliver, target):
    def make_quote(symbol, hour, **prices):
        return {
            "symbol": symbol,
            "datetime": f"2021-03-01T{hour}:00:00Z",
            "pricedata": prices,
        }

    run = partial(stream_latest_quotes, spark, inbox, target)
    deliver(
        "quote_files",
        (
            5,
            json.dumps(
                [make_quote("A", 12, last=1), make_quote("B", 12, last=2, bid=2)]
            ),
        ),
    )
    with stopped_at(VersionedTable, "replace", after=True):
        run()
    next_quotes = [
        make_quote("A", 11, last=3),
        make_quote("B", 12, last=4),
        make_quote("B", 12, last=5),
    ]
    deliver(
        "quote_files",
        (6, json.dumps(next_quotes)),
        (4, json.dumps(make_quote("A", 12, last=6))),
    )
    result_df = run().select("symbol", "file_id", "last_price", "bid")
    assert_rows_equal(result_df, [("A", 5, 1.0, None), ("B", 6, 5.0, None)])
