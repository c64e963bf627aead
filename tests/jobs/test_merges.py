import logging
from decimal import Decimal
from pathlib import Path

import pytest

from tests.awkward_tables import utc_datetime
from tests.support import (
    assert_rows_equal,
    list_data_files,
    make_df,
    snapshot_files,
    stopped_at,
    write_tables,
)
from tradeyard.catalog.entries import unregister_table
from tradeyard.jobs.merges import (
    remove_double_loaded_trades,
    upsert_counterparties,
    upsert_trade_corrections,
)
from tradeyard.sinks.table_folders import TableFolder

LINE_SCHEMA = (
    "line_id bigint, delivered_at timestamp, guid string, amount string, ccy string"
)
LOADS = {
    "early": [
        (1, utc_datetime("2021-01-05"), "moves", "1", "SEK"),
        (2, utc_datetime("2021-01-05"), "stays", "2", "USD"),
        (3, utc_datetime("2021-02-01"), "tied", "3", "EUR"),
        (4, utc_datetime("2021-01-05"), " ", "4", "EUR"),
    ],
    "late": [
        (5, utc_datetime("2021-02-01"), " MOVES", "5", " DKK"),
        (6, utc_datetime("2021-01-04"), "stays", "6", "GBP"),
        (7, utc_datetime("2021-02-01"), "tied", "n/a", ""),
    ],
}
EXPECTED_CURRENT_ROWS = [
    ("moves", 5, Decimal(5), "DKK"),
    ("stays", 2, Decimal(2), "USD"),
    ("tied", 7, None, None),
]


@pytest.fixture
def merge(spark, tmp_path, table, target):
    def run_upsert(load_name):
        feed_df = make_df(spark, LINE_SCHEMA, LOADS[load_name])
        rejects_path = str(tmp_path / "rejects")
        current_df = upsert_trade_corrections(
            spark, feed_df, load_name, table, target, rejects_path
        )
        return current_df.drop("delivered_at")

    return run_upsert


def test_upsert_is_order_independent_and_idempotent(spark, merge, tmp_path):
    merge("late")
    merge("early")
    assert_rows_equal(merge("early"), EXPECTED_CURRENT_ROWS)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "rejects")).select("line_id"), [(4,)]
    )


def test_interrupted_upsert_can_be_retried_and_rewrites_only_changed_partitions(
    spark, merge, table, target
):
    merge("early")
    usd_snapshot = snapshot_files(Path(target, "trade_ccy=USD"))
    with stopped_at(TableFolder, "_complete"):
        merge("late")
    unregister_table(spark, table)
    assert_rows_equal(merge("late"), EXPECTED_CURRENT_ROWS)
    assert list_data_files(Path(target, "trade_ccy=SEK")) == []
    assert snapshot_files(Path(target, "trade_ccy=USD")) == usd_snapshot


def test_counterparty_upsert_is_idempotent(spark, awkward_dir, target, caplog):
    with caplog.at_level(logging.INFO, "tradeyard"):
        upsert_counterparties(spark, awkward_dir, target)
    assert "{'inserted': 4, 'updated': 3, 'unchanged': 2, 'kept': 2}" in caplog.text
    rerun_df = upsert_counterparties(spark, awkward_dir, target)
    assert_rows_equal(
        rerun_df.groupBy("action").count(), [("unchanged", 9), ("kept", 2)]
    )


def test_deduplication_maps_removed_ids_to_retained_ids(spark, tmp_path, target):
    trades = [(9, None), (4, None), (6, None), (5, ""), (7, "FX"), (8, "FX")]
    data_dir = write_tables(tmp_path / "data", booked_trades=trades)
    remove_double_loaded_trades(spark, data_dir, target)
    assert_rows_equal(spark.read.parquet(f"{target}/removed"), [(9, 4), (6, 4), (8, 7)])
