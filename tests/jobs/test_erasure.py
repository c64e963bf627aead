import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows_equal,
    list_data_files,
    make_df,
    snapshot_files,
    stopped_at,
    write_files,
)
from tests.trade_files import RAW_ROWS
from tradeyard.catalog.entries import unregister_table, read_table
from tradeyard.feeds.accounts import read_account_files
from tradeyard.jobs.erasure import (
    ErasureCounts,
    delete_trades_by_guid,
    erase_account_holders,
    erase_from_partitioned_accounts,
    erase_holders_at_positions,
    publish_accounts,
)
from tradeyard.schemas import TABLE_SCHEMAS
from tradeyard.sinks.table_folders import TableFolder
from tradeyard.sources.csv_files import read_csv
from tradeyard.sources.csv_format import CsvFormat

# These CPR (personal ID) numbers are synthetic.
LEAVING = "0100800001"
STAYING = "0200700002"
UNKNOWN = "0300600003"
REQUESTS = [
    (1, "cpr", LEAVING),
    (2, "cpr", UNKNOWN),
    (3, "CPR", STAYING),
    (4, "guid", "g1"),
]
ACCOUNTS = [
    (1, 5, "DKK", 1, LEAVING),
    (2, -6, "DKK", 2, STAYING),
    (3, 7, "SEK", 3, LEAVING),
    (4, 8, "EUR", 4, None),
]


@pytest.fixture
def requests(spark):
    return make_df(spark, TABLE_SCHEMAS["erasure_requests"], REQUESTS)


@pytest.fixture
def account_files(tmp_path):
    lines = [
        ",".join(str(field or "") for field in account[1:]) for account in ACCOUNTS
    ]
    text = "\n".join(["balance,ccy,bank_account_id,cpr", *lines])
    return write_files(tmp_path / "accounts", {"a.csv": text})


def test_erases_account_holder_from_output_without_logging_cpr(
    spark, account_files, requests, target, caplog
):
    source_snapshot = snapshot_files(account_files)
    with caplog.at_level(logging.DEBUG, "tradeyard"):
        counts = erase_account_holders(spark, account_files, requests, target)
    assert counts == ErasureCounts(4, 2, 1)
    assert_rows_equal(
        read_account_files(spark, target),
        [(STAYING, -6, "DKK", 2), (None, 8, "EUR", 4)],
    )
    assert "rows_before=4" in caplog.text and LEAVING not in caplog.text
    assert snapshot_files(account_files) == source_snapshot
    assert erase_account_holders(
        spark, target, requests, f"{target}-2"
    ) == ErasureCounts(2, 2, 2)


def test_erasure_by_position_removes_all_rows_for_account_holder(
    spark, account_files, target
):
    counts = erase_holders_at_positions(spark, account_files, target, [6, 3])
    assert counts == ErasureCounts(4, 2, 0)
    assert_rows_equal(read_csv(spark, target).select("cpr"), [(STAYING,), (None,)])


def test_deletes_all_rows_with_exact_guid_match(spark, trade_files, requests, target):
    assert delete_trades_by_guid(spark, trade_files, requests, target) == ErasureCounts(
        6, 4, 0
    )
    assert_rows_equal(read_csv(spark, target), RAW_ROWS[2:])


@pytest.mark.parametrize("multiline", [False, True])
def test_erasure_handles_mixed_line_endings(
    spark, tmp_path, requests, target, multiline
):
    text = f"balance,cpr\n1,{STAYING}\n2,{LEAVING}\r\n3,{STAYING}\r\n"
    source_dir = write_files(tmp_path / "accounts", {"a.csv": text})
    counts = erase_account_holders(
        spark, source_dir, requests, target, CsvFormat(multiline=multiline)
    )
    assert counts == ErasureCounts(3, 2, 1)


@pytest.mark.parametrize("stop", [None, "_complete", "_empty", "_move_in"])
def test_erased_rows_are_purged_from_all_data_files(
    spark, requests, table, target, stop
):
    accounts_df = make_df(spark, TABLE_SCHEMAS["bank_accounts"], ACCOUNTS)
    publish_accounts(spark, accounts_df, table, target, shards=1)
    unaffected_snapshot = snapshot_files(Path(target, "ccy=EUR"))
    if stop:
        with stopped_at(TableFolder, stop, after=stop != "_complete"):
            erase_from_partitioned_accounts(spark, requests, table)
    unregister_table(spark, table)
    erase_from_partitioned_accounts(spark, requests, table, target)

    assert_rows_equal(read_table(spark, table).select("line_id"), [(2,), (4,)])
    assert all(
        LEAVING not in pq.read_table(file)["cpr"].to_pylist()
        for file in list_data_files(target)
    )
    assert snapshot_files(Path(target, "ccy=EUR")) == unaffected_snapshot
    rerun_df = erase_from_partitioned_accounts(spark, requests, table)
    assert_rows_equal(rerun_df.select("ccy", "rows_erased"), [("DKK", 0), ("EUR", 0)])


def test_erasure_rewrites_small_part_of_partition_and_reuses_staged_files(
    spark, requests, table, target
):
    accounts = [(n, 1, "DKK", n, f"{n:010d}") for n in range(800)] + ACCOUNTS[:1]
    publish_accounts(
        spark, make_df(spark, TABLE_SCHEMAS["bank_accounts"], accounts), table, target
    )
    original_files = set(list_data_files(target))
    with stopped_at(TableFolder, "_complete"):
        erase_from_partitioned_accounts(spark, requests, table)
    staged_inodes = {
        file.stat().st_ino for file in set(list_data_files(target)) - original_files
    }
    erase_from_partitioned_accounts(spark, requests, table)

    new_files = set(list_data_files(target)) - original_files
    assert {file.stat().st_ino for file in new_files} == staged_inodes
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) < 100
    assert read_table(spark, table).count() == 800
