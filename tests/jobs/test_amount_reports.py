from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, list_data_files, collect_rows, write_files
from tests.trade_files import HEADER
from tradeyard.jobs.amount_reports import (
    amount_by_trader,
    record_run_metrics,
    update_trader_report,
    write_amount_reports,
)
from tradeyard.sinks.tables import publish_table
from tradeyard.sources.csv_format import CsvFormat
from tradeyard.sources.tables import load_table

EXPECTED_BY_TRADER = [(1, Decimal("250.02")), (2, Decimal(-10)), (None, None)]
EXPECTED_BY_CURRENCY = [
    ("EUR", Decimal("250.02")),
    ("EURO", Decimal(-10)),
    ("DKK", None),
    (None, None),
]


def test_normalizes_trader_ids_before_grouping(spark, trade_files):
    assert_rows_equal(amount_by_trader(spark, trade_files), EXPECTED_BY_TRADER)


def test_unquoted_thousands_separator_raises_malformed_line_error(spark, tmp_path):
    source_dir = write_files(
        tmp_path, {"a.csv": HEADER + "g,FX,1,500,EUR,03-07-2021,1,5\n"}
    )
    with pytest.raises(Exception, match="malformed line"):
        amount_by_trader(spark, source_dir).collect()


def test_supports_custom_csv_dialect(spark, tmp_path):
    text = HEADER.replace(",", ";") + "g;'it''s; \"FX';2;EUR;03-07-2021;1;5\n"
    dialect = CsvFormat(separator=";", quote="'")
    assert_rows_equal(
        amount_by_trader(spark, write_files(tmp_path, {"a.csv": text}), dialect),
        [(1, 2)],
    )


def test_rerun_overwrites_both_single_file_reports(spark, trade_files, target):
    write_amount_reports(spark, trade_files, target)
    assert_rows_equal(
        write_amount_reports(spark, trade_files, target),
        [
            ("by_trader", trader_id, None, total)
            for trader_id, total in EXPECTED_BY_TRADER
        ]
        + [("by_ccy", None, ccy, total) for ccy, total in EXPECTED_BY_CURRENCY],
    )
    assert [file.parent.name for file in list_data_files(target)] == [
        "by_ccy",
        "by_trader",
    ]


def test_appends_two_run_metrics_and_preserves_history(spark, data_dir, table, target):
    start_time = datetime.now(UTC).replace(tzinfo=None)
    publish_table(
        load_table(spark, data_dir, "perf_metrics"), table, f"{target}/timings"
    )
    metrics_df = record_run_metrics(
        spark, load_table(spark, data_dir, "booked_trades"), table, target
    )
    history = collect_rows(load_table(spark, data_dir, "perf_metrics"))
    assert_rows_equal(metrics_df.filter("NOT is_new").drop("is_new"), history)

    max_id = max((row[0] for row in history), default=0)
    first, second = sorted(collect_rows(metrics_df.filter("is_new")))
    assert first[:2] == (max_id + 1, "amount-by-trader")
    assert second[:2] == (max_id + 2, "amount-by-ccy")
    assert first[2] > 0 and second[2] > 0 and start_time < first[3] < second[3]
