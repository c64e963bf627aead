from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, make_df, write_files
from tests.trade_files import RAW_ROWS, TRADE_FILES
from tradeyard.errors import InvalidRequest
from tradeyard.feeds.quotes import parse_quotes
from tradeyard.feeds.trades import (
    parse_json_trades,
    read_json_trades,
    read_trade_files,
    to_typed_trades,
)
from tradeyard.feeds.watchlist import assign_lines_to_records


def test_cleans_and_casts_csv_without_guid_column(spark, tmp_path):
    text = "trade_type,amount,ccy,trade_date,trader_id,cpty_id\n"
    text += "FXSPOT, 250, EUR, 03-07-2021, 3, null"
    trades_df = to_typed_trades(
        read_trade_files(spark, write_files(tmp_path, {"a.csv": text})), "guid"
    )
    assert_rows_equal(
        trades_df,
        [(None, "FXSPOT", Decimal(250), "EUR", datetime(2021, 7, 3), 3, None)],
    )


def test_empty_directory_returns_no_trades_and_wrong_schema_raises(spark, tmp_path):
    assert_rows_equal(read_trade_files(spark, str(tmp_path)), [])
    with pytest.raises(InvalidRequest, match="amount"):
        read_trade_files(
            spark, write_files(tmp_path, {"cars.csv": "car,year\nZoom,2001\n"})
        )


def test_extracts_json_fields_case_sensitively_as_strings(spark, tmp_path):
    lines = [
        '{"ccy": "first", "ccy": " EUR", "CCY": "other", "trade_amount": 12, "trade_type": ""}',
        '{"cpty_id": null, "trader_id": true, "trade_date": [1, "a"], "trade_type": "\\u00e6"}',
        "  ",
    ]
    trades_df = read_json_trades(
        spark, write_files(tmp_path, {"a/b.json": "\n".join(lines)})
    )
    expected = [
        ("", "12", " EUR", None, None, None),
        ("æ", None, None, '[1,"a"]', "true", None),
    ]
    assert_rows_equal(trades_df, [(*fields, None) for fields in expected])


def test_reads_legacy_and_current_csv_schemas_together(spark, tmp_path):
    legacy_csv = (
        "trade_type,amount,ccy,trade_date,cpty_id,trader_id\nFX,1,EUR,today,5,3\n"
    )
    raw_df = read_trade_files(
        spark, write_files(tmp_path, {"0 old.csv": legacy_csv} | TRADE_FILES)
    )
    assert_rows_equal(raw_df, [*RAW_ROWS, (None, "FX", "1", "EUR", "today", "3", "5")])


def test_quoted_and_unquoted_json_numbers_parse_to_same_string(spark):
    numbers = [
        "7.0",
        "12.50",
        "1e2",
        "1.234567890123456789e15",
        "1" * 40,
        "-0",
        "1E400",
    ]
    template = '{"note": "1, \\"2", "trade_amount": %s , "cpty_id": "%s", "ccy": [%s]}'
    lines_df = make_df(
        spark, "body string", [(template % ((number,) * 3),) for number in numbers]
    )
    parsed_df = parse_json_trades(lines_df).select("trade_amount", "cpty_id", "ccy")
    assert_rows_equal(
        parsed_df, [(number, number, f"[{number}]") for number in numbers]
    )


def test_line_that_is_not_a_single_json_object_is_kept_as_corrupt_record(
    spark, tmp_path
):
    # Synthetic test data; each line is malformed in a way that some lenient JSON parsers accept.
    lines = ['{"a": 1,}', '{"a": NaN}', "{'a': 1}", '{"a": 01}']
    lines += ["{} {}", "{},{}", "{}]", "[{}]", "null"]
    trades_df = read_json_trades(
        spark, write_files(tmp_path, {"a.json": "\n".join(lines)})
    )
    assert_rows_equal(trades_df, [(*[None] * 6, line) for line in lines])


def test_integer_field_is_null_for_non_integer_json_values(spark):
    body = (
        '[{"delaymin": 5}, {"delaymin": "5"}, {"delaymin": 5.5}, {"delaymin": true}, '
    )
    body += '{"delaymin": 15.0}, {"delaymin": 1e2}]'
    quotes_df = parse_quotes(make_df(spark, "body string", [(body,)]), ["delaymin"])
    assert_rows_equal(
        quotes_df, [(0, 5), (1, None), (2, None), (3, None), (4, None), (5, None)]
    )


def test_assigns_watchlist_continuation_lines_to_preceding_record(spark):
    lines_df = make_df(
        spark, "line_id bigint, c0 string", [(1, None), (5, "a"), (7, "N/A"), (9, "a")]
    )
    result_df = assign_lines_to_records(lines_df).select(
        "line_id", "record_line", "entity_id"
    )
    assert_rows_equal(result_df, [(5, 5, "a"), (7, 5, "a"), (9, 9, "a")])
