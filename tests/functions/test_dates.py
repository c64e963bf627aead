from datetime import UTC, date, datetime

from pyspark.sql.functions import col, struct

from tests.support import evaluate_expression
from tradeyard.functions.dates import (
    day_first_timestamp,
    parse_iso_timestamp,
    utc_date,
    utc_month,
)


def test_day_first_date_parses_to_utc_midnight(spark):
    expected = {
        " 03-07-2021 ": datetime(2021, 7, 3),
        "29-02-2020": datetime(2020, 2, 29),
    }
    assert (
        evaluate_expression(spark, expected, day_first_timestamp("value")) == expected
    )


def test_parses_only_valid_calendar_dates(spark):
    def datetime_or_none(year, month, day):
        try:
            return datetime(year, month, day)
        except ValueError:
            return None

    expected = {
        f"{day:02}-{month:02}-{year:04}": datetime_or_none(year, month, day)
        for year in (0, 1900, 2000, 2021, 9999)
        for month in range(14)
        for day in range(33)
    }
    assert (
        evaluate_expression(spark, expected, day_first_timestamp("value")) == expected
    )


def test_unsupported_date_formats_return_null(spark):
    inputs = [
        "3-7-2021",
        "03/07/2021",
        "2021-07-03",
        "03-07-21",
        "03-07-2021\t",
        "3 -07-2021",
        "",
    ]
    assert evaluate_expression(
        spark, inputs, day_first_timestamp("value")
    ) == dict.fromkeys(inputs)


def test_iso_timestamp_requires_utc_offset(spark):
    expected = {
        "2021-03-01T23:30:00-02:00": datetime(2021, 3, 2, 1, 30),
        "2021-03-02T07:00:00.25+0530": datetime(2021, 3, 2, 1, 30, 0, 250_000),
        "2021-03-02T01:30Z": datetime(2021, 3, 2, 1, 30),
        "2021-03-02T01:30:00": None,
        "2021-02-30T01:30:00Z": None,
        "2021-03-02": None,
    }
    assert (
        evaluate_expression(spark, expected, parse_iso_timestamp(col("value")))
        == expected
    )


def test_extracts_date_and_month_in_utc(spark):
    timestamps = [
        datetime(2021, 6, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, tzinfo=UTC),
    ]
    actual = evaluate_expression(
        spark, timestamps, struct(utc_date("value"), utc_month("value")), "timestamp"
    )
    assert list(actual.values()) == [
        (date(2021, 6, 1), "2021-06"),
        (date(1969, 12, 31), "1969-12"),
    ]
