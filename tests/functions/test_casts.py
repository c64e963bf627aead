from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StringType

from tests.support import evaluate_expression
from tradeyard.functions.casts import (
    AMOUNT_TYPE,
    lenient_cast,
    to_amount,
    to_int,
    to_long,
)
from tradeyard.runtime.session import session_settings


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_to_amount_accepts_signs_exponents_and_surrounding_whitespace(spark, ansi):
    expected = {
        " 12.345": Decimal("12.35"),
        "-12.345": Decimal("-12.35"),
        "0.004": Decimal("0.00"),
        "+4000\t": Decimal(4000),
        "1.5E6": Decimal(1_500_000),
        ".5": Decimal("0.50"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
    }
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate_expression(spark, expected, to_amount("value")) == expected


def test_to_amount_returns_null_for_invalid_or_overflowing_values(spark):
    inputs = [
        "",
        "n/a",
        "1,200.00",
        "NaN",
        "1 2",
        "١٢",
        "9999999999999999.995",
        "1e999999999",
        None,
    ]
    assert evaluate_expression(spark, inputs, to_amount("value")) == dict.fromkeys(
        inputs
    )


def test_to_int_and_to_long_accept_only_in_range_integers(spark):
    expected = {
        " 9": 9,
        "009": 9,
        "+23": 23,
        "8.0": None,
        " null": None,
        "2147483648": None,
    }
    assert evaluate_expression(spark, expected, to_int("value")) == expected
    expected_long = {"2147483648": 2**31, "9223372036854775808": None}
    assert evaluate_expression(spark, expected_long, to_long("value")) == expected_long


def test_decimal_to_long_cast_truncates_toward_zero(spark):
    long_col = lenient_cast(col("value"), AMOUNT_TYPE, LongType())
    expected = {Decimal("12.70"): 12, Decimal("-12.70"): -12, None: None}
    assert evaluate_expression(spark, expected, long_col, "decimal(18,2)") == expected


def test_double_to_string_cast_keeps_decimal_place(spark):
    string_col = lenient_cast(col("value"), DoubleType(), StringType())
    assert evaluate_expression(spark, [150.0, 170.7], string_col, "double") == {
        150.0: "150.0",
        170.7: "170.7",
    }
