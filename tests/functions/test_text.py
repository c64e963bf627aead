from pyspark.sql.functions import col

from tests.support import evaluate_expression
from tradeyard.functions.draws import zero_pad
from tradeyard.functions.names import sql_text
from tradeyard.functions.text import (
    BLANK_MARKERS,
    blank_to_null,
    normalize_key_loosely,
    trim_to_null,
)


def test_trim_to_null_strips_spaces_but_not_tabs(spark):
    expected = {" EUR ": "EUR", "USD\t": "USD\t", "  ": None, "": None, None: None}
    assert evaluate_expression(spark, expected, trim_to_null("value")) == expected


def test_blank_to_null_matches_markers_exactly(spark):
    expected = dict.fromkeys(BLANK_MARKERS) | {
        text: text for text in (" null", "  ", "Null", "0")
    }
    assert evaluate_expression(spark, expected, blank_to_null("value")) == expected


def test_key_normalization_ignores_case_spaces_and_hyphens(spark):
    expected = {" AB-c d": "abcd", " - ": "", None: None}
    assert (
        evaluate_expression(spark, expected, normalize_key_loosely("value")) == expected
    )


def test_zero_pad_does_not_truncate(spark):
    padded = evaluate_expression(spark, [7, 12345], zero_pad(col("value"), 4), "int")
    assert padded == {7: "0007", 12345: "12345"}


def test_sql_literal_round_trips_special_characters(spark):
    inputs = ["it's", "back\\slash\\", "${spark.app.name}", "two\nlines", None]
    assert (
        list(spark.sql("SELECT " + ", ".join(map(sql_text, inputs))).first()) == inputs
    )
