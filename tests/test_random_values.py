"""Fuzz tests comparing the library with Python's parsers on random, mostly malformed strings."""

import csv
import json
import random
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tests.support import assert_rows_equal, evaluate_expression, make_df
from tradeyard.feeds.trades import parse_json_trades
from tradeyard.functions.casts import to_amount, to_int

NUMBER_FRAGMENTS = [*"0001459", "49", "995", "9" * 8, "0" * 20, *"..eE+- \t,"]


def random_texts(fragments, max_fragments, count=20_000):
    rng = random.Random(5)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def test_to_amount_matches_python_decimal(spark):
    def parse_amount(text):
        try:
            rounded = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return rounded if abs(rounded) < 10**16 else None

    # Exponents with more than four digits are treated as unparseable, so exclude them.
    oversized_exponent = re.compile(r"[eE][+-]?0*[1-9]\d{4}")
    texts = [
        text
        for text in random_texts(NUMBER_FRAGMENTS, 7)
        if not oversized_exponent.search(text)
    ]
    actual = evaluate_expression(spark, texts, to_amount("value"))
    assert {
        text: value for text, value in actual.items() if value != parse_amount(text)
    } == {}


def test_to_int_matches_python_int(spark):
    def parse_int32(text):
        try:
            return int(text) if -(2**31) <= int(text) < 2**31 else None
        except ValueError:
            return None

    actual = evaluate_expression(
        spark, random_texts(NUMBER_FRAGMENTS, 5), to_int("value")
    )
    assert {
        text: value for text, value in actual.items() if value != parse_int32(text)
    } == {}


def test_json_object_validation_matches_python_json(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except json.JSONDecodeError:
            return False

    fragments = [*'{}[]",10 ', "{}", '{"ccy":', ',"ccy":', '"a"', "null"]
    bodies = [text for text in random_texts(fragments, 6) if text.strip()]
    lines_df = make_df(spark, "text string, body string", zip(bodies, bodies))
    result_df = parse_json_trades(lines_df).selectExpr("text", "bad_line IS NULL")
    assert_rows_equal(result_df, [(body, is_json_object(body)) for body in bodies])
