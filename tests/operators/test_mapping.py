from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, make_df
from tradeyard.errors import InvalidRequest
from tradeyard.operators.mapping import align_to_schema, apply_mapping
from tradeyard.schemas import as_struct


@pytest.fixture
def rows(spark):
    schema = "amount string, `a.b` string, a struct<b: string, c: string>"
    return make_df(
        spark, schema, [("1.005", "flat", {"b": "nested", "c": "7"}), ("secret", None)]
    )


def test_columns_follow_mapping_order_and_unmapped_columns_are_dropped(rows):
    mapped_df = apply_mapping(
        rows, [("a.c", "number", "int"), ("amount", "long", "sum", "decimal")]
    )
    assert mapped_df.dtypes == [("number", "int"), ("sum", "decimal(18,2)")]
    assert_rows_equal(mapped_df, [(7, Decimal("1.01")), (None, None)])


def test_exact_column_name_takes_precedence_over_nested_path(rows):
    assert_rows_equal(
        apply_mapping(rows, [("a.b", "x", "string")]), [("flat",), (None,)]
    )


@pytest.mark.parametrize(
    ("mapping", "complaint"),
    [
        ([], "empty"),
        ([("missing", "x", "string")], "no field"),
        ([("amount.deeper", "x", "string")], "no field"),
        ([("amount", "x", "string"), ("a.c", "X", "string")], "repeats"),
        ([("amount", "x", "money")], "unknown type"),
        ([("amount", "x")], "three or four"),
    ],
)
def test_rejects_invalid_mapping(rows, mapping, complaint):
    with pytest.raises(InvalidRequest, match=complaint):
        apply_mapping(rows, mapping)


def test_strict_mode_raises_on_invalid_value_without_leaking_it(rows):
    assert_rows_equal(
        apply_mapping(rows, [("a.c", "x", "int")], strict=True), [(7,), (None,)]
    )
    with pytest.raises(
        Exception, match="amount holds a value that is no decimal"
    ) as exc_info:
        apply_mapping(rows, [("amount", "x", "decimal")], strict=True).collect()
    assert "secret" not in str(exc_info.value)


def test_strict_mode_validates_declared_source_type(rows):
    with pytest.raises(InvalidRequest, match="not long"):
        apply_mapping(rows, [("amount", "long", "x", "string")], strict=True)


def test_align_to_schema_matches_by_name_and_fills_missing_columns_with_null(spark):
    schema = as_struct("id bigint, note string, amount decimal(18,2)")
    aligned_df = align_to_schema(
        make_df(spark, "AMOUNT int, id string", [(3, "12")]), schema
    )
    assert aligned_df.schema.simpleString() == schema.simpleString()
    assert_rows_equal(aligned_df, [(12, None, Decimal(3))])
    with pytest.raises(InvalidRequest, match="surplus"):
        align_to_schema(make_df(spark, "surplus int", []), schema)
