import pytest

from tests.support import assert_rows_equal, make_df
from tradeyard.errors import InvalidRequest
from tradeyard.operators.erasure import count_matches, drop_matching_keys


@pytest.mark.parametrize("is_large", [False, True])
def test_drops_all_matching_rows_and_ignores_null_or_empty_keys(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("no_broadcast")
    df = make_df(
        spark, "key string", [(key,) for key in ("x", "y", "x", "X", " x", "", None)]
    )
    keys_df = make_df(
        spark, "wanted string", [(key,) for key in ("x", "x", "z", "z", "", None)]
    )
    assert_rows_equal(
        drop_matching_keys(df, "key", keys_df),
        [("y",), ("X",), (" x",), ("",), (None,)],
    )
    assert count_matches(df, "key", keys_df) == (2, 1)


def test_supports_numeric_keys(spark):
    assert_rows_equal(
        drop_matching_keys(spark.range(4), "id", spark.range(1, 3)), [(0,), (3,)]
    )


def test_rejects_keys_with_multiple_columns(spark):
    with pytest.raises(InvalidRequest, match="one column"):
        drop_matching_keys(spark.range(4), "id", spark.range(1).select("id", "id"))
