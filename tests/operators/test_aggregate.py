import pytest
from pyspark.sql.functions import col, desc

from tests.support import assert_rows_equal, make_df, get_physical_plan
from tradeyard.errors import InvalidRequest
from tradeyard.operators.aggregate import (
    AGGREGATES,
    aggregate,
    collect_distinct_lists,
    get_latest_per_key,
    get_top_n_per_group,
)


@pytest.fixture
def sales(spark):
    return make_df(
        spark, "shop string, units int", [("a", 1), ("a", 2), ("", None), (None, 4)]
    )


def test_output_columns_are_named_after_aggregate_and_column(sales):
    result_df = aggregate(
        sales, ["shop"], [("units", "sum"), ("units", "avg"), ("units", "count")]
    )
    assert result_df.columns == ["shop", "sum_units", "avg_units", "count_units"]
    assert_rows_equal(
        result_df, [("a", 3, 1.5, 2), ("", None, None, 0), (None, 4, 4.0, 1)]
    )


def test_global_aggregate_returns_one_row_even_for_empty_input(sales):
    assert_rows_equal(aggregate(sales, [], [("units", "sum")]), [(7,)])
    assert_rows_equal(aggregate(sales.limit(0), [], [("units", "sum")]), [(None,)])
    assert_rows_equal(aggregate(sales.limit(0), ["shop"], [("units", "sum")]), [])


def test_all_supported_aggregates_run(sales):
    result_df = aggregate(sales, [], [("units", name) for name in AGGREGATES])
    assert len(result_df.first()) == len(AGGREGATES)


@pytest.mark.parametrize(
    ("groups", "aggregates"),
    [
        (["town"], [("units", "sum")]),
        ([], [("price", "sum")]),
        ([], [("units", "explode")]),
        ([], []),
    ],
)
def test_rejects_unknown_columns_and_aggregates(sales, groups, aggregates):
    with pytest.raises(InvalidRequest):
        aggregate(sales, groups, aggregates)


def test_top_n_applies_group_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("parity", col("id") % 2)
    top_df = get_top_n_per_group(df, ["parity"], [desc("id")], 2, "rank")
    assert_rows_equal(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    versions = [("old", 1, 1), (None, 1, 2), ("x", 2, 1)]
    df = make_df(spark, "note string, key int, version int", versions)
    assert_rows_equal(
        get_latest_per_key(df, ["key"], ["version"]), [(None, 1, 2), ("x", 2, 1)]
    )


def test_lists_are_deduplicated_in_order_of_first_appearance(spark):
    rows = [(1, 4, "a"), (1, 2, "z"), (1, 3, None), (1, 9, "z"), (2, 1, None, "y")]
    df = make_df(spark, "record int, line int, x string, y string", rows)
    result_df = collect_distinct_lists(
        df, ["record"], "line", {"xs": col("x"), "ys": col("y")}
    )
    assert_rows_equal(result_df, [(1, 4, ["z", "a"], []), (2, 1, [], ["y"])])
