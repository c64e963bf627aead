"""Test the physical plan properties that reports need in order to scale on a large cluster."""

import re

import pytest

from tests.support import get_physical_plan
from tradeyard.jobs.customers import map_nested_customers
from tradeyard.jobs.watchlist import fill_watchlist_blanks
from tradeyard.reports import (
    booked_trades,
    daily_prices,
    feed_profile,
    trade_feed,
    trade_keys,
)

# Maps each report to the columns that it should read after column pruning.
EXPECTED_READ_COLUMNS = {
    booked_trades.amount_subtotals: {"trade_amount", "trade_ccy", "trader_id"},
    booked_trades.daily_currency_running_totals: {
        "trade_amount",
        "trade_ccy",
        "trade_date",
    },
    booked_trades.estimate_amount_quantiles: {"trade_amount", "trade_ccy"},
    daily_prices.daily_quote_summary: {"file_id", "body"},
    feed_profile.find_hot_trade_keys: set(feed_profile.KEY_COLUMNS),
    trade_feed.amount_by_counterparty_region: {"amount", "ccy", "cpty_id", "region"},
    trade_feed.trade_control_totals: {"amount", "trade_date"},
    trade_keys.balanced_trade_id_ranges: {"trade_id"},
}


@pytest.mark.parametrize(
    "report", EXPECTED_READ_COLUMNS, ids=lambda report: report.__name__
)
def test_reports_prune_columns_and_aggregate_before_first_shuffle(
    spark, sample_dir, report
):
    plan = get_physical_plan(report(spark, sample_dir))
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", schemas)) == EXPECTED_READ_COLUMNS[report]
    pre_shuffle_plan = plan.partition("FileScan")[0].rpartition("Exchange")[2]
    assert "partial_" in pre_shuffle_plan
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_unmapped_nested_field_is_pruned(spark, sample_dir):
    assert "street" not in get_physical_plan(map_nested_customers(spark, sample_dir))


def test_preview_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(trade_feed.preview_first_trades(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "report",
    [
        trade_feed.number_trade_lines,
        trade_keys.find_trade_id_gaps,
        fill_watchlist_blanks,
    ],
)
def test_only_chunk_aggregates_are_shuffled_to_single_partition(
    spark, sample_dir, report
):
    plan_lines = get_physical_plan(report(spark, sample_dir)).splitlines()
    single_partition_inputs = [
        child
        for line, child in zip(plan_lines, plan_lines[1:])
        if "SinglePartition" in line
    ]
    chunk_aggregate_pattern = re.compile(r"Aggregate\(keys?=\[_chunk#\d+\]")
    assert single_partition_inputs and all(
        map(chunk_aggregate_pattern.search, single_partition_inputs)
    )
