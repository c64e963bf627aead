"""Test approximate reports against exact results computed in Python."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.support import collect_rows, write_tables
from tradeyard.reports.booked_trades import estimate_amount_quantiles
from tradeyard.reports.feed_profile import (
    FOLDER_CANDIDATES,
    estimate_partition_counts,
    partition_profile,
)
from tradeyard.reports.trade_keys import balanced_trade_id_ranges
from tradeyard.sources.tables import load_table


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write more trades than a quantile sketch can store exactly, with increasingly sparse IDs."""
    rng = random.Random(4)
    trades = [
        (n**3, None, Decimal(rng.randrange(-999, 10**9)) / 100) for n in range(150_000)
    ]
    return write_tables(tmp_path_factory.mktemp("large"), booked_trades=trades)


@pytest.fixture
def tiny_dir(spark, tmp_path):
    return write_tables(tmp_path, booked_trades=[(n * n,) for n in range(15)])


@pytest.fixture(params=["sample", "awkward", "empty", "tiny", "large"])
def trades_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, trades_dir):
    amounts = defaultdict(list)
    trades_df = load_table(spark, trades_dir, "booked_trades").dropna(
        subset="trade_amount"
    )
    for currency, amount in collect_rows(
        trades_df.orderBy("trade_amount").select("trade_ccy", "trade_amount")
    ):
        amounts[currency].append(amount)
    estimates = collect_rows(estimate_amount_quantiles(spark, trades_dir))
    assert len({row[:2] for row in estimates}) == len(estimates) == 5 * len(amounts)
    for currency, percentile, count, amount in estimates:
        min_rank = bisect_left(amounts[currency], amount) + 1
        max_rank = bisect_right(amounts[currency], amount)
        assert count == len(amounts[currency]) and min_rank <= max_rank
        assert (
            min_rank - (count / 1000 + 1)
            <= count * percentile / 100
            <= max_rank + (count / 1000 + 1)
        )


def test_ranges_cover_every_id_once_and_are_balanced(spark, trades_dir):
    ids = sorted(
        row[0] for row in collect_rows(load_table(spark, trades_dir, "booked_trades"))
    )
    ranges = sorted(collect_rows(balanced_trade_id_ranges(spark, trades_dir)))
    offset = 0
    assert [row[0] for row in ranges] == list(range(min(16, len(ids))))
    for _, first_id, last_id, count in ranges:
        assert (first_id, last_id) == (ids[offset], ids[offset + count - 1])
        assert abs(count - len(ids) / 16) <= len(ids) / 1000 + 1
        offset += count
    assert offset == len(ids)


def test_partition_count_estimates_are_within_five_percent(spark, data_dir):
    rows = load_table(spark, data_dir, "fx_trades").toArrow().to_pylist()
    estimates = collect_rows(estimate_partition_counts(spark, data_dir))
    assert tuple(row[0] for row in estimates) == FOLDER_CANDIDATES
    for candidate, estimated_count, row_count in estimates:
        exact_count = len(
            {
                tuple(row[column] or None for column in candidate.split("/"))
                for row in rows
            }
        )
        assert abs(estimated_count - exact_count) <= max(
            2, 0.05 * exact_count
        ) and row_count == len(rows)


def test_shuffle_balances_partition_sizes(spark, sample_dir):
    sizes = defaultdict(list)
    for stage, _, count in collect_rows(
        partition_profile(spark, sample_dir, partitions=6)
    ):
        sizes[stage].append(count)
    total = load_table(spark, sample_dir, "fx_trades").count()
    assert sum(sizes["scanned"]) == sum(sizes["shuffled"]) == total
    assert sizes["shuffled"] == pytest.approx(
        [total / 6] * 6, abs=len(sizes["scanned"])
    )
