from itertools import combinations
from uuid import UUID

import numpy as np
import pytest

from tests.support import assert_rows_equal, list_data_files, collect_rows
from tradeyard.errors import InvalidRequest
from tradeyard.jobs.generators import (
    generate_accounts,
    generate_trade_files,
    generate_trades,
)
from tradeyard.sources import synthetic
from tradeyard.sources.synthetic import CURRENCIES, synthetic_accounts, synthetic_trades
from tradeyard.sources.tables import load_table


def assert_independent_uniform(rows, upper_bounds):
    """Assert that columns are uncorrelated and uniform on [0, upper bound], rounded to integers."""
    columns = np.array(rows, dtype=int).T
    tolerance = 3 / np.sqrt(len(rows))
    for values, upper in zip(columns, upper_bounds, strict=True):
        cdf = np.cumsum(np.bincount(values, minlength=upper + 1)) / len(rows)
        assert (
            np.abs(cdf - np.minimum((np.arange(upper + 1) + 0.5) / upper, 1)).max()
            < tolerance
        )
    assert all(
        abs(np.corrcoef(a, b)[0, 1]) < 1.5 * tolerance
        for a, b in combinations(columns, 2)
    )


def test_generated_trades_match_expected_distributions(spark, sample_dir):
    trades = collect_rows(generate_trades(spark, sample_dir))
    guids = {trade[0] for trade in trades}
    assert (
        len(guids) == len(trades) == load_table(spark, sample_dir, "fx_trades").count()
    )
    assert all(str(UUID(guid, version=4)) == guid for guid in guids)
    assert {(trade[1], trade[4][5:]) for trade in trades} == {("FXSPOT", "-2021")}
    samples = [
        (
            amount,
            CURRENCIES.index(ccy),
            trade_date[:2],
            trade_date[3:5],
            trader,
            counterparty,
        )
        for _, _, amount, ccy, trade_date, trader, counterparty in trades
    ]
    assert_independent_uniform(samples, [1_000_000, 3, 30, 12, 100, 800])


def test_generated_accounts_match_expected_distributions(spark, sample_dir):
    accounts = collect_rows(generate_accounts(spark, sample_dir))
    assert len(accounts) == load_table(spark, sample_dir, "bank_accounts").count()
    assert {tuple(map(len, account[3].split("-"))) for account in accounts} == {
        (2, 2, 2, 4)
    }
    samples = [
        (
            balance,
            CURRENCIES.index(ccy),
            account,
            cpr[:2],
            cpr[3:5],
            int(cpr[6:8]) - 10,
            cpr[9:],
        )
        for balance, ccy, account, cpr in accounts
    ]
    assert_independent_uniform(samples, [1_000_000, 3, 10_000, 30, 12, 80, 9999])


@pytest.mark.parametrize("make", [synthetic_trades, synthetic_accounts])
def test_rows_depend_on_seed_but_not_on_task_count(spark, monkeypatch, make):
    rows = collect_rows(make(spark, 200, seed=1))
    monkeypatch.setattr(synthetic, "_ROWS_PER_TASK", 15)
    assert_rows_equal(make(spark, 200, seed=1), rows)
    assert set(rows).isdisjoint(collect_rows(make(spark, 200, seed=2)))


def test_legacy_schema_omits_guid(spark, target):
    assert generate_trade_files(spark, target, 10, with_guid=False).count() == 10
    assert list_data_files(target)[0].read_text().startswith("trade_type,amount,ccy,")


def test_rejects_negative_row_count(spark, target):
    with pytest.raises(InvalidRequest):
        generate_trade_files(spark, target, -1)
