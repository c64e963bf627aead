from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, write_tables
from tradeyard.errors import DataQualityError
from tradeyard.jobs import validation
from tradeyard.jobs.validation import (
    quarantine_bad_trades,
    reconcile_file_loads,
    unify_trade_feeds,
)

VALID_ROW = (
    1,
    "a.csv",
    None,
    "g",
    " FXSPOT",
    " 5",
    " EUR",
    " 03-07-2021",
    " 3",
    " null",
)
INVALID_ROW = (2, "b.csv", None, "h", "FXSPOT", "n/a", " eur", "03-07-2021", "3", "tbd")


@pytest.fixture
def two_lines(spark, tmp_path):
    # The truncated JSON line is synthetic test data.
    json_rows = [(1, "a.json", "{}"), (2, "a.json", " "), (3, "a.json", "{cut")]
    return write_tables(
        tmp_path / "data",
        fx_trades=[VALID_ROW, INVALID_ROW],
        trade_json_lines=json_rows,
    )


def test_accepted_rows_are_cast_and_quarantined_rows_stay_raw(spark, two_lines, target):
    quarantine_bad_trades(spark, two_lines, target)
    typed_row = (1, "g", "FXSPOT", Decimal(5), "EUR", datetime(2021, 7, 3), 3, None)
    assert_rows_equal(spark.read.parquet(f"{target}/accepted"), [typed_row])
    assert_rows_equal(
        spark.read.parquet(f"{target}/quarantined"),
        [(*INVALID_ROW, ["amount", "ccy", "cpty_id"])],
    )


@pytest.mark.parametrize("job", [quarantine_bad_trades, reconcile_file_loads])
def test_job_fails_when_output_is_missing_a_row(spark, two_lines, monkeypatch, job):
    def lossy_write_outputs(outputs, _):
        return {name: df.filter("line_id <> 1") for name, df in outputs.items()}

    monkeypatch.setattr(validation, "write_outputs", lossy_write_outputs)
    with pytest.raises(DataQualityError):
        job(spark, two_lines)


def test_rejected_output_includes_malformed_json_but_not_blank_lines(
    spark, two_lines, target
):
    unify_trade_feeds(spark, two_lines, target)
    assert_rows_equal(spark.read.parquet(f"{target}/rejected"), [(3, "a.json", "{cut")])
