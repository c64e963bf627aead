from decimal import Decimal
from pathlib import Path

import pytest

from tests.awkward_tables import utc_datetime
from tests.support import (
    assert_rows_equal,
    make_df,
    collect_rows,
    snapshot_files,
    stopped_at,
    write_tables,
)
from tradeyard.catalog.entries import unregister_table, table_exists
from tradeyard.errors import DataQualityError, InvalidRequest
from tradeyard.jobs.trade_tables import (
    backfill_trade_month,
    publish_monthly_trades,
    publish_trade_load,
    publish_trades_table,
    route_trades_to_listed_currencies,
)
from tradeyard.schemas import TABLE_SCHEMAS
from tradeyard.sinks.table_folders import TableFolder


def test_republish_appends_rows_and_registers_all_partitions(
    spark, trade_files, table, target
):
    publish_trades_table(spark, trade_files, table, target)
    published_df = publish_trades_table(spark, trade_files, table, target)
    expected = ("g2", 'FX, "far"', None, "DKK", "00-07-2021", "T42", 2**32)
    assert_rows_equal(published_df.filter("ccy = 'DKK'"), [expected] * 2)
    assert (published_df.count(), spark.sql(f"SHOW PARTITIONS {table}").count()) == (
        12,
        5,
    )


def test_load_with_new_columns_evolves_table_schema(spark, table, target):
    old_schema_df = make_df(spark, "amount string, ccy string", [(" 1", " EUR")])
    new_schema_df = make_df(
        spark, "guid string, ccy string, amount string", [("g", " ", "x")]
    )
    publish_trade_load(spark, old_schema_df, table, target)
    evolved_df = publish_trade_load(spark, new_schema_df, table, target).select(
        "guid", "amount", "ccy"
    )
    assert_rows_equal(evolved_df, [(None, Decimal(1), "EUR"), ("g", None, None)])


def test_routing_rerun_rebuilds_exactly_the_listed_partitions(
    spark, tmp_path, table, target
):
    trades = [{"trade_id": 1, "trade_ccy": "DKK"}, {"trade_id": 2, "trade_ccy": "dkk"}]
    data_dir = write_tables(tmp_path / "data", booked_trades=trades)
    route_trades_to_listed_currencies(spark, data_dir, table, target)
    routed_df = route_trades_to_listed_currencies(spark, data_dir, table, target)
    assert_rows_equal(
        routed_df.select("trade_id", "partition_name"), [(1, "dkk"), (2, None)]
    )
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 5


def test_strict_routing_fails_before_writing(spark, awkward_dir, table, target):
    with pytest.raises(DataQualityError, match="no partition"):
        route_trades_to_listed_currencies(
            spark, awkward_dir, table, target, strict=True
        )
    assert not Path(target).exists() and not table_exists(spark, table)


def test_backfill_overwrites_only_target_month_and_is_idempotent(spark, table, target):
    booked_rows = [
        {"trade_id": month, "trade_date": utc_datetime(f"2021-0{month}-01")}
        for month in (5, 6, 7)
    ]
    feed_rows = [
        {"line_id": n, "trade_date": "30-06-2021", "amount": "2"} for n in range(3)
    ]
    feed_df = make_df(spark, TABLE_SCHEMAS["fx_trades"], feed_rows)
    trades_df = make_df(spark, TABLE_SCHEMAS["booked_trades"], booked_rows)
    publish_monthly_trades(spark, trades_df, table, target)
    first_run_rows = collect_rows(
        backfill_trade_month(spark, feed_df, "2021-06", table)
    )
    may_snapshot = snapshot_files(Path(target, "trade_month=2021-05"))

    unregister_table(spark, table)
    assert_rows_equal(
        backfill_trade_month(spark, feed_df, "2021-06", table, target), first_run_rows
    )
    without_july_df = backfill_trade_month(spark, feed_df, "2021-07", table)
    assert_rows_equal(
        without_july_df, [("2021-05", 1, None), ("2021-06", 3, Decimal(6))]
    )
    assert snapshot_files(Path(target, "trade_month=2021-05")) == may_snapshot


def test_backfill_rejects_invalid_month_format(spark, table):
    with pytest.raises(InvalidRequest, match="yyyy-MM"):
        backfill_trade_month(spark, spark.range(0), "2021-6", table)


@pytest.mark.parametrize("step", ["_stage", "_register", "_move_in", "write"])
def test_interrupted_publish_recovers_with_empty_catalog(
    spark, trade_files, table, target, step
):
    with stopped_at(TableFolder, step, after=step != "_register"):
        publish_trades_table(spark, trade_files, table, target)
    for load_count in (1, 2):
        unregister_table(spark, table)
        assert (
            publish_trades_table(spark, trade_files, table, target).count()
            == 6 * load_count
        )
