import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    get_physical_plan,
    collect_rows,
)
from tests.trade_files import RAW_ROWS
from tradeyard.jobs.bucketed_trades import (
    EXPOSURE_SQL,
    bucket_sorted_trades,
    bucket_trades_by_guid,
    counterparty_exposure,
)
from tradeyard.sinks import buckets
from tradeyard.sources.tables import load_table


def get_table_metadata(spark, table):
    return {
        name: value
        for name, value, _ in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
    }


def test_raw_trades_are_partitioned_by_currency_and_bucketed_by_guid(
    spark, trade_files, table, target
):
    bucketed_df = bucket_trades_by_guid(spark, trade_files, table, target)
    assert_rows_equal(bucketed_df.drop("bucket_no"), RAW_ROWS)
    assert_rows_equal(
        bucketed_df.filter(col("bucket_no") != pmod(F.hash("guid"), 5)), []
    )
    metadata = get_table_metadata(spark, table)
    assert (metadata["Num Buckets"], metadata["Bucket Columns"]) == ("5", "[`guid`]")
    assert spark.sql(f"SHOW PARTITIONS {table}").count() == 5


def test_writes_one_file_per_bucket_sorted_by_amount(spark, data_dir, table, target):
    bucketed_df = bucket_sorted_trades(spark, data_dir, table, target)
    assert_rows_equal(
        bucketed_df.drop("bucket_no"),
        collect_rows(load_table(spark, data_dir, "booked_trades")),
    )
    assert_rows_equal(
        bucketed_df.filter(col("bucket_no") != pmod(F.hash("counterparty_id"), 16)), []
    )
    assert get_table_metadata(spark, table)["Sort Columns"] == "[`trade_amount`]"
    assert len(list_data_files(target)) <= 16
    for file in list_data_files(target):
        amounts = pq.read_table(file)["trade_amount"].to_pylist()
        assert amounts == sorted(
            amounts, key=lambda amount: (amount is not None, amount)
        )


@pytest.mark.usefixtures("no_broadcast")
def test_balanced_buckets_join_without_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(counterparty_exposure(spark, sample_dir))


@pytest.mark.usefixtures("no_broadcast")
def test_oversized_buckets_fall_back_to_shuffle(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(buckets, "SMALL_BUCKET_ROWS", 10)
    exposure_df = counterparty_exposure(spark, sample_dir, buckets=2)
    assert "Exchange hashpartitioning(counterparty_id" in get_physical_plan(exposure_df)
    assert_matches_sql(exposure_df, EXPOSURE_SQL, sample_dir)
