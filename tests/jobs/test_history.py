from datetime import datetime

from tests.awkward_tables import utc_datetime
from tests.support import assert_rows_equal, make_df, stopped_at, work_done
from tradeyard.jobs.history import trade_version_history
from tradeyard.schemas import TABLE_SCHEMAS
from tradeyard.sinks.table_folders import TableFolder

# Each row is (delivery day, guid, amount). The delivery day doubles as the line_id.
LOADS = {
    "first": [
        (1, "a", "5"),
        (3, " A", "5.00"),
        (4, "b", None),
        (5, "b", "n/a"),
        (6, " ", "1"),
    ],
    "late": [(2, "a", "7")],
}


def test_late_arriving_row_is_inserted_in_order_and_turns_duplicate_into_version(
    spark, tmp_path, table, target
):
    rejects_path = str(tmp_path / "rejects")

    def run_load(load_name):
        rows = [
            (n, "f", utc_datetime(f"2021-07-0{n}"), guid, None, amount)
            for n, guid, amount in LOADS[load_name]
        ]
        feed_df = make_df(spark, TABLE_SCHEMAS["fx_trades"], rows)
        return trade_version_history(
            spark, feed_df, load_name, table, target, rejects_path
        ).drop("trade_ccy")

    dates = {day: datetime(2021, 7, day) for day in range(1, 5)}
    unaffected_row = ("b", 1, 4, None, dates[4], None)
    assert_rows_equal(
        run_load("first"), [("a", 1, 1, 5, dates[1], None), unaffected_row]
    )
    with stopped_at(TableFolder, "_empty", after=True):
        run_load("late")
    closed_versions = [
        ("a", 1, 1, 5, dates[1], dates[2]),
        ("a", 2, 2, 7, dates[2], dates[3]),
    ]
    assert_rows_equal(
        run_load("late"),
        [*closed_versions, ("a", 3, 3, 5, dates[3], None), unaffected_row],
    )
    assert_rows_equal(spark.read.parquet(rejects_path).select("line_id"), [(6,)])


def make_feed_lines(spark, num_rows, guid_expr):
    return spark.range(num_rows).selectExpr(
        "id AS line_id",
        "timestamp_seconds(id * 100) AS delivered_at",
        f"{guid_expr} AS guid",
        "string(id div 2) AS amount",
        "'EUR' AS ccy",
    )


def test_load_shuffles_fewer_bytes_than_three_repartitions(
    spark, tmp_path, table, target, no_broadcast
):
    feed_df = make_feed_lines(spark, 20_000, "md5(string(id))")
    with work_done(spark) as baseline_metrics:
        feed_df.repartition("guid").write.format("noop").mode("overwrite").save()
    with work_done(spark) as load_metrics:
        trade_version_history(
            spark, feed_df, "first", table, target, str(tmp_path / "rejects")
        )
    assert 0 < load_metrics["bytes_shuffled"] < 3 * baseline_metrics["bytes_shuffled"]


def test_skewed_trade_key_is_versioned_correctly(spark, tmp_path, table, target):
    feed_df = make_feed_lines(spark, 40_002, "if(id < 40000, 'busy', 'quiet')")
    for load_name, load_df in (
        ("late", feed_df.filter("line_id > 35000")),
        ("all", feed_df),
    ):
        history_df = trade_version_history(
            spark, load_df, load_name, table, target, str(tmp_path / "rejects")
        )
    end_times = [*range(200, 4_000_000, 200), None]
    hot_key_versions = [
        ("busy", n + 1, 2 * n, valid_to) for n, valid_to in enumerate(end_times)
    ]
    versions_df = history_df.selectExpr(
        "guid", "version_no", "line_id", "unix_seconds(valid_to)"
    )
    assert_rows_equal(versions_df, [*hot_key_versions, ("quiet", 1, 40_000, None)])
    assert_rows_equal(
        spark.table(table).groupBy("home_month").count(), [("1970-02", 40_002)]
    )
