"""Reports of the traded amount per trader and currency. Currencies are never converted."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tradeyard.catalog.entries import read_table
from tradeyard.feeds.trades import read_trade_files, to_typed_trades
from tradeyard.functions.casts import AMOUNT_TOTAL_TYPE
from tradeyard.plans.bookmarks import Bookmarks, Run, table_reader
from tradeyard.plans.timings import run_and_record
from tradeyard.runtime import filesystem
from tradeyard.runtime.session import run_concurrently
from tradeyard.runtime.workspace import stored
from tradeyard.sinks.files import write_csv
from tradeyard.sinks.tables import get_next_key
from tradeyard.sinks.versioned import VersionedTable
from tradeyard.sources.csv_files import read_csv
from tradeyard.sources.csv_format import STANDARD_CSV, CsvFormat

# Maps each report name to its grouping column.
REPORT_GROUP_KEYS = {"by_trader": "trader_id", "by_ccy": "trade_ccy"}

TRADER_REPORT_SCHEMA = (
    "trader_id bigint, trade_ccy string, trade_count bigint, sum_trade_amount decimal(28,2), "
    "last_trade_id bigint"
)


def sum_trade_amounts(trades: DataFrame, *group_keys: str) -> DataFrame:
    """Sum ``trade_amount`` per group, as ``sum_trade_amount``."""
    total = F.sum("trade_amount").cast(AMOUNT_TOTAL_TYPE)
    return trades.groupBy(*group_keys).agg(total.alias("sum_trade_amount"))


def amount_by_trader(
    spark: SparkSession, source: str, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Sum the trade files per trader; rows without a valid trader id are grouped under null."""
    return sum_trade_amounts(
        to_typed_trades(read_trade_files(spark, source, csv_format)), "trader_id"
    )


def write_amount_reports(
    spark: SparkSession, source: str, target: str, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Overwrite the single-file CSV reports in ``<target>/<report>`` and return their union.

    The trade files are scanned once and pre-aggregated by trader and currency for both reports.
    """
    filesystem.require_disjoint_paths(spark, source, target)
    trades = to_typed_trades(read_trade_files(spark, source, csv_format))
    preaggregated_df = sum_trade_amounts(trades, *REPORT_GROUP_KEYS.values())
    with stored(
        preaggregated_df.withColumnRenamed("sum_trade_amount", "trade_amount"), "totals"
    ) as totals_df:

        def write_report(name: str) -> DataFrame:
            report_df = sum_trade_amounts(totals_df, REPORT_GROUP_KEYS[name])
            report_path = filesystem.join(target, name)
            write_csv(report_df, report_path, files=1, mode="overwrite")
            written_df = read_csv(
                spark, report_path, report_df.schema, csv_format.standardised()
            )
            return written_df.withColumn("report", lit(name))

        by_trader_df, by_ccy_df = run_concurrently(
            spark, *[partial(write_report, name) for name in REPORT_GROUP_KEYS]
        )
    combined_df = by_trader_df.unionByName(by_ccy_df, allowMissingColumns=True)
    return combined_df.select("report", *REPORT_GROUP_KEYS.values(), "sum_trade_amount")


def update_trader_report(
    spark: SparkSession,
    source: str,
    target: str,
    state_dir: str,
    job_name: str = "trader-report",
) -> DataFrame:
    """Merge the trades booked since the last run into the stored report and return it.

    ``source`` is the catalog name of the trade table. The report stores its highest trade id as a
    high-water mark and only merges trades above it. This prevents double counting if the job fails
    between writing the report and the bookmark, or if the bookmark is disabled or reset.
    """
    report_table = VersionedTable(spark, target, TRADER_REPORT_SCHEMA)

    def merge_trades(trades: DataFrame, run: Run) -> None:
        current_df = report_table.read()
        if report_table.exists():
            trades = trades.filter(
                col("trade_id") >= get_next_key(current_df, "last_trade_id")
            )
        new_df = trades.select(
            "trader_id", "trade_ccy", lit(1), "trade_amount", "trade_id"
        )
        merged_df = (
            current_df.union(new_df)
            .groupBy("trader_id", "trade_ccy")
            .agg(
                F.sum("trade_count").alias("trade_count"),
                F.sum("sum_trade_amount").alias("sum_trade_amount"),
                F.max("last_trade_id").alias("last_trade_id"),
            )
        )
        report_table.replace(merged_df, run.load_id)

    bookmarks = Bookmarks(spark, state_dir, job_name)
    bookmarks.run(source, "trade_id", table_reader(spark, source), merge_trades)
    return report_table.read()


def record_run_metrics(
    spark: SparkSession, trades: DataFrame, timings: str, target: str
) -> DataFrame:
    """Write both reports from booked trades and record the duration of each.

    ``timings`` is a catalog table. It is returned with ``is_new`` set for the entries of this run.
    """
    first_new_id = get_next_key(read_table(spark, timings), "entry_id")
    for name, group_key in REPORT_GROUP_KEYS.items():
        report_df = sum_trade_amounts(trades, group_key)
        report_path = filesystem.join(target, name)
        job = partial(write_csv, report_df, report_path, mode="overwrite")
        run_and_record(spark, timings, f"amount-{name}".replace("_", "-"), job)
    return read_table(spark, timings).withColumn(
        "is_new", col("entry_id") >= first_new_id
    )
