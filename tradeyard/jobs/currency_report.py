"""The nightly pipeline: publish the trade files, delete requested trades, report by currency.

Each job reads the previous job's output and overwrites its own, so reruns are idempotent.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tradeyard.feeds.erasure_requests import TRADE_KEY, get_erasure_keys
from tradeyard.feeds.trades import read_trade_files, to_typed_trades
from tradeyard.operators.erasure import drop_matching_keys
from tradeyard.plans.sequence import Step
from tradeyard.runtime import filesystem
from tradeyard.sinks.files import write_parquet
from tradeyard.sources.csv_format import STANDARD_CSV, CsvFormat


def publish(
    spark: SparkSession, source: str, target: str, csv_format: CsvFormat = STANDARD_CSV
) -> None:
    """Clean and cast the trade files and write them as Parquet."""
    _overwrite_parquet(
        to_typed_trades(read_trade_files(spark, source, csv_format), TRADE_KEY),
        source,
        target,
    )


def delete(spark: SparkSession, source: str, requests: DataFrame, target: str) -> None:
    """Copy the published trades, excluding those that match an erasure request."""
    keys_df = get_erasure_keys(requests, TRADE_KEY)
    _overwrite_parquet(
        drop_matching_keys(spark.read.parquet(source), TRADE_KEY, keys_df),
        source,
        target,
    )


def report(spark: SparkSession, source: str, target: str) -> None:
    """Write the trade count and total amount per currency."""
    totals_df = (
        spark.read.parquet(source)
        .groupBy("trade_ccy")
        .agg(
            count("*").alias("trade_count"),
            F.sum("trade_amount").alias("sum_trade_amount"),
        )
    )
    _overwrite_parquet(totals_df, source, target)


def nightly_steps(
    source: str, requests: str, target: str, csv_format: CsvFormat = STANDARD_CSV
) -> list[Step]:
    """Return the ordered steps that write "published", "remaining" and "report" in ``target``."""
    published_path, remaining_path, report_path = (
        filesystem.join(target, name) for name in ("published", "remaining", "report")
    )
    return [
        Step(
            "publish",
            {
                "source": source,
                "target": published_path,
                "csv_format": asdict(csv_format),
            },
        ),
        Step(
            "delete",
            {"source": published_path, "requests": requests, "target": remaining_path},
        ),
        Step("report", {"source": remaining_path, "target": report_path}),
    ]


def _overwrite_parquet(df: DataFrame, source: str, target: str) -> None:
    filesystem.require_disjoint_paths(df.sparkSession, source, target)
    write_parquet(df, target, mode="overwrite")
