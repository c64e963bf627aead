"""Jobs that generate synthetic trade and account files for load tests and PII-free development."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeyard.runtime.workspace import new_work_folder
from tradeyard.sinks.files import write_csv
from tradeyard.sources.csv_files import read_csv
from tradeyard.sources.synthetic import synthetic_accounts, synthetic_trades
from tradeyard.sources.tables import load_table


def generate_trade_files(
    spark: SparkSession, target: str, rows: int, seed: int = 0, with_guid: bool = True
) -> DataFrame:
    """Write ``rows`` synthetic trades as CSV files with headers and return them."""
    return _write_and_read_back(
        synthetic_trades(spark, rows, seed, with_guid=with_guid), target
    )


def generate_account_files(
    spark: SparkSession, target: str, rows: int, seed: int = 0
) -> DataFrame:
    """Write ``rows`` synthetic accounts as CSV files with headers and return them."""
    return _write_and_read_back(synthetic_accounts(spark, rows, seed), target)


def generate_trades(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Generate a synthetic trade feed with the real feed's row count but none of its values."""
    rows = load_table(spark, data_dir, "fx_trades").count()
    return generate_trade_files(
        spark, target or new_work_folder(spark, "trades"), rows, seed
    )


def generate_accounts(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Generate synthetic accounts with the real file's row count but no real personal IDs."""
    rows = load_table(spark, data_dir, "bank_accounts").count()
    return generate_account_files(
        spark, target or new_work_folder(spark, "accounts"), rows, seed
    )


def _write_and_read_back(df: DataFrame, target: str) -> DataFrame:
    write_csv(df, target)
    return read_csv(df.sparkSession, target, df.schema)
