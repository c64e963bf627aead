"""The account feed, whose ``cpr`` column is the account holder's personal ID number."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tradeyard.sources.csv_files import read_csv
from tradeyard.sources.csv_format import STANDARD_CSV, CsvFormat

# All other columns stay strings, notably the personal ID number, which may have a leading zero.
NUMERIC_COLUMNS = {"balance": "bigint", "bank_account_id": "bigint"}

# Row positions to spot-check: near the start, one eighth and halfway through a million rows.
SPOT_CHECK_POSITIONS = (2, 125_000, 500_000)


def read_account_files(
    spark: SparkSession,
    source: str,
    csv_format: CsvFormat = STANDARD_CSV,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Read account CSV files, matching columns by header name; a malformed row fails the job."""
    strict_format = replace(csv_format, strict=True)
    return read_csv(
        spark,
        source,
        None,
        strict_format,
        types=NUMERIC_COLUMNS,
        required=["cpr"],
        extra=extra,
    )
