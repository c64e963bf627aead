"""Readers, cleaning rules and target schemas for the CSV and JSON Lines trade feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, trim, when

from tradeyard.functions.casts import to_amount, to_int
from tradeyard.functions.dates import parse_day_first_date
from tradeyard.functions.evaluation import pushdown_barrier
from tradeyard.functions.json_values import (
    parse_json_object,
    value_text,
    mark_json_numbers,
)
from tradeyard.functions.text import is_not_blank
from tradeyard.operators.cleaning import clean_columns
from tradeyard.operators.mapping import apply_mapping
from tradeyard.schemas import JSON_TRADE_FIELDS, LISTED_CURRENCIES, TRADE_FIELDS
from tradeyard.sinks.database import TableDefinition
from tradeyard.sources.csv_files import read_csv
from tradeyard.sources.csv_format import STANDARD_CSV, CsvFormat
from tradeyard.sources.json_files import read_lines

TRADE_TABLE = TableDefinition(
    "trade_id bigint, trade_type string, trade_amount decimal(18,2), trade_ccy string, "
    "trade_date timestamp, trader_id int, counterparty_id int",
    key="trade_id",
    generated_key=True,
    widths={"trade_type": 30, "trade_ccy": 3},
)

# Maps cleaned feed fields to trade table columns.
BOOKING_MAPPING = (
    ("trade_type", "trade_type", "string"),
    ("amount", "trade_amount", "decimal"),
    ("ccy", "trade_ccy", "string"),
    ("trade_date", "trade_date", "timestamp"),
    ("trader_id", "trader_id", "int"),
    ("cpty_id", "counterparty_id", "int"),
)

# Maps raw feed fields to CSV folder columns: numeric fields are cast, strings are unchanged.
FOLDER_MAPPING = (
    ("trade_type", "trade_type", "string"),
    ("amount", "amount", "decimal"),
    ("ccy", "ccy", "string"),
    ("trade_date", "trade_date", "string"),
    ("trader_id", "trader_id", "int"),
    ("cpty_id", "cpty_id", "int"),
)

# Maps raw feed fields to the columns of the published Parquet table.
PUBLISHING_MAPPING = (
    ("guid", "guid", "string"),
    ("trade_type", "trade_type", "string"),
    ("amount", "amount", "decimal"),
    ("ccy", "ccy", "string"),
    ("trade_date", "trade_date", "string"),
    ("trader_id", "trader_id", "string"),
    ("cpty_id", "cpty_id", "bigint"),
)


def read_trade_files(
    spark: SparkSession, source: str, csv_format: CsvFormat = STANDARD_CSV
) -> DataFrame:
    """Read the trade CSV files at or under ``source`` as strings.

    Columns are matched by header name, and rows from files with the legacy schema get a null
    ``guid``. The result is empty if there are no files.
    """
    raw_df = read_csv(spark, source, None, csv_format, required=TRADE_FIELDS[1:])
    if "guid" in raw_df.columns:
        return raw_df
    return raw_df.select(lit(None).cast("string").alias("guid"), "*")


def clean_trades(raw_df: DataFrame) -> DataFrame:
    """Trim padding from hand-edited files and parse the trade date; ``trade_type`` is unchanged."""
    return clean_columns(
        raw_df, trim=["amount", "trader_id"], codes=["ccy"], dates=["trade_date"]
    )


def to_typed_trades(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Clean and cast feed rows to the trade table columns, preceded by ``passthrough_cols``."""
    dtypes = dict(raw_df.dtypes)
    passthrough_mapping = [(name, name, dtypes[name]) for name in passthrough_cols]
    return apply_mapping(clean_trades(raw_df), [*passthrough_mapping, *BOOKING_MAPPING])


def line_fits_trade_table() -> Column:
    """Return a predicate for raw rows that fit the trade table's column widths after cleaning."""
    return TRADE_TABLE.fits({"trade_ccy": trim("ccy")})


def trade_validation_rules() -> dict[str, Column]:
    """Return the per-field predicates a raw row must satisfy to be booked without data loss."""
    no_counterparty = coalesce(trim("cpty_id"), lit("")).isin("", "null")
    return {
        "trade_type": length(trim("trade_type")).between(
            1, TRADE_TABLE.widths["trade_type"]
        ),
        "amount": to_amount("amount").isNotNull(),
        "ccy": trim("ccy").isin(*LISTED_CURRENCIES),
        "trade_date": parse_day_first_date("trade_date").isNotNull(),
        "trader_id": to_int("trader_id").isNotNull(),
        "cpty_id": no_counterparty | to_int("cpty_id").isNotNull(),
    }


def parse_json_trades(lines_df: DataFrame) -> DataFrame:
    """Replace ``body`` with the six trade fields, as strings, and ``bad_line``.

    ``bad_line`` is null if the body is a single valid JSON object, and otherwise the raw body.
    Blank lines are dropped, and quoted and unquoted numbers produce the same string.
    """
    passthrough_cols = [name for name in lines_df.columns if name != "body"]
    parsed_col = pushdown_barrier(
        parse_json_object(mark_json_numbers(col("body")), JSON_TRADE_FIELDS)
    )
    trade = col("trade")
    fields = [value_text(trade[name]).alias(name) for name in JSON_TRADE_FIELDS]
    bad_line = when(trade.isNull(), col("body")).alias("bad_line")
    non_blank_df = lines_df.filter(is_not_blank("body"))
    return non_blank_df.withColumn("trade", parsed_col).select(
        *passthrough_cols, *fields, bad_line
    )


def read_json_trades(spark: SparkSession, source: str) -> DataFrame:
    """Parse the JSON Lines files at or under ``source``; malformed lines never fail the job."""
    return parse_json_trades(read_lines(spark, source).select("body"))


def split_parsed_trades(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed rows into valid trades, with the CSV feed's field names, and malformed lines."""
    valid_df = parsed_df.filter(col("bad_line").isNull()).drop("bad_line")
    malformed_df = parsed_df.filter(col("bad_line").isNotNull()).drop(
        *JSON_TRADE_FIELDS
    )
    return valid_df.withColumnRenamed("trade_amount", "amount"), malformed_df
