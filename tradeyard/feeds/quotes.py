"""The stock quote feed: JSON files containing an array of nested quotes or a single quote."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, posexplode

from tradeyard.functions.dates import parse_iso_timestamp
from tradeyard.functions.evaluation import pushdown_barrier
from tradeyard.functions.json_values import (
    json_records_sql,
    number_text,
    value_text,
    mark_json_numbers,
)
from tradeyard.schemas import build_string_schema

# Field names and types of a quote and of its nested "pricedata" object.
QUOTE_FIELDS = {
    "symbol": "string",
    "datatype": "string",
    "entitlement": "string",
    "delaymin": "bigint",
    "datetime": "timestamp",
    "exchange": "string",
    "longname": "string",
    "shortname": "string",
}
PRICE_FIELDS = {
    "last": "double",
    "change": "double",
    "changepercent": "double",
    "tick": "bigint",
    "open": "double",
    "high": "double",
    "low": "double",
    "prevclose": "double",
    "bid": "double",
    "ask": "double",
    "bidsize": "bigint",
    "asksize": "bigint",
    "tradevolume": "bigint",
    "sharevolume": "bigint",
    "lasttradedatetime": "timestamp",
}
ALL_FIELDS = QUOTE_FIELDS | PRICE_FIELDS


def parse_quotes(
    files_df: DataFrame, fields: Sequence[str] = tuple(ALL_FIELDS)
) -> DataFrame:
    """Explode each file's ``body`` into one row per quote, with ``quote_no`` and the given fields.

    A missing or invalid field nulls only its own column. Quoted numbers are invalid in numeric
    fields, as is a value like 15.0 in an integer field. Malformed files and non-object array
    elements are skipped.
    """
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    marked_df = files_df.withColumn(
        "body", pushdown_barrier(mark_json_numbers(col("body")))
    )
    exploded_records = posexplode(expr(json_records_sql("body"))).alias(
        "quote_no", "record"
    )
    quote_schema = build_string_schema(
        [*(name for name in fields if name in QUOTE_FIELDS), "pricedata"]
    )
    price_schema = build_string_schema(
        [name for name in fields if name in PRICE_FIELDS] or PRICE_FIELDS
    )
    quotes_df = (
        marked_df.select(*passthrough_cols, exploded_records)
        .filter(col("record").isNotNull())
        .withColumn("quote", pushdown_barrier(from_json("record", quote_schema)))
        .withColumn(
            "prices", pushdown_barrier(from_json("quote.pricedata", price_schema))
        )
    )
    return quotes_df.select(
        *passthrough_cols,
        "quote_no",
        *[_parse_field(name).alias(name) for name in fields],
    )


def find_malformed_files(files_df: DataFrame) -> DataFrame:
    """Return the files whose ``body`` is null or not valid JSON."""
    return files_df.filter(expr(json_records_sql("body")).isNull())


def _parse_field(name: str) -> Column:
    value = col("quote" if name in QUOTE_FIELDS else "prices")[name]
    data_type = ALL_FIELDS[name]
    if data_type == "string":
        return value_text(value)
    if data_type == "timestamp":
        return parse_iso_timestamp(value)
    return number_text(value).try_cast(data_type)
