"""Parse and flatten JSON files of stock quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeyard import duckdb_sql as sql
from tradeyard.feeds.quotes import find_malformed_files, parse_quotes
from tradeyard.runtime.workspace import new_work_folder
from tradeyard.sinks.files import write_parquet
from tradeyard.sources.json_files import read_documents
from tradeyard.sources.tables import load_table


def read_quote_arrays(
    spark: SparkSession, data_dir: str, rejects: str | None = None
) -> DataFrame:
    """Return one flat, typed row per quote, and record malformed JSON files in ``rejects``."""
    return _parse_quote_files(load_table(spark, data_dir, "quote_files"), rejects)


def read_quote_files(
    spark: SparkSession, source: str, rejects: str | None = None
) -> DataFrame:
    """Parse the files under ``source`` like ``read_quote_arrays``, identifying each by its path."""
    return _parse_quote_files(read_documents(spark, source), rejects)


def _parse_quote_files(files_df: DataFrame, rejects: str | None) -> DataFrame:
    write_parquet(
        find_malformed_files(files_df),
        rejects or new_work_folder(files_df.sparkSession, "rejects"),
    )
    return parse_quotes(files_df)


def _price_columns_sql(data_type: str, *names: str) -> str:
    return ", ".join(
        f'{sql.json_number(f"pricedata.{n}", data_type)} AS "{n}"' for n in names
    )


FLAT_QUOTES_SQL = f"""
    SELECT file_id, quote_no,
           quote->>'symbol' AS symbol,
           quote->>'datatype' AS datatype,
           quote->>'entitlement' AS entitlement,
           {sql.json_number("delaymin", "BIGINT")} AS delaymin,
           {sql.json_timestamp("datetime")} AS datetime,
           quote->>'exchange' AS exchange,
           quote->>'longname' AS longname,
           quote->>'shortname' AS shortname,
           {_price_columns_sql("DOUBLE", "last", "change", "changepercent")},
           {_price_columns_sql("BIGINT", "tick")},
           {_price_columns_sql("DOUBLE", "open", "high", "low", "prevclose", "bid", "ask")},
           {_price_columns_sql("BIGINT", "bidsize", "asksize", "tradevolume", "sharevolume")},
           {sql.json_timestamp("pricedata.lasttradedatetime")} AS lasttradedatetime
    FROM ({sql.QUOTE_OBJECTS})
"""
