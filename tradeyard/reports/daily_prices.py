"""Daily prices from the nested quote files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct

from tradeyard import duckdb_sql as sql
from tradeyard.feeds.quotes import parse_quotes
from tradeyard.functions.dates import utc_date
from tradeyard.sources.tables import load_table


def daily_quote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open, high, low and close (OHLC) prices per symbol and UTC day.

    Timestamp ties are broken by arrival order. Open and close use aggregates rather than window
    functions, so a high-volume symbol's quotes are never all shuffled to a single task.
    """
    files = load_table(spark, data_dir, "quote_files")
    quotes = parse_quotes(files, ["symbol", "datetime", "last"]).dropna()
    sort_key = struct("datetime", "file_id", "quote_no")
    return quotes.groupBy("symbol", utc_date("datetime").alias("quote_day")).agg(
        count("*").alias("quote_count"),
        min_by("last", sort_key).alias("first_price"),
        F.max("last").alias("high_price"),
        F.min("last").alias("low_price"),
        max_by("last", sort_key).alias("final_price"),
    )


DAILY_PRICES_SQL = f"""
    WITH quotes AS (
        SELECT file_id, quote_no, quote->>'symbol' AS symbol,
               {sql.json_timestamp("datetime")} AS instant,
               {sql.json_number("pricedata.last")} AS price
        FROM ({sql.QUOTE_OBJECTS})
    )
    SELECT symbol, instant::DATE AS quote_day, count(*) AS quote_count,
           first(price ORDER BY instant, file_id, quote_no) AS first_price,
           max(price) AS high_price,
           min(price) AS low_price,
           last(price ORDER BY instant, file_id, quote_no) AS final_price
    FROM quotes
    WHERE symbol IS NOT NULL AND instant IS NOT NULL AND price IS NOT NULL
    GROUP BY symbol, quote_day
"""
