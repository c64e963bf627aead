"""Validation and reconciliation jobs in which every input line is either loaded or quarantined."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, lit

from tradeyard import duckdb_sql as sql
from tradeyard.feeds.trades import (
    line_fits_trade_table,
    parse_json_trades,
    split_parsed_trades,
    trade_validation_rules,
    to_typed_trades,
)
from tradeyard.operators.checks import (
    get_failed_rules,
    require_equal_counts,
    require_no_rows,
)
from tradeyard.operators.cleaning import clean_columns, with_load_metadata
from tradeyard.plans.transforms import Frames
from tradeyard.runtime import filesystem
from tradeyard.runtime.workspace import new_work_folder
from tradeyard.schemas import LISTED_CURRENCIES
from tradeyard.sinks.files import write_outputs, write_parquet
from tradeyard.sources.tables import load_table, get_table_path


def validate_trades(lines: DataFrame) -> Frames:
    """Split feed lines into "accepted" (cleaned, typed) and "quarantined" (raw, with reasons)."""
    rules = trade_validation_rules()
    is_valid = coalesce(
        reduce(lambda left, right: left & right, rules.values()), lit(False)
    )
    accepted_df = clean_columns(lines.filter(is_valid), trim=["trade_type"])
    return {
        "accepted": to_typed_trades(accepted_df, "line_id", "guid"),
        "quarantined": lines.filter(~is_valid).withColumn(
            "failed_fields", get_failed_rules(rules)
        ),
    }


def quarantine_bad_trades(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write both ``validate_trades`` outputs under ``target`` and return each line's destination."""
    lines = load_table(spark, data_dir, "fx_trades")
    written = write_outputs(
        validate_trades(lines), target or new_work_folder(spark, "validated")
    )
    no_failures = array().cast("array<string>")
    results_df = (
        written["accepted"]
        .select("line_id", lit("accepted"), no_failures)
        .union(
            written["quarantined"].select(
                "line_id", lit("quarantined"), "failed_fields"
            )
        )
        .toDF("line_id", "destination", "failed_fields")
    )
    require_equal_counts(
        lines.count(), results_df.count(), "lines read and lines written"
    )
    return results_df


VALIDATION_RESULTS_SQL = f"""
    WITH judged AS (
        SELECT line_id, [name FOR name IN [
            if(length(trim(trade_type, ' ')) BETWEEN 1 AND 30, NULL, 'trade_type'),
            if({sql.amount("amount")} IS NOT NULL, NULL, 'amount'),
            if(trim(ccy, ' ') IN {LISTED_CURRENCIES}, NULL, 'ccy'),
            if({sql.to_date("trade_date")} IS NOT NULL, NULL, 'trade_date'),
            if({sql.to_integer("trader_id")} IS NOT NULL, NULL, 'trader_id'),
            if({sql.to_integer("cpty_id")} IS NOT NULL
               OR coalesce(trim(cpty_id, ' '), '') IN ('', 'null'), NULL, 'cpty_id')
        ] IF name IS NOT NULL] AS failed_fields
        FROM fx_trades
    )
    SELECT line_id, if(failed_fields = [], 'accepted', 'quarantined') AS destination, failed_fields
    FROM judged
"""


def reconcile_file_loads(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the feed and reconcile row counts per file to detect lost or duplicated lines.

    Writes three outputs under ``target``: "loaded" trades, "rejected" lines whose values are too
    wide for the trade table, and an "audit" of both. The audit is written even if reconciliation
    then fails the job.
    """
    target = target or new_work_folder(spark, "reconciled")
    lines = load_table(spark, data_dir, "fx_trades")
    fits_schema = line_fits_trade_table()
    valid_df = lines.filter(fits_schema).withColumn(
        "had_amount", col("amount").isNotNull()
    )
    outputs = {
        "loaded": to_typed_trades(valid_df, "line_id", "file_name", "had_amount"),
        "rejected": lines.filter(~fits_schema),
    }
    counts_df = count_by_file(lines, **write_outputs(outputs, target))

    counts_with_metadata_df = with_load_metadata(
        counts_df, get_table_path(data_dir, "fx_trades")
    )
    audit_df = write_parquet(counts_with_metadata_df, filesystem.join(target, "audit"))
    has_count_mismatch = col("lines_read") != col("rows_loaded") + col("lines_rejected")
    require_no_rows(
        audit_df.filter(has_count_mismatch), "files whose lines do not add up"
    )
    return audit_df.select(*counts_df.columns)


def count_by_file(
    lines: DataFrame, loaded: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count the lines read, loaded and rejected per file, with a single shuffle of the counts."""
    status = col("place")
    combined_df = (
        loaded.select(
            "file_name", lit("loaded").alias("place"), "had_amount", "trade_amount"
        )
        .union(rejected.select("file_name", lit("rejected"), lit(None), lit(None)))
        .union(lines.select("file_name", lit("read"), lit(None), lit(None)))
    )
    return combined_df.groupBy("file_name").agg(
        count_if(status == "read").alias("lines_read"),
        count_if(status == "loaded").alias("rows_loaded"),
        count_if(status == "rejected").alias("lines_rejected"),
        count_if(col("had_amount") & col("trade_amount").isNull()).alias(
            "amounts_lost"
        ),
        F.sum("trade_amount").alias("loaded_amount"),
    )


FILE_AUDIT_SQL = f"""
    SELECT file_name, count(*) AS lines_read,
           count(*) FILTER (fits) AS rows_loaded,
           count(*) FILTER (NOT fits) AS lines_rejected,
           count(amount) FILTER (fits AND typed IS NULL) AS amounts_lost,
           {sql.total("if(fits, typed, NULL)")} AS loaded_amount
    FROM (SELECT *, {sql.FITS_TRADE_TABLE} AS fits, {sql.amount("amount")} AS typed FROM fx_trades)
    GROUP BY file_name
"""


def unify_trade_feeds(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cast the CSV and JSON feeds to the trade table's types and return their union.

    The union is written to ``<target>/trades``. Non-blank lines that are not JSON objects go to
    ``<target>/rejected``.
    """
    parsed_df = parse_json_trades(load_table(spark, data_dir, "trade_json_lines"))
    json_lines, malformed_df = split_parsed_trades(parsed_df)
    feeds = {"csv": load_table(spark, data_dir, "fx_trades"), "json": json_lines}
    csv_trades, json_trades = (
        to_typed_trades(lines.withColumn("feed", lit(name)), "feed", "line_id")
        for name, lines in feeds.items()
    )
    outputs = {"trades": csv_trades.unionByName(json_trades), "rejected": malformed_df}
    return write_outputs(outputs, target or new_work_folder(spark, "unified"))["trades"]


UNIFIED_FEEDS_SQL = f"""
    SELECT 'csv' AS feed, line_id, {sql.TYPED_TRADE_COLUMNS} FROM fx_trades
    UNION ALL
    SELECT 'json', line_id, {sql.TYPED_TRADE_COLUMNS} FROM ({sql.JSON_TRADES})
"""
