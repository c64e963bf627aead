"""Audit history (SCD Type 2) of each trade's amount and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    row_number,
    struct,
    when,
    xxhash64,
)

from tradeyard.functions.casts import to_amount
from tradeyard.functions.dates import utc_month
from tradeyard.functions.text import normalize_key, trim_to_null
from tradeyard.operators.joins import build_hot_key_condition, skew_aware_join
from tradeyard.operators.ordered import (
    running_last,
    with_row_number,
    with_running_aggregates,
)
from tradeyard.runtime.workspace import Materializer, scratch_tables
from tradeyard.sinks.files import append_load
from tradeyard.sinks.partitions import PartitionedTable
from tradeyard.sinks.table_folders import Partition
from tradeyard.sinks.tables import create_table, restore_table

# Unchanged lines are stored too, because late-arriving data can turn one into a new version.
LINES_SCHEMA = (
    "guid string, version_no int, line_id bigint, trade_amount decimal(18,2), trade_ccy string, "
    "valid_from timestamp, valid_to timestamp, home_month string"
)
_PARTITION_COLUMN = "home_month"
_SORT_COLUMNS = ("guid", "valid_from", "line_id")


def trade_version_history(
    spark: SparkSession,
    lines: DataFrame,
    load_id: str,
    table: str,
    path: str,
    rejects: str,
) -> DataFrame:
    """Merge a batch of feed lines into the history and return all versions with validity periods.

    Ordered by delivery time and line id, a line starts a version if it is the trade's first or
    changes the amount or currency. Partitions containing trades from the batch are recomputed, so
    loads are idempotent and may arrive out of order. Lines without a guid go to ``rejects``. A
    trade stays in the partition of the month it was first seen, so partitions without corrections
    are only appended to.
    """
    if not restore_table(spark, table, path):
        create_table(spark, table, LINES_SCHEMA, path, [_PARTITION_COLUMN])
    history = PartitionedTable(spark, table)
    append_load(lines.filter(normalize_key("guid").isNull()), rejects, load_id)
    incoming_df = lines.filter(normalize_key("guid").isNotNull()).select(
        normalize_key("guid").alias("guid"),
        "line_id",
        to_amount("amount").alias("trade_amount"),
        trim_to_null("ccy").alias("trade_ccy"),
        col("delivered_at").alias("valid_from"),
    )
    with scratch_tables() as materialize:
        affected_partitions = _find_affected_partitions(
            history, incoming_df, materialize
        )
        existing_df = history.read_partitions(affected_partitions).select(
            *incoming_df.columns, _PARTITION_COLUMN
        )
        combined_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
        history.replace_and_append(
            affected_partitions, _deduplicate_and_version(combined_df, materialize)
        )
    return history.read().filter(col("version_no").isNotNull()).drop(_PARTITION_COLUMN)


def _find_affected_partitions(
    history: PartitionedTable, incoming_df: DataFrame, materialize: Materializer
) -> set[Partition]:
    """Return the partitions containing incoming trades. Hash collisions only cause extra rewrites."""
    if history.read().isEmpty():
        return set()
    guid_hash = xxhash64("guid").alias("trade")
    incoming_keys_df = materialize(incoming_df.select(guid_hash).distinct(), "trades")
    matched_df = skew_aware_join(
        history.read().select(guid_hash, _PARTITION_COLUMN),
        incoming_keys_df,
        "trade",
        "left_semi",
    )
    return history.partitions_of(matched_df)


def _deduplicate_and_version(lines: DataFrame, materialize: Materializer) -> DataFrame:
    """Deduplicate lines and add each trade's partition month and version columns.

    Hot keys with too many lines for one task are processed in chunks. The rest take one shuffle.
    """
    is_hot_key = build_hot_key_condition(lines, ["guid"])
    if is_hot_key is None:
        return _version_per_trade(lines)
    hot_df = materialize(lines.filter(is_hot_key), "busy")
    partition_month = coalesce(F.max(_PARTITION_COLUMN), utc_month(F.min("valid_from")))
    partition_months_df = hot_df.groupBy("guid").agg(
        partition_month.alias(_PARTITION_COLUMN)
    )
    deduplicated_df = materialize(hot_df.drop(_PARTITION_COLUMN).distinct(), "lines")
    hot_versions_df = skew_aware_join(
        _assign_versions(deduplicated_df, materialize),
        partition_months_df,
        "guid",
        keys_like=deduplicated_df,
    )
    return _version_per_trade(lines.filter(~is_hot_key)).unionByName(hot_versions_df)


def _version_per_trade(lines: DataFrame) -> DataFrame:
    tracked_columns = ("trade_amount", "trade_ccy")
    tracked_values = struct(*tracked_columns)
    dedup_key = struct("valid_from", "line_id", *tracked_columns)
    trade_window = Window.partitionBy("guid").orderBy(
        "valid_from", "line_id", *tracked_columns
    )
    unbounded_window = trade_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    flagged_df = lines.withColumns(
        {
            _PARTITION_COLUMN: coalesce(
                F.max(_PARTITION_COLUMN).over(unbounded_window),
                utc_month(F.min("valid_from").over(unbounded_window)),
            ),
            "is_repeat": dedup_key.eqNullSafe(lag(dedup_key).over(trade_window)),
            "starts": ~tracked_values.eqNullSafe(
                lag(tracked_values).over(trade_window)
            ),
        }
    )
    version_window = Window.partitionBy("guid", "starts").orderBy(
        "valid_from", "line_id", *tracked_columns
    )
    version_columns = {
        "version_no": when(col("starts"), row_number().over(version_window)),
        "valid_to": when(col("starts"), lead("valid_from").over(version_window)),
    }
    return (
        flagged_df.filter("NOT is_repeat")
        .withColumns(version_columns)
        .drop("is_repeat", "starts")
    )


def _assign_versions(lines: DataFrame, materialize: Materializer) -> DataFrame:
    """Set ``version_no`` and ``valid_to`` on the lines that start a version."""
    tracked_values = struct("guid", "trade_amount", "trade_ccy")
    lagged_df = with_running_aggregates(
        lines,
        _SORT_COLUMNS,
        {"previous": running_last(tracked_values, inclusive=False)},
    )
    flagged_df = lagged_df.withColumn(
        "starts", ~tracked_values.eqNullSafe(col("previous"))
    ).drop("previous")
    flagged_df = materialize(flagged_df, "marked")
    versions_df = with_row_number(
        flagged_df.filter("starts"),
        _SORT_COLUMNS,
        "version_no",
        partition_by=["guid"],
        start=1,
    )
    versions_df = materialize(versions_df, "versions")
    end_times_df = versions_df.select(
        "guid",
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    periods_df = versions_df.join(end_times_df, ["guid", "version_no"], "left")
    return periods_df.unionByName(
        flagged_df.filter("NOT starts"), allowMissingColumns=True
    ).drop("starts")
