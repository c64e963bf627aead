"""Forward-fill the sparse watchlist file, assemble its records and maintain current entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from tradeyard import duckdb_sql as sql
from tradeyard.feeds.watchlist import (
    FIELD_TO_COLUMN,
    DELETE_ACTION,
    nullify_blank_cells,
    assign_lines_to_records,
)
from tradeyard.functions.text import empty_to_null
from tradeyard.operators.aggregate import collect_distinct_lists, get_latest_per_key
from tradeyard.operators.ordered import forward_fill
from tradeyard.runtime import filesystem
from tradeyard.runtime.workspace import new_work_folder
from tradeyard.schemas import WATCHLIST_CELLS
from tradeyard.sinks.files import write_csv, write_parquet
from tradeyard.sinks.versioned import VersionedTable
from tradeyard.sources.csv_files import SOURCE_LOCATION, read_csv, read_headerless_csv
from tradeyard.sources.csv_format import STANDARD_CSV, CsvFormat
from tradeyard.sources.line_numbers import numbered_lines
from tradeyard.sources.tables import load_table

NAME_FIELDS = ("given_name", "middle_name", "family_name")

ENTITY_SCHEMA = (
    "entity_id string, record_line bigint, line_count bigint, status string, family_name string, "
    "category string"
)


def fill_watchlist_blanks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each blank cell with the last non-blank value in its column.

    Values propagate through the whole file, including across record boundaries.
    """
    return forward_fill(
        nullify_blank_cells(load_table(spark, data_dir, "watchlist_rows")), ["line_id"]
    )


def fill_watchlist_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill blank cells within each record, so that values do not leak between entities.

    Lines before the first record are filled as a separate group.
    """
    lines = nullify_blank_cells(load_table(spark, data_dir, "watchlist_rows"))
    return forward_fill(
        lines, ["line_id"], restart=col(FIELD_TO_COLUMN["entity_id"]).isNotNull()
    )


_FORWARD_FILL_COLUMNS_SQL = ", ".join(
    f"last_value({sql.blank_to_null(name)} IGNORE NULLS) OVER above AS {name}"
    for name in WATCHLIST_CELLS
)
FILLED_WATCHLIST_SQL = f"""
    SELECT line_id, {_FORWARD_FILL_COLUMNS_SQL} FROM watchlist_rows WINDOW above AS (ORDER BY line_id)
"""
FILLED_RECORDS_SQL = f"""
    SELECT line_id, {_FORWARD_FILL_COLUMNS_SQL}
    FROM (SELECT *, count({sql.blank_to_null("c0")}) OVER (ORDER BY line_id) AS record FROM watchlist_rows)
    WINDOW above AS (PARTITION BY record ORDER BY line_id)
"""


def fill_blank_cells(
    spark: SparkSession,
    source: str,
    target: str,
    width: int | None = None,
    csv_format: CsvFormat = STANDARD_CSV,
) -> DataFrame:
    """Forward-fill blank cells in headerless CSV files, then write and return the result.

    Input files are processed in path order. The output has a header and a leading ``row_no``
    column, and its files preserve the source order when sorted by name. A line with more than
    ``width`` cells fails the job; ``width`` defaults to that of the widest line.
    """
    filesystem.require_disjoint_paths(spark, source, target)
    raw_df = read_headerless_csv(
        spark, source, width, csv_format, extra=[SOURCE_LOCATION]
    )
    with numbered_lines(raw_df) as lines:
        write_csv(forward_fill(lines, ["row_no"]), target)
    return read_csv(spark, target, lines.schema, csv_format.standardised())


def assemble_watchlist_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return one row per record, with its distinct names, countries and related ids."""
    lines = assign_lines_to_records(
        load_table(spark, data_dir, "watchlist_rows"),
        *NAME_FIELDS,
        "country",
        "related_id",
    )
    list_columns = {
        "names": empty_to_null(concat_ws(" ", *NAME_FIELDS)),
        "countries": col("country"),
        "related_ids": col("related_id"),
    }
    records_df = collect_distinct_lists(
        lines, ["record_line", "entity_id"], "line_id", list_columns, "line_count"
    )
    return write_parquet(
        records_df, target or new_work_folder(spark, "watchlist_records")
    )


def _ordered_distinct_sql(value: str) -> str:
    return f"""(
        SELECT record_line, list(value ORDER BY first_line) AS members
        FROM (
            SELECT record_line, {value} AS value, min(line_id) AS first_line FROM lines GROUP BY ALL
        )
        WHERE value <> ''
        GROUP BY record_line
    )"""


_FULL_NAME_SQL = f"concat_ws(' ', {sql.blank_to_null('c8')}, {sql.blank_to_null('c9')}, {sql.blank_to_null('c10')})"
WATCHLIST_RECORDS_SQL = f"""
    WITH lines AS ({sql.RECORD_LINES})
    SELECT record_line, entity_id, line_count,
           coalesce(n.members, []) AS names,
           coalesce(c.members, []) AS countries,
           coalesce(r.members, []) AS related_ids
    FROM (SELECT record_line, entity_id, count(*) AS line_count FROM lines GROUP BY ALL)
    LEFT JOIN {_ordered_distinct_sql(_FULL_NAME_SQL)} AS n USING (record_line)
    LEFT JOIN {_ordered_distinct_sql(sql.blank_to_null("c48"))} AS c USING (record_line)
    LEFT JOIN {_ordered_distinct_sql(sql.blank_to_null("c55"))} AS r USING (record_line)
"""


def apply_watchlist_changes(
    spark: SparkSession, lines: DataFrame, target: str
) -> DataFrame:
    """Apply a batch of complete change records to the current entity table and return the table.

    Only the last record per entity in the batch is applied: it either deletes or fully replaces
    the entity. Reapplying the same batch is therefore idempotent.
    """
    fields = ("action", "status", "family_name", "category")
    is_first_line = col("line_id") == col("record_line")
    changes_df = (
        assign_lines_to_records(lines, *fields)
        .groupBy("entity_id", "record_line")
        .agg(
            count("*").alias("line_count"),
            *[F.max(when(is_first_line, col(name))).alias(name) for name in fields],
        )
    )
    entity_table = VersionedTable(spark, target, ENTITY_SCHEMA)
    # Existing rows have a null ``is_new``, so incoming records always take precedence.
    combined_df = entity_table.read().unionByName(
        changes_df.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    latest_df = get_latest_per_key(
        combined_df, ["entity_id"], ["is_new", "record_line"]
    )
    remaining_df = latest_df.filter(~col("action").eqNullSafe(DELETE_ACTION))
    entity_table.replace(remaining_df.drop("action", "is_new"))
    return entity_table.read()
