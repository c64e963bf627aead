"""Assign row numbers to a file scan, ordered by file path and then by position in the file."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tradeyard.functions.names import column
from tradeyard.operators.joins import skew_aware_join
from tradeyard.operators.ordered import running_sum, with_running_aggregates
from tradeyard.runtime.workspace import stored
from tradeyard.sources.csv_files import SOURCE_LOCATION

_SPLIT_KEY_COLUMNS = ("_file", "_start")


@contextmanager
def numbered_lines(scan: DataFrame) -> Iterator[DataFrame]:
    """Yield ``scan`` with a consecutive, zero-based ``row_no`` as its first column.

    ``scan`` must include the ``SOURCE_LOCATION`` column, which is dropped from the result.

    Each task assigns consecutive IDs within a file split, so only the splits need sorting, not
    the rows. The IDs depend on how this particular scan was partitioned, so its rows are
    materialized for the duration of the ``with`` block.
    """
    position_cols = {
        "_file": col(SOURCE_LOCATION)["file"],
        "_start": col(SOURCE_LOCATION)["start"],
        "_serial": monotonically_increasing_id(),
    }
    with stored(
        scan.withColumns(position_cols).drop(SOURCE_LOCATION), "lines"
    ) as lines:
        splits = lines.groupBy(*_SPLIT_KEY_COLUMNS).agg(
            count("*").alias("size"), F.max("_serial").alias("last_serial")
        )
        split_ends = with_running_aggregates(
            splits, _SPLIT_KEY_COLUMNS, {"end": running_sum(col("size"))}
        )
        offset = col("end") - 1 - col("last_serial")
        with stored(
            split_ends.select(*_SPLIT_KEY_COLUMNS, offset.alias("_offset")), "splits"
        ) as offsets:
            row_no = (col("_serial") + col("_offset")).alias("row_no")
            data_cols = map(column, scan.drop(SOURCE_LOCATION).columns)
            yield skew_aware_join(lines, offsets, _SPLIT_KEY_COLUMNS, "inner").select(
                row_no, *data_cols
            )
