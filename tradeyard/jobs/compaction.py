"""Compaction of small CSV files. Rows are merged rather than bytes, so headers are not duplicated.

The source is not modified, and a rerun overwrites the target. By default each folder gets one
file; with ``files=None`` Spark chooses the file count from the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tradeyard.errors import InvalidRequest
from tradeyard.runtime import filesystem
from tradeyard.sinks.files import write_csv
from tradeyard.sinks.whole_files import write_whole_csv
from tradeyard.sources.csv_files import (
    get_partition_keys,
    read_csv,
    read_partitioned_csv,
)
from tradeyard.sources.csv_format import STANDARD_CSV, CsvFormat
from tradeyard.sources.listing import get_parent_folder, list_files


def merge_files(
    spark: SparkSession,
    source: str,
    target: str,
    files: int | None = 1,
    csv_format: CsvFormat = STANDARD_CSV,
) -> None:
    """Merge all CSV files under ``source`` recursively, keeping duplicate rows."""
    filesystem.require_disjoint_paths(spark, source, target)
    df = read_csv(spark, source, csv_format=csv_format)
    _overwrite_csv(
        df.hint("rebalance") if files is None else df, target, [], files, csv_format
    )


def compact_folders(
    spark: SparkSession,
    source: str,
    target: str,
    files: int | None = 1,
    csv_format: CsvFormat = STANDARD_CSV,
) -> None:
    """Copy a Hive-style partitioned dataset with at most ``files`` files per partition."""
    filesystem.require_disjoint_paths(spark, source, target)
    if filesystem.find_any_data_file(spark, source) is None:
        filesystem.create_folder(spark, target)
        return
    partition_keys = get_partition_keys(spark, source)
    if not partition_keys:
        raise InvalidRequest(
            f"{source} has no key=value folders; merge its files instead"
        )
    df = read_partitioned_csv(spark, source, None, csv_format)
    _overwrite_csv(df, target, partition_keys, files, csv_format)


def folder_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Count data files and bytes per folder to find compaction candidates. No files are read."""
    return (
        list_files(spark, source)
        .groupBy(get_parent_folder().alias("folder"))
        .agg(
            count("*").alias("file_count"),
            F.sum("length").alias("total_bytes"),
            F.max("length").alias("largest_file_bytes"),
        )
    )


def _overwrite_csv(
    df: DataFrame,
    target: str,
    partition_keys: list[str],
    files: int | None,
    csv_format: CsvFormat,
) -> None:
    write_options = {"partition_by": partition_keys, "csv_format": csv_format}
    if files == 1:
        write_whole_csv(df, target, overwrite=True, **write_options)
    else:
        write_csv(df, target, files=files, mode="overwrite", **write_options)
