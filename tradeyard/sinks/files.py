"""Writers for CSV, JSON Lines and Parquet datasets.

``mode`` is a Spark save mode. The default fails if the folder exists, and "overwrite" replaces
the entire folder regardless of the session's ``partitionOverwriteMode``.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import lit, pmod, regexp_extract, xxhash64

from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import column, require_columns
from tradeyard.functions.text import folder_value
from tradeyard.runtime import filesystem
from tradeyard.runtime.session import run_concurrently, session_settings
from tradeyard.sources.csv_format import STANDARD_CSV, CsvFormat
from tradeyard.sources.parquet_files import read_parquet

LOAD_ID = "load_id"

# Tiny output partitions have a high write overhead relative to their size, so prevent AQE from
# coalescing thousands of them into one task just because they total less than a megabyte.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"
}

MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def unique_attempt_options() -> dict[str, str]:
    """Return writer options that give a write its own temporary folder under the target.

    By default all writes share one temporary folder, so the next commit would also publish the
    completed task output of a killed write and produce duplicate rows.
    """
    return {"mapreduce.job.application.attempt.id": str(1 + secrets.randbits(30))}


def repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str] = (), files: int | None = None
) -> DataFrame:
    """Repartition ``rows`` to produce a small number of well-sized output files.

    By default rows are rebalanced by output partition, and AQE splits large partitions across
    tasks based on their runtime size. ``files`` instead sets the number of files, or the maximum
    per partition for a partitioned dataset. One task writes each file, so use 1 only for small data.
    """
    require_columns(rows, partition_by)
    if files is not None and files < 1:
        raise InvalidRequest("the number of files must be at least 1")
    if not partition_by:
        return rows if files is None else rows.repartition(files)
    partition_hash = xxhash64(*map(folder_value, partition_by))
    if files is None:
        return (
            rows.withColumn("_folder", partition_hash)
            .hint("rebalance", "_folder")
            .drop("_folder")
        )
    if files == 1:
        return rows.repartition(partition_hash)
    return rows.repartition(
        partition_hash, pmod(xxhash64(*map(column, rows.columns)), lit(files))
    )


def write_csv(
    rows: DataFrame,
    folder: str,
    *,
    partition_by: Sequence[str] = (),
    files: int | None = None,
    mode: str = "errorifexists",
    csv_format: CsvFormat = STANDARD_CSV,
) -> None:
    """Write UTF-8 CSV files, each with its own header. Empty strings are read back as null."""
    with _configure_writer(rows, partition_by, files, mode) as writer:
        writer.options(**csv_format.write_options()).csv(
            folder, timestampFormat=MICROSECOND_TIMESTAMP_FORMAT
        )


def write_parquet(
    rows: DataFrame,
    folder: str,
    *,
    partition_by: Sequence[str] = (),
    files: int | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write Parquet files and read the whole folder back with the schema of ``rows``."""
    with _configure_writer(rows, partition_by, files, mode) as writer:
        writer.parquet(folder)
    return read_parquet(rows.sparkSession, folder, rows.schema)


def write_outputs(
    outputs: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write named DataFrames concurrently, each to ``<folder>/<name>``, and read them back."""
    write_actions = [
        partial(write_parquet, rows, filesystem.join(folder, name))
        for name, rows in outputs.items()
    ]
    spark = next(iter(outputs.values())).sparkSession
    return dict(zip(outputs, run_concurrently(spark, *write_actions)))


def write_json_lines(
    rows: DataFrame, folder: str, *, mode: str = "errorifexists"
) -> None:
    """Write one compact JSON object per line, omitting null fields."""
    with _configure_writer(rows, (), None, mode) as writer:
        writer.json(
            folder, ignoreNullFields=True, timestampFormat=MICROSECOND_TIMESTAMP_FORMAT
        )


def append_load(
    rows: DataFrame, folder: str, load_id: str, partition_by: Sequence[str] = ()
) -> None:
    """Idempotently append a load to a Parquet dataset.

    ``load_id`` is the innermost partition column, so a rerun overwrites only its own partitions.
    """
    load_df = repartition_for_write(rows, partition_by).withColumn(
        LOAD_ID, lit(load_id)
    )
    writer = load_df.write.partitionBy(*partition_by, LOAD_ID).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(folder)


def file_part_number() -> Column:
    """Return the task's part number from a row's file name; select it directly from a file scan."""
    return regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")


@contextmanager
def _configure_writer(
    rows: DataFrame, partition_by: Sequence[str], files: int | None, mode: str
) -> Iterator[DataFrameWriter]:
    writer = (
        repartition_for_write(rows, partition_by, files)
        .write.partitionBy(*partition_by)
        .mode(mode)
    )
    with session_settings(
        rows.sparkSession, SMALL_PARTITION_SETTINGS if partition_by else {}
    ):
        yield writer.options(
            partitionOverwriteMode="static", **unique_attempt_options()
        )
