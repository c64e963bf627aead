"""Bucketed catalog tables, which avoid a shuffle in joins and aggregations on the bucket key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract

from tradeyard.catalog.entries import describe_table, ensure_database, read_table
from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import column, quote_table_name, require_columns
from tradeyard.runtime import filesystem
from tradeyard.sinks.files import repartition_for_write
from tradeyard.sinks.table_folders import table_write_settings
from tradeyard.sinks.tables import require_unused_name_and_path
from tradeyard.sources.parquet_files import read_parquet

# Up to this many rows per bucket, a bucketed scan is faster than any shuffle.
SMALL_BUCKET_ROWS = 50_000


def create_bucketed_table(
    df: DataFrame,
    name: str,
    path: str,
    *,
    buckets: int,
    bucket_by: str,
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as a new bucketed table, each file sorted by ``sort_by``, and return the table.

    Rows are first repartitioned by the partition columns and bucket ID; otherwise every task would
    write a file for every bucket. A large bucket is split across several tasks and files, which
    keeps write parallelism independent of the number of buckets.
    """
    require_columns(df, [bucket_by, *sort_by, *partition_by])
    if buckets < 1:
        raise InvalidRequest("there must be at least one bucket")
    spark = df.sparkSession
    require_unused_name_and_path(spark, name, path)
    ensure_database(spark, name)
    bucket_id = pmod(F.hash(column(bucket_by)), lit(buckets))
    repartitioned_df = repartition_for_write(
        df.withColumn("_bucket", bucket_id), [*partition_by, "_bucket"]
    )
    writer = (
        repartitioned_df.drop("_bucket")
        .write.partitionBy(*partition_by)
        .bucketBy(buckets, bucket_by)
    )
    if sort_by:
        writer = writer.sortBy(*sort_by)
    with table_write_settings(spark):
        writer.saveAsTable(
            quote_table_name(name), "parquet", path=filesystem.qualify_path(spark, path)
        )
    return read_table(spark, name)


def file_bucket_id() -> Column:
    """Return the bucket ID from a row's file name; select it directly from a bucketed table."""
    return regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int")


def read_bucketed_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a bucketed table, falling back to plain Parquet if bucketing would limit parallelism.

    A bucketed scan runs one task per bucket. That avoids a shuffle, but is slow if there are far
    fewer buckets than cores or a hot key skews one bucket. A plain scan splits by size instead.
    """
    table_df = read_table(spark, name)
    bucket_counts_df = table_df.groupBy(file_bucket_id()).count()
    max_bucket_rows, total_rows = bucket_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    num_cores = spark.sparkContext.defaultParallelism
    if not total_rows or max_bucket_rows <= max(
        total_rows / num_cores, SMALL_BUCKET_ROWS
    ):
        return table_df
    return read_parquet(spark, describe_table(spark, name).location, table_df.schema)
