"""Upsert and delete rows by key in a partitioned table, rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, pmod, struct, xxhash64

from tradeyard.errors import DataQualityError
from tradeyard.functions.names import column
from tradeyard.operators.aggregate import get_latest_per_key
from tradeyard.operators.erasure import (
    count_matches,
    count_matches_per_key,
    drop_matching_keys,
)
from tradeyard.operators.joins import prefilter_by_broadcast
from tradeyard.runtime import filesystem
from tradeyard.runtime.workspace import stored
from tradeyard.sinks.partitions import PartitionedTable
from tradeyard.sinks.table_folders import STAGING_FOLDER
from tradeyard.sinks.tables import insert_by_name

KEY_SHARD = "key_shard"

_UNCOMMITTED_WRITES_GLOB = f"{{_temporary,.spark-staging-*,{STAGING_FOLDER}}}"


def upsert_latest(
    table: PartitionedTable, df: DataFrame, key: str, version_cols: Sequence[str]
) -> None:
    """Upsert ``df`` into ``table``, keeping the latest row per key according to ``version_cols``.

    Keys must not be null. New keys are appended, and an update may move a row to another
    partition. The upsert is idempotent: a rerun writes only the changes not yet applied.
    """
    existing_df = prefilter_by_broadcast(table.read(), df.select(key), key).select(
        key,
        struct(*version_cols).alias("_version"),
        struct(*table.partition_by).alias("_home"),
    )
    newer_df = (
        get_latest_per_key(df, [key], version_cols)
        .join(existing_df, key, "left")
        .filter(col("_version").isNull() | (struct(*version_cols) > col("_version")))
    )
    with stored(newer_df.drop("_version"), "changes") as changes_df:
        is_new = col("_home").isNull()
        updates_df = changes_df.filter(~is_new)
        new_and_old_partitions = array(struct(*table.partition_by), col("_home"))
        if affected_partitions := table.partitions_of(
            updates_df.select(inline(new_and_old_partitions))
        ):
            unchanged_df = table.read_partitions(affected_partitions).join(
                updates_df, key, "left_anti"
            )
            table.replace_partitions(
                affected_partitions, unchanged_df.unionByName(updates_df.drop("_home"))
            )
        insert_by_name(changes_df.filter(is_new).drop("_home"), table.name)


def with_key_shard(df: DataFrame, key: str, num_shards: int = 16) -> DataFrame:
    """Add ``KEY_SHARD``, a hash bucket to use as the last partition column when deleting by key.

    Deleting a key then rewrites only one shard of a partition. Choose ``num_shards`` so that each
    shard of the largest partition contains only a few files.
    """
    return df.withColumn(
        KEY_SHARD, pmod(xxhash64(column(key)), lit(num_shards)).cast("int")
    )


def delete_keys(table: PartitionedTable, key: str, keys_df: DataFrame) -> None:
    """Delete every row whose ``key`` is in ``keys_df``, without ever writing a copy of those rows.

    Aborted writes may have left uncommitted files under the table, which this job must not remove.
    The deletion raises an error as long as any of them contains a requested key or is unreadable.
    """
    match_counts_df = count_matches_per_key(
        table.read(), key, keys_df, per=table.partition_by
    )
    if affected_partitions := table.partitions_of(
        match_counts_df.filter(col("rows") > 0)
    ):
        table.replace_partitions(
            affected_partitions,
            drop_matching_keys(
                table.read_partitions(affected_partitions), key, keys_df
            ),
        )
    for depth in range(len(table.partition_by) + 1):
        pattern = "*=*/" * depth + _UNCOMMITTED_WRITES_GLOB
        for folder in filesystem.glob_paths(
            keys_df.sparkSession, table.location, pattern
        ):
            if _may_hold_keys(folder, table, key, keys_df):
                raise DataQualityError(
                    f"a killed write may have left erased rows in {folder}"
                )


def _may_hold_keys(
    folder: str, table: PartitionedTable, key: str, keys_df: DataFrame
) -> bool:
    spark = keys_df.sparkSession
    files = [
        filesystem.escape_glob(file)
        for file in filesystem.iter_part_files(spark, folder)
    ]
    if not files or key in table.partition_by:
        return bool(files)
    reader = spark.read.schema(table.read().select(column(key)).schema)
    try:
        uncommitted_df = reader.load(files, "parquet", ignoreCorruptFiles=False)
        return count_matches(uncommitted_df, key, keys_df)[0] > 0
    except (PySparkException, Py4JJavaError):
        return True
