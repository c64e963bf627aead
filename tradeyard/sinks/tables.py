"""Create and load external Parquet tables registered in the Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeyard.catalog.entries import (
    describe_table,
    format_columns_ddl,
    unregister_table,
    read_table,
    register_files,
    table_exists,
)
from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import column, quote_table_name, require_columns
from tradeyard.operators.checks import require_unique
from tradeyard.operators.ordered import with_row_number
from tradeyard.runtime import filesystem
from tradeyard.runtime.journal import Journal
from tradeyard.schemas import Schema, as_struct
from tradeyard.sinks.files import write_parquet
from tradeyard.sinks.table_folders import METADATA_FOLDER, TableFolder
from tradeyard.sources.listing import compute_source_id
from tradeyard.sources.parquet_files import create_empty_df


def require_unused_name_and_path(spark: SparkSession, name: str, path: str) -> None:
    """Raise if the table already exists or the path already contains data."""
    if table_exists(spark, name):
        raise InvalidRequest(f"the table {name} already exists")
    if filesystem.exists(spark, path) and filesystem.find_any_data_file(spark, path):
        raise InvalidRequest(f"{path} already holds data")


def create_table(
    spark: SparkSession,
    name: str,
    schema: Schema,
    path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an empty table with the given schema."""
    require_unused_name_and_path(spark, name, path)
    require_columns(create_empty_df(spark, schema), partition_by)
    register_files(spark, name, path, "parquet", as_struct(schema), partition_by)
    TableFolder(spark, name, path).remember(as_struct(schema), partition_by)


def replace_table(
    df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Drop the table if it exists, recreate it from ``df`` and return it."""
    spark = df.sparkSession
    unregister_table(spark, name)
    write_parquet(df, path, partition_by=partition_by, mode="overwrite")
    TableFolder(spark, name, path).remember(df.schema, partition_by)
    register_files(spark, name, path, "parquet", df.schema, partition_by)
    return read_table(spark, name)


def restore_table(spark: SparkSession, name: str, path: str) -> bool:
    """Re-register the table at ``path`` if missing from the catalog; return whether it exists."""
    if not table_exists(spark, name):
        TableFolder(spark, name, path).recover()
    return table_exists(spark, name)


def has_load(spark: SparkSession, name: str, load_id: str) -> bool:
    """Recover any interrupted write, then return whether ``load_id`` has been committed."""
    folder = TableFolder(spark, name, describe_table(spark, name).location)
    folder.recover()
    return folder.has_load(load_id)


def insert_by_name(
    df: DataFrame, name: str, *, replace: bool = False, load_id: str | None = None
) -> None:
    """Insert ``df`` into a table, matching columns by name and filling missing ones with null.

    With ``replace``, existing rows are overwritten and the table definition is kept. Otherwise the
    append is all-or-nothing, and ``load_id`` is recorded as part of the commit.
    """
    spark = df.sparkSession
    table_info = describe_table(spark, name)
    folder = TableFolder(spark, name, table_info.location)
    folder.recover()
    if replace:
        folder.overwrite(df, table_info.partition_by)
    else:
        folder.write(df, table_info.partition_by, load_id=load_id)


def publish_table(
    df: DataFrame, name: str, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append ``df`` to a table, creating it or adding new columns as needed, and return it.

    Existing files are not rewritten and return null for new columns. A load that would change a
    column type, the partitioning or the table location is rejected. Retrying an interrupted call
    with the same rows from the same source files completes it without appending duplicates, even
    if the table has since gone missing from the catalog.
    """
    spark = df.sparkSession
    folder = TableFolder(spark, name, path)
    if restore_table(spark, name, path):
        _evolve_schema(spark, name, path, df.schema, partition_by)
        folder.recover()
    else:
        require_unused_name_and_path(spark, name, path)
    source_id = compute_source_id(df)
    load_journal = Journal(
        spark, filesystem.join(path, METADATA_FOLDER, "sources", source_id)
    )
    load_number = (load_journal.latest() or {"loads": 0})["loads"] + 1
    if not folder.has_load(f"{source_id}-{load_number}"):
        folder.write(df, partition_by, load_id=f"{source_id}-{load_number}")
    load_journal.append({"loads": load_number})
    return read_table(spark, name)


def get_next_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of ``key`` plus one, or 1 for an empty table."""
    return (df.agg(F.max(column(key))).first()[0] or 0) + 1


def append_with_identity(
    df: DataFrame, name: str, key: str, order_by: Sequence[str]
) -> None:
    """Append ``df`` with consecutive surrogate keys starting after the table's maximum key.

    Keys are assigned in ``order_by`` order; those columns are stored only if the table has them.
    File-based tables have no locking, so a uniqueness check afterwards detects concurrent writers.
    """
    target_df = read_table(df.sparkSession, name)
    numbered_df = with_row_number(df, order_by, key, start=get_next_key(target_df, key))
    insert_by_name(numbered_df.drop(*set(order_by).difference(target_df.columns)), name)
    require_unique(read_table(df.sparkSession, name), key)


def _evolve_schema(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str],
) -> None:
    table_info = describe_table(spark, name)
    if filesystem.qualify_path(spark, table_info.location) != filesystem.qualify_path(
        spark, path
    ):
        raise InvalidRequest(
            f"the table {name} lies in {table_info.location}, not in {path}"
        )
    if list(table_info.partition_by) != list(partition_by):
        raise InvalidRequest(
            f"the table {name} is partitioned by {list(table_info.partition_by)}"
        )
    existing_types = {
        f.name.lower(): f.dataType.simpleString()
        for f in read_table(spark, name).schema
    }
    for field in schema:
        new_type = field.dataType.simpleString()
        if (
            existing_type := existing_types.get(field.name.lower(), new_type)
        ) != new_type:
            raise InvalidRequest(
                f"the load would change {field.name} from {existing_type} to {new_type}"
            )
    if new_fields := [
        field for field in schema if field.name.lower() not in existing_types
    ]:
        spark.sql(
            f"ALTER TABLE {quote_table_name(name)} ADD COLUMNS ({format_columns_ddl(new_fields)})"
        )
