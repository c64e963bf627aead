"""Read and write catalog entries. Names are ``table`` or ``database.table``, unquoted."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import quoted, quote_table_name, sql_text
from tradeyard.runtime import filesystem

# Prefix of the session config keys that map a temporary view to its source database table.
SESSION_TABLE_CONF_PREFIX = "tradeyard.database_table."
RAW_DATABASE = "raw_files"


@dataclass(frozen=True)
class TableEntry:
    """Catalog metadata for a table."""

    provider: str | None
    location: str | None
    is_managed: bool
    is_view: bool
    partition_by: Sequence[str]
    options: Mapping[str, str]


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether the table or view exists in the catalog or the session."""
    return spark.catalog.tableExists(quote_table_name(name))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered file or database table."""
    return spark.table(quote_table_name(name))


def describe_table(spark: SparkSession, name: str) -> TableEntry:
    """Return a table's catalog metadata."""
    if not table_exists(spark, name):
        raise InvalidRequest(f"the catalog has no table {name}")
    describe_df = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_table_name(name)} AS JSON")
    metadata = json.loads(describe_df.first()[0])
    return TableEntry(
        provider=metadata.get("provider"),
        location=metadata.get("location"),
        is_managed=metadata.get("type") == "MANAGED",
        is_view=metadata.get("type") == "VIEW",
        partition_by=tuple(metadata.get("partition_columns", ())),
        options=metadata.get("storage_properties", {}),
    )


def get_source_table_name(spark: SparkSession, name: str) -> str | None:
    """Return the source database table registered as ``name``, or ``None`` if it is file-based."""
    entry = describe_table(spark, name)
    if entry.provider is None:
        return spark.conf.get(SESSION_TABLE_CONF_PREFIX + name, None)
    return entry.options["dbtable"] if entry.provider == "jdbc" else None


def unregister_table(spark: SparkSession, name: str) -> None:
    """Drop a table or view from the catalog, if it exists, without deleting its data."""
    if not table_exists(spark, name):
        return
    entry = describe_table(spark, name)
    if entry.is_managed and entry.provider != "jdbc":
        raise InvalidRequest(
            f"{name} is a managed table; dropping it would delete its files"
        )
    spark.sql(f"DROP {'VIEW' if entry.is_view else 'TABLE'} {quote_table_name(name)}")


def register_files(
    spark: SparkSession,
    name: str,
    path: str,
    file_format: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Create or replace the external table ``name`` over the files under ``path``."""
    unregister_table(spark, name)
    ensure_database(spark, name)
    clauses = [
        f"CREATE TABLE {quote_table_name(name)} ({format_columns_ddl(schema)}) USING {file_format}"
    ]
    if options:
        clauses.append(f"OPTIONS ({format_options_ddl(options)})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    clauses.append(f"LOCATION {sql_text(filesystem.qualify_path(spark, path))}")
    path_exists = filesystem.exists(spark, path)
    if not path_exists:
        filesystem.create_folder(spark, path)
    spark.sql(" ".join(clauses))
    if partition_by and path_exists:
        spark.catalog.recoverPartitions(quote_table_name(name))


def raw_table_name(name: str) -> str:
    """Return the name of the raw text table that backs the typed view ``name``."""
    return f"{RAW_DATABASE}.{name.replace('.', '__')}"


def register_view(spark: SparkSession, name: str, query: str) -> None:
    """Register ``query`` as the view ``name``, replacing any existing catalog entry."""
    unregister_table(spark, name)
    ensure_database(spark, name)
    spark.sql(f"CREATE VIEW {quote_table_name(name)} AS {query}")


def add_partitions(
    spark: SparkSession, name: str, partitions: Sequence[Mapping[str, str | None]]
) -> None:
    """Add partitions to a table by their partition key values, even if they have no data yet."""
    clauses = " ".join(map(partition_clause, partitions))
    spark.sql(f"ALTER TABLE {quote_table_name(name)} ADD IF NOT EXISTS {clauses}")


def ensure_database(spark: SparkSession, table_name: str) -> None:
    """Create the catalog database of a qualified table name if it does not exist."""
    if database := table_name.rpartition(".")[0]:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_table_name(database)}")


def format_columns_ddl(fields: Iterable[StructField]) -> str:
    """Format fields as a DDL column list, with every column nullable."""
    return (
        StructType([StructField(f.name, f.dataType) for f in fields])
        .toNullable()
        .toDDL()
    )


def partition_clause(values: Mapping[str, str | None]) -> str:
    """Format partition key values as a SQL ``PARTITION`` clause."""
    pairs = ", ".join(
        f"{quoted(name)} = {sql_text(value)}" for name, value in values.items()
    )
    return f"PARTITION ({pairs})"


def format_options_ddl(options: Mapping[str, str]) -> str:
    """Format options as the key-value list of a DDL ``OPTIONS`` clause."""
    return ", ".join(
        f"{sql_text(name)} = {sql_text(value)}" for name, value in options.items()
    )
