"""Crash-safe table writes that neither lose nor duplicate data when interrupted.

Rows are written once, already partitioned, to a staging folder inside the table location. The
change is then recorded in a journal, after which any run can finish the commit: Spark truncates the
partitions being overwritten, and the staged files are moved into place. The journal also stores the
table definition, so a process with an empty catalog can re-register the table.

Only one writer per table is supported. Readers that bypass this module may see a partial commit.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tradeyard.catalog.entries import (
    add_partitions,
    describe_table,
    unregister_table,
    partition_clause,
    read_table,
    register_files,
    table_exists,
)
from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import quote_table_name, sql_text
from tradeyard.operators.mapping import align_to_schema
from tradeyard.runtime import filesystem
from tradeyard.runtime.journal import Journal, Record
from tradeyard.runtime.session import clone_session, run_concurrently, session_settings
from tradeyard.runtime.workspace import make_unique_name
from tradeyard.sinks.files import (
    SMALL_PARTITION_SETTINGS,
    repartition_for_write,
    unique_attempt_options,
    write_parquet,
)
from tradeyard.sources.parquet_files import create_empty_df

# Partition column values as strings, outermost first.
Partition = tuple[str | None, ...]

# Spark's readers skip folders that start with an underscore.
STAGING_FOLDER = "_working_copy"
METADATA_FOLDER = "_table"

_STATIC_OVERWRITE_SETTINGS = {"spark.sql.sources.partitionOverwriteMode": "static"}
# Empty writes can run concurrently on a table as long as none cleans up the others' temp files.
_CONCURRENT_WRITE_SETTINGS = {
    "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def table_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply session settings for catalog table writes, so an overwrite replaces the whole table.

    These cannot be passed as writer options, which would be persisted with the table.
    """
    return session_settings(
        spark,
        _STATIC_OVERWRITE_SETTINGS
        | SMALL_PARTITION_SETTINGS
        | unique_attempt_options(),
    )


class TableFolder:
    """Manages the files at ``location`` for the new or existing catalog table ``name``."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self._spark = spark
        self._name = name
        self._location = filesystem.qualify_path(spark, location)
        self._working_copy = filesystem.join(self._location, STAGING_FOLDER)
        self._journal = Journal(
            spark, filesystem.join(self._location, METADATA_FOLDER, "changes")
        )

    def recover(self) -> None:
        """Re-register the table if it is missing from the catalog and finish any pending commit."""
        latest = self._journal.latest()
        if latest and latest["state"] != "done":
            self._complete(latest)
        elif latest:
            self._register(latest)

    def remember(self, schema: StructType, partition_by: Sequence[str]) -> None:
        """Record the definition of a Parquet table that was created outside this class."""
        self._journal.append(
            _serialize_definition(schema, partition_by) | {"state": "done"}
        )

    def has_load(self, load_id: str) -> bool:
        """Return whether a write with this load ID has been committed."""
        return filesystem.exists(self._spark, self._receipt(load_id))

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        *,
        replacing: Collection[Partition] = (),
        append_others: bool = False,
        load_id: str | None = None,
    ) -> None:
        """Append ``df``, creating a Parquet table if needed. If staging fails, nothing changes.

        Partitions in ``replacing`` are overwritten, and ``df`` may be derived from the table
        itself. Rows for other partitions then raise an error unless ``append_others`` is set.
        """
        change = self._stage(df, partition_by)
        staged_partitions = {
            filesystem.parse_partition_values(file)
            for file in self._staged_files(partition_by)
        }
        if (
            replacing
            and not append_others
            and (unexpected := staged_partitions.difference(replacing))
        ):
            filesystem.remove_work_folder(self._spark, self._working_copy)
            raise InvalidRequest(
                f"rows belong to partitions that are not replaced: {unexpected}"
            )
        change |= {"state": "staged", "load_id": load_id, "to_empty": list(replacing)}
        change["partitions"] = (
            list(staged_partitions.union(replacing)) if partition_by else []
        )
        self._journal.append(change)
        self._complete(change)
        filesystem.remove_work_folder(self._spark, self._working_copy)

    def overwrite(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite the whole table folder, then restore the table definition to the journal."""
        latest = self._journal.latest()
        try:
            self._fill(quote_table_name(self._name), df, partition_by)
        finally:
            if latest:
                self._journal.append(latest)

    def _fill(self, table: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        aligned_df = align_to_schema(df, read_table(self._spark, self._name).schema)
        with table_write_settings(df.sparkSession):
            repartition_for_write(aligned_df, partition_by).write.insertInto(
                table, overwrite=True
            )

    def _stage(self, df: DataFrame, partition_by: Sequence[str]) -> Record:
        """Stage ``df`` in the table's file format and return the table definition."""
        spark = self._spark
        if not table_exists(spark, self._name):
            write_parquet(
                df, self._working_copy, partition_by=partition_by, mode="overwrite"
            )
            return _serialize_definition(df.schema, partition_by)

        if "partitionoverwritemode" in map(
            str.lower, describe_table(spark, self._name).options
        ):
            raise InvalidRequest(
                f"the table {self._name} fixes its own partitionOverwriteMode"
            )
        schema = read_table(spark, self._name).schema
        staging_table = make_unique_name("working_copy")
        like_clause = (
            f"{quote_table_name(self._name)} LOCATION {sql_text(self._working_copy)}"
        )
        filesystem.create_folder(spark, self._working_copy)
        spark.sql(f"CREATE TABLE {staging_table} LIKE {like_clause}")
        try:
            self._fill(staging_table, df, partition_by)
        finally:
            unregister_table(spark, staging_table)
        # Only tables created by this package are known to be plain Parquet and can be restored.
        is_restorable = (self._journal.latest() or {}).get("schema") is not None
        return _serialize_definition(schema if is_restorable else None, partition_by)

    def _complete(self, change: Record) -> None:
        """Commit a journaled change. Every step is idempotent, so it is safe to retry."""
        spark = self._spark
        partition_cols = change["partition_by"]
        self._register(change)
        if change["to_empty"]:
            self._empty(
                [dict(zip(partition_cols, values)) for values in change["to_empty"]]
            )
            self._journal.append(change | {"to_empty": []})
        run_concurrently(
            spark,
            *[
                partial(self._move_in, file)
                for file in self._staged_files(partition_cols)
            ],
        )
        if partitions := [
            dict(zip(partition_cols, values)) for values in change["partitions"]
        ]:
            add_partitions(spark, self._name, partitions)
        if change["load_id"] and not self.has_load(change["load_id"]):
            filesystem.create_text_atomically(
                spark, self._receipt(change["load_id"]), ""
            )
        self._journal.append(
            {
                "schema": change["schema"],
                "partition_by": partition_cols,
                "state": "done",
            }
        )
        spark.catalog.refreshTable(quote_table_name(self._name))

    def _register(self, record: Record) -> None:
        if record["schema"] and not table_exists(self._spark, self._name):
            schema = StructType.fromJson(record["schema"])
            partition_cols = record["partition_by"]
            register_files(
                self._spark,
                self._name,
                self._location,
                "parquet",
                schema,
                partition_cols,
            )

    def _empty(self, partitions: Sequence[dict[str, str | None]]) -> None:
        session = clone_session(
            self._spark,
            _STATIC_OVERWRITE_SETTINGS
            | _CONCURRENT_WRITE_SETTINGS
            | unique_attempt_options(),
        )
        table = quote_table_name(self._name)
        clauses = list(map(partition_clause, partitions))
        empty_df = create_empty_df(
            session, session.table(table).drop(*partitions[0]).schema
        )
        empty_df.createOrReplaceTempView("nothing")
        statements = [
            f"INSERT OVERWRITE TABLE {table} {clause} TABLE nothing"
            for clause in clauses
        ]
        run_concurrently(
            session, *[partial(session.sql, statement) for statement in statements]
        )
        # Dropping a partition resets any custom location to the default when it is re-added.
        session.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(clauses)}")

    def _staged_files(self, partition_by: Sequence[str]) -> list[str]:
        pattern = "*=*/" * len(partition_by) + "part-*"
        paths = filesystem.glob_paths(self._spark, self._working_copy, pattern)
        return ["/".join(path.split("/")[-len(partition_by) - 1 :]) for path in paths]

    def _move_in(self, relative_path: str) -> None:
        source, target = (
            filesystem.join(root, relative_path)
            for root in (self._working_copy, self._location)
        )
        filesystem.move_file(self._spark, source, target)

    def _receipt(self, load_id: str) -> str:
        markers_path = filesystem.join(self._location, METADATA_FOLDER, "receipts")
        return filesystem.build_partition_path(markers_path, {"load": load_id})


def _serialize_definition(
    schema: StructType | None, partition_by: Sequence[str]
) -> Record:
    return {"schema": schema and schema.jsonValue(), "partition_by": list(partition_by)}
