"""Overwrite selected partitions of a catalog table, leaving the others unchanged."""

from __future__ import annotations

import json
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, from_json, lit

from tradeyard.catalog.entries import describe_table, read_table
from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import column, quote_table_name
from tradeyard.functions.text import folder_value
from tradeyard.sinks.table_folders import Partition, TableFolder


class PartitionedTable:
    """A partitioned, file-based catalog table that supports safe partition overwrites.

    Every read and write first recovers any interrupted write. If ``path`` is given, a table that
    is missing from the catalog is re-registered from that location.
    """

    def __init__(self, spark: SparkSession, name: str, path: str | None = None) -> None:
        if path is not None:
            TableFolder(spark, name, path).recover()
        table_info = describe_table(spark, name)
        if not table_info.partition_by:
            raise InvalidRequest(f"the table {name} is not partitioned")
        self.name = name
        self.location = table_info.location
        self.partition_by = table_info.partition_by
        self._spark = spark
        self._folder = TableFolder(spark, name, table_info.location)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        self._folder.recover()
        self._spark.catalog.refreshTable(quote_table_name(self.name))
        return read_table(self._spark, self.name)

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partitions in ``df``; bounded by what the catalog has to store."""
        keys_df = df.select(*map(column, self.partition_by)).distinct()
        return {
            tuple(values)
            for (values,) in keys_df.select(self._partition_of_row()).collect()
        }

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions, pruning all others from the scan."""
        requested = from_json(lit(json.dumps(list(partitions))), "array<array<string>>")
        return self.read().filter(array_contains(requested, self._partition_of_row()))

    def replace_partitions(
        self, partitions: Collection[Partition], df: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with ``df``, truncating any that receive no rows.

        ``df`` may be derived from the table itself. If evaluating it fails, the table is unchanged.
        """
        self._folder.recover()
        if partitions:
            self._folder.write(df, self.partition_by, replacing=partitions)

    def replace_and_append(
        self, partitions: Collection[Partition], df: DataFrame
    ) -> None:
        """Overwrite ``partitions`` with their rows in ``df`` and append the rest, in one commit."""
        self._folder.recover()
        self._folder.write(
            df, self.partition_by, replacing=partitions, append_others=True
        )

    def _partition_of_row(self) -> Column:
        return array(*map(folder_value, self.partition_by))
