"""A versioned Parquet table with atomic updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeyard.operators.mapping import align_to_schema
from tradeyard.runtime import filesystem
from tradeyard.runtime.journal import Journal
from tradeyard.schemas import Schema, as_struct
from tradeyard.sources.parquet_files import create_empty_df

# Versions rotate through this many folders, so a reader stays valid for two more updates.
_NUM_VERSION_FOLDERS = 3


class VersionedTable:
    """A table for reports and keyed lists that are small relative to their source data.

    Each update writes a full snapshot and then commits it to a journal. The same journal record
    stores the load ID, so the data and the load progress stay consistent after a crash.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: Schema) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = as_struct(schema)
        self._journal = Journal(spark, filesystem.join(folder, "_versions"))

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._journal.latest() is not None

    def read(self) -> DataFrame:
        """Return the current version, or an empty DataFrame if there is none."""
        current = self._journal.latest()
        if current is None:
            return create_empty_df(self._spark, self._schema)
        version_path = filesystem.escape_glob(self._path(current["version"]))
        return self._spark.read.schema(self._schema).parquet(version_path)

    def replace(self, df: DataFrame, load_id: str | None = None) -> None:
        """Write ``df`` as a new version, unless ``load_id`` already produced the current one.

        ``df`` may be derived from ``read()``.
        """
        current = self._journal.latest()
        if current and load_id is not None and current["load_id"] == load_id:
            return
        version = current["version"] + 1 if current else 0
        align_to_schema(df, self._schema).write.mode("overwrite").parquet(
            self._path(version)
        )
        self._journal.append({"version": version, "load_id": load_id})

    def _path(self, version: int) -> str:
        return filesystem.join(self._folder, f"copy-{version % _NUM_VERSION_FOLDERS}")
