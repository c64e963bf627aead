"""JSON readers that return parsed records, or raw text for jobs that validate each line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeyard.runtime.filesystem import escape_glob
from tradeyard.schemas import Schema


def read_json(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: Schema | None = None,
    *,
    whole_files: bool = False,
) -> DataFrame:
    """Read JSON records recursively from ``paths``; nested objects become structs.

    Each file holds one record per line or, with ``whole_files``, one top-level array of records.
    Malformed input fails the job. Omitting the schema costs an extra scan to infer it.
    """
    paths = [
        escape_glob(path) for path in ([paths] if isinstance(paths, str) else paths)
    ]
    return spark.read.json(
        paths, schema, multiLine=whole_files, recursiveFileLookup=True, mode="FAILFAST"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files recursively from ``path``, returning one ``file_name, body`` row per line."""
    lines = spark.read.text(escape_glob(path), lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        col("_metadata.file_path").alias("file_name"), lines.value.alias("body")
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read text files recursively from ``path``, returning one ``file_name, body`` row per file."""
    files = spark.read.text(escape_glob(path), wholetext=True, recursiveFileLookup=True)
    return files.select(
        col("_metadata.file_path").alias("file_name"), files.value.alias("body")
    )
