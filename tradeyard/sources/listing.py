"""File listing and metadata helpers for inspecting a dataset's layout."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from tradeyard.runtime import filesystem


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path, length`` for each non-empty data file under ``folder`` without opening it."""
    files = spark.read.load(
        filesystem.escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    return files.select("path", "length")


def get_parent_folder(path: Column | str = "_metadata.file_path") -> Column:
    """Return the parent folder of ``path``, which defaults to the row's source file."""
    return regexp_extract(path, "^(.*)/", 1)


def compute_source_id(df: DataFrame) -> str:
    """Hash the logical plan and input files of ``df`` so that a retried load can be detected."""
    plan = df._jdf.queryExecution().analyzed().canonicalized().toString()
    input_files = sorted(df.inputFiles()) or [str(df.semanticHash())]
    return hashlib.sha256("\n".join([plan, *input_files]).encode()).hexdigest()[:24]
