"""Materializing intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradeyard.errors import InvalidRequest
from tradeyard.runtime import filesystem

# Writes a DataFrame under a label and returns a DataFrame that reads the written data.
Materializer = Callable[[DataFrame, str], DataFrame]

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    The setting is optional only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
        raise InvalidRequest(
            f"set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradeyard-"))
    return sc.getCheckpointDir()


def make_unique_name(label: str) -> str:
    """Return a table or folder name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path in shared storage; the folder is created on first write."""
    return filesystem.join(
        get_checkpoint_dir(spark), "tradeyard", make_unique_name(label)
    )


def materialize(rows: DataFrame, label: str = "step") -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    This truncates the lineage, survives executor loss, enables column pruning downstream and gives
    the planner accurate size statistics for choosing join strategies.
    """
    return _write_and_read(rows, new_work_folder(rows.sparkSession, label))


@contextmanager
def stored(rows: DataFrame, label: str = "step") -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block and delete the files on exit."""
    spark = rows.sparkSession
    folder = new_work_folder(spark, label)
    try:
        yield _write_and_read(rows, folder)
    finally:
        filesystem.remove_work_folder(spark, folder)


@contextmanager
def scratch_tables() -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the block exits."""
    with ExitStack() as stack:
        yield lambda rows, label: stack.enter_context(stored(rows, label))


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
