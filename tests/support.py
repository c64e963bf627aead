"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema

from tradeyard.runtime.workspace import make_unique_name
from tradeyard.schemas import TABLE_SCHEMAS, as_struct

_DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
}


def make_arrow_table(
    schema: str, rows: Iterable[Sequence[Any] | Mapping[str, Any]]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling omitted fields with null."""
    arrow_schema = to_arrow_schema(as_struct(schema))
    column_names = arrow_schema.names
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Any]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), as_struct(schema))


def write_tables(data_dir: Path, **tables: Iterable[Any]) -> str:
    """Write rows as back-office Parquet tables and return the data directory."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    """Write text files at the given relative paths and return the directory."""
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def list_data_files(directory: Path | str) -> list[Path]:
    """Recursively list the part files in a directory, including staged files."""
    return sorted(path for path in Path(directory).rglob("part-*") if path.is_file())


def snapshot_files(directory: Path | str) -> dict[Path, bytes]:
    """Return the contents of every file under a directory, for asserting that nothing changed."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def evaluate_expression(
    spark: SparkSession, values: Iterable[Any], expr: Column, data_type="string"
) -> dict:
    """Evaluate an expression over the column ``value``, and map each input to its result."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_rows(input_df.select("value", expr.alias("result"))))


def with_failing_column(df: DataFrame, name: str) -> DataFrame:
    """Replace the named column with an expression that fails any task that evaluates it."""
    return df.repartition(2).withColumn(
        name,
        when(spark_partition_id() < 0, col(name)).otherwise(
            raise_error("broken input")
        ),
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [_normalize_value(row) for row in zip(*columns)]


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence[Any]]) -> None:
    """Assert that rows are equal as multisets, comparing floats to 12 significant digits."""
    actual_counts = Counter(
        _normalize_value(row, digits=12) for row in collect_rows(df)
    )
    expected_counts = Counter(_normalize_value(row, digits=12) for row in expected)
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}"
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after an action on ``df``, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist())
    return max(partition_sizes.values()) / partition_sizes.total()


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield the block's ``tasks``, ``bytes_read`` and ``bytes_shuffled``, populated on exit."""
    context = spark.sparkContext
    tag = make_unique_name("measured")
    metrics = Counter()
    context.addJobTag(tag)
    try:
        yield metrics
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Skipped stages are evicted from the status store first, so they may be missing.
        if context.statusTracker().getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics["tasks"] += stage.numCompleteTasks()
            metrics["bytes_read"] += stage.inputBytes()
            metrics["bytes_shuffled"] += stage.shuffleWriteBytes()


def simulate_uncommitted_write(df: DataFrame, directory: str) -> None:
    """Write the temporary files left by a job killed after its tasks finish but before it commits."""
    task_dir = Path(
        directory, "_temporary", "0", "task_202101010000000000000000000_0001_m_000000"
    )
    task_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(df.toArrow(), task_dir / "part-00000-killed.parquet")


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopped_at(
    owner: object, name: str, *, after: bool = False, call: int = 1
) -> Iterator[None]:
    """Simulate a crash in the block just before, or just after, the nth call to ``owner.name``."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_crash(*args: Any, **kwargs: Any) -> Any:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped on purpose")

    with patch.object(owner, name, inject_crash), pytest.raises(
        Exception, match="on purpose"
    ):
        yield


def _normalize_value(value: Any, digits: int | None = None) -> Any:
    if isinstance(value, (list, tuple)):
        return tuple(_normalize_value(item, digits) for item in value)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()), digits)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float) and digits is not None:
        return "NaN" if math.isnan(value) else float(f"{value:.{digits}g}")
    return value
