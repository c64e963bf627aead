"""Time jobs and record their durations in the job timings table."""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.sql.functions import current_timestamp, lit

from tradeyard.catalog.entries import read_table
from tradeyard.errors import InvalidRequest
from tradeyard.functions.casts import AMOUNT_TYPE
from tradeyard.schemas import TABLE_SCHEMAS
from tradeyard.sinks.database import TableDefinition, declare_table, load_rows
from tradeyard.sinks.tables import insert_by_name, get_next_key
from tradeyard.sources.database import Database

T = TypeVar("T")

TIMINGS_TABLE = TableDefinition(
    TABLE_SCHEMAS["perf_metrics"],
    key="entry_id",
    generated_key=True,
    widths={"job_name": 80},
)


def run_timed(job: Callable[[], T]) -> tuple[T, float]:
    """Run ``job`` and return its result with the elapsed seconds.

    DataFrames are lazy, so the job must include the write or other action that triggers execution.
    """
    start = time.perf_counter()
    result = job()
    return result, time.perf_counter() - start


def run_and_record(
    spark: SparkSession,
    table: str,
    job_name: str,
    job: Callable[[], T],
    database: Database | None = None,
) -> T:
    """Run ``job`` and, if it succeeds, append a row with its duration and the next ``entry_id``.

    ``table`` is a file-based catalog table or, if ``database`` is given, a table in that database.
    """
    if len(job_name) > TIMINGS_TABLE.widths["job_name"]:
        raise InvalidRequest(
            f"the job name {job_name!r} is too long for the timings table"
        )
    result, seconds = run_timed(job)
    timing_df = spark.range(1, numPartitions=1).select(
        lit(job_name).alias("job_name"),
        lit(seconds).cast(AMOUNT_TYPE).alias("duration"),
        current_timestamp().alias("entry_time"),
    )
    if database is None:
        entry_id = lit(get_next_key(read_table(spark, table), "entry_id"))
        insert_by_name(timing_df.withColumn("entry_id", entry_id), table)
    else:
        declare_table(spark, database, table, TIMINGS_TABLE)
        load_rows(timing_df, database, table)
    return result
