"""SparkSession creation, configuration and execution helpers."""

from __future__ import annotations

import sys
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings do not affect results. Keep adaptive query execution (AQE) enabled for large
# datasets: it splits a large output partition across multiple write tasks.
DEFAULT_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}

_MAX_PARALLEL_ACTIONS = 8

# Per (session ID, config key): the original value under None, then each active override in order.
_active_overrides: dict[tuple[str, str], dict[object, str | None]] = {}
_settings_lock = threading.Lock()


def build_session(
    name: str = "tradeyard",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the recommended settings; ``spark-submit`` supplies the master."""
    builder = SparkSession.builder.appName(name).config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    return spark._jconf.numShufflePartitions()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes; for a plain scan, the total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small_enough_to_broadcast(rows: DataFrame) -> bool:
    """Tell whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings for the duration of a ``with`` block.

    Blocks may overlap arbitrarily, including across threads. The most recent active override takes
    precedence, and the original value is restored when the last block exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    token = object()
    try:
        with _settings_lock:
            for key, value in settings.items():
                _active_overrides.setdefault(
                    (session_id, key), {None: spark.conf.get(key, None)}
                )
                _active_overrides[session_id, key][token] = value
            for key, value in settings.items():
                spark.conf.set(key, value)
        yield
    finally:
        with _settings_lock:
            for key in settings:
                overrides = _active_overrides[session_id, key]
                del overrides[token]
                if len(overrides) == 1:
                    del _active_overrides[session_id, key]
                if (value := next(reversed(overrides.values()))) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply additional settings, isolated from other threads."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Waits for all actions to finish before returning or raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=_MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module by value, so that it does not need to be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
