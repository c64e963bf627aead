"""Parallel writes to a key-value store, rate-limited to a share of its write capacity."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import column, require_columns
from tradeyard.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)


class ItemStore(Protocol):
    """Interface for a caller-provided key-value table. It is pickled and sent to every write task.

    Attributes:
        write_capacity: the maximum write throughput in items per second, or ``None`` for no limit.
        batch_size: the maximum number of items per request.
    """

    write_capacity: float | None
    batch_size: int

    def connect(
        self, key: str
    ) -> AbstractContextManager[Callable[[pa.RecordBatch], None]]:
        """Open a connection for one write task and yield a function that upserts a batch of items.

        Each item is keyed by its value in column ``key`` and replaces any item with the same key.
        """


def put_items(
    df: DataFrame,
    store: ItemStore,
    key: str,
    *,
    writers: int = 6,
    capacity_share: float = 1.0,
) -> int:
    """Upsert one item per row and return the number of items written.

    The rate limit is split evenly across writers. Task retries are idempotent: writing the same
    keys again overwrites the earlier items instead of duplicating them.
    """
    require_columns(df, [key])
    if writers < 1 or capacity_share <= 0:
        raise InvalidRequest("writers and capacity_share must be above zero")
    capacity = store.write_capacity
    rate = None if capacity is None else capacity * capacity_share / writers
    # Cap each request at one second's worth of items so the limit also holds over short intervals.
    batch_size = (
        store.batch_size if rate is None else max(1, min(store.batch_size, int(rate)))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (
            batch.slice(offset, batch_size)
            for batch in batches
            for offset in range(0, len(batch), batch_size)
        )
        written_count = 0
        with store.connect(key) as put_batch:
            for request in throttle_requests(requests, rate):
                put_batch(request)
                written_count += len(request)
        yield pa.record_batch({"written": pa.array([written_count], pa.int64())})

    counts_df = df.repartition(writers, column(key)).mapInArrow(
        write_partition, "written bigint"
    )
    return counts_df.agg(F.sum("written")).first()[0] or 0


def throttle_requests(
    requests: Iterable[pa.RecordBatch], rate: float | None
) -> Iterator[pa.RecordBatch]:
    """Delay each request as needed to limit throughput to ``rate`` items per second.

    Unused capacity does not accumulate, so a slow request is not followed by a catch-up burst.
    """
    last_request_time = time.monotonic()
    for request in requests:
        if rate is not None:
            time.sleep(
                max(0.0, last_request_time + len(request) / rate - time.monotonic())
            )
            last_request_time = time.monotonic()
        yield request
