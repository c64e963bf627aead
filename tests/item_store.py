"""SQLite-backed key-value store that records each item's writer partition ID and write time."""

from __future__ import annotations

import json
import sqlite3
import time
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext

from tradeyard.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SqliteStore:
    path: str
    write_capacity: float | None = None
    batch_size: int = 25
    first_attempt_fails: bool = False

    @contextmanager
    def connect(self, key_column: str) -> Iterator[Callable[[pa.RecordBatch], None]]:
        task_context = TaskContext.get()

        def upsert_batch(batch: pa.RecordBatch) -> None:
            rows = [
                (
                    item[key_column],
                    json.dumps(item, default=str),
                    task_context.partitionId(),
                    time.time(),
                )
                for item in batch.to_pylist()
            ]
            with connection:
                connection.executemany("REPLACE INTO items VALUES (?, ?, ?, ?)", rows)
            if self.first_attempt_fails and task_context.attemptNumber() == 0:
                raise ConnectionError("the writer was lost")

        with closing(sqlite3.connect(self.path, timeout=60)) as connection:
            connection.execute(
                "CREATE TABLE IF NOT EXISTS items (key PRIMARY KEY, item, writer, at)"
            )
            yield upsert_batch

    def items(self) -> list[dict]:
        return [json.loads(item) for item in self._column("item")]

    def writer_count(self) -> int:
        return len(set(self._column("writer")))

    def put_times(self) -> list[float]:
        return sorted(self._column("at"))

    def _column(self, name: str) -> list:
        with closing(sqlite3.connect(self.path)) as connection:
            return [
                value for (value,) in connection.execute(f"SELECT {name} FROM items")
            ]
