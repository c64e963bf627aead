"""A durable progress log that lets an interrupted job resume."""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from tradeyard.runtime import filesystem

Record = dict[str, Any]


class Journal:
    """An append-only log of small JSON records, each stored in a sequentially numbered file.

    Appends are atomic, so appending a record is the commit point for the operation it describes.
    Only one process may write to a journal at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def append(self, record: Record) -> None:
        """Append a record to the journal."""
        filesystem.create_text_atomically(
            self._spark, self._path(self._length()), json.dumps(record)
        )

    def latest(self) -> Record | None:
        """Return the latest record, or ``None`` if the journal is empty."""
        length = self._length()
        return self._read(length - 1) if length else None

    def records(self) -> list[Record]:
        """Return all records, oldest first."""
        return [self._read(index) for index in range(self._length())]

    def _length(self) -> int:
        """Binary search for the first unused index; a long-lived journal is too large to list."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=self._is_free
        )

    def _is_free(self, index: int) -> bool:
        return not filesystem.exists(self._spark, self._path(index))

    def _read(self, index: int) -> Record:
        return json.loads(filesystem.read_text(self._spark, self._path(index)))

    def _path(self, index: int) -> str:
        return filesystem.join(self._folder, f"{index:010d}.json")
