"""Streaming I/O for web archive files in Spark tasks, with one record in memory at a time.

Spark lists the files and partitions them by size. Tasks open them through Arrow's filesystems,
which support mounted directories, HDFS and the common object stores.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tradeyard.errors import DataQualityError
from tradeyard.runtime import filesystem

_BATCH_BYTES = 4 << 20
_READ_BYTES = 1 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z0-9+.-]+):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.S
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class CorruptArchiveError(DataQualityError):
    """Raised for a malformed archive. Reading stops at the error to avoid silent data loss."""


def list_archives(spark: SparkSession, source: str, extension: str) -> DataFrame:
    """Return the ``path`` of each file with this extension, gzipped or not, without reading it."""
    options = {
        "recursiveFileLookup": True,
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
    }
    files_df = spark.read.format("binaryFile").load(
        filesystem.escape_glob(source), **options
    )
    return files_df.select("path")


@contextmanager
def opened(path: str) -> Iterator[BinaryIO]:
    """Open a file by its fully qualified path, decompressing it if it is gzipped."""
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_stream(fs_path, compression=None) as raw:
        stream = io.BufferedReader(raw, _READ_BYTES)
        try:
            yield (
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2)[:2] == _GZIP_MAGIC
                else stream
            )
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise CorruptArchiveError(f"{path}: {error}") from None


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes in chunks, so a corrupt length can't force a huge allocation."""
    chunks, remaining = [], length
    while remaining:
        chunks.append(stream.read(min(remaining, _READ_BYTES)))
        if not chunks[-1]:
            raise CorruptArchiveError(
                f"a record of {length} bytes lacks its last {remaining}"
            )
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def write_archive(path: str, records: Iterable[bytes], compression_level: int) -> int:
    """Write each record as a separate gzip member and return the record count.

    The write is atomic and idempotent: a retried task overwrites the file with identical bytes.
    """
    fs, fs_path = _resolve_filesystem(path)
    parent_dir, _, file_name = fs_path.rpartition("/")
    temp_path = f"{parent_dir}/.{file_name}.{uuid.uuid4().hex}.draft"
    stream = fs.open_output_stream(temp_path, compression=None, buffer_size=_READ_BYTES)
    count = 0
    try:
        with stream:
            for count, record in enumerate(records, start=1):
                stream.write(gzip.compress(record, compression_level, mtime=0))
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, fs_path)
    return count


def to_record_batches(
    rows: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to size-bounded Arrow record batches, keeping only the fields in ``schema``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(
            len(value) for value in row.values() if isinstance(value, (str, bytes))
        )
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    parts = _URI_PATTERN.fullmatch(path)
    scheme = _ARROW_SCHEMES.get(parts["scheme"], parts["scheme"])
    return FileSystem.from_uri(
        f"{scheme}://{parts['authority'] or ''}{quote(parts['path'])}"
    )
