"""Even repartitioning into a few partitions, keeping the shuffle near the data's on-disk size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tradeyard.runtime.session import register_pickle_by_value

# A task flushes its buffered rows once they reach this many bytes.
_BUFFER_BYTES = 16 << 20

register_pickle_by_value(__name__)


def repartition_evenly(df: DataFrame, slices: int) -> DataFrame:
    """Repartition into ``slices`` partitions, balanced to within one row per input partition.

    Rows are shuffled in a compressed columnar format, so each output task fetches about as many
    bytes as its rows take in a Parquet file. A retried task must see its input rows in the same
    order, as it does in a file scan.
    """
    serialized = df.mapInArrow(
        partial(_serialize_slices, slices), "slice int, content binary"
    )
    return serialized.repartitionById(slices, "slice").mapInArrow(
        _deserialize_slices, df.schema
    )


def _serialize_slices(
    slices: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"slice": pa.int32(), "content": pa.binary()})
    start_slice = TaskContext.get().partitionId()
    for table in _buffer_batches(batches):
        base_size, remainder = divmod(len(table), slices)
        for i in range(min(slices, len(table))):
            chunk = table.slice(
                i * base_size + min(i, remainder), base_size + (i < remainder)
            )
            stream = pa.BufferOutputStream()
            pq.write_table(chunk, stream, compression="zstd", write_statistics=False)
            slice_id = (start_slice + i) % slices
            yield pa.record_batch(
                [[slice_id], [stream.getvalue().to_pybytes()]], schema
            )
        start_slice += remainder


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _deserialize_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            yield from pq.ParquetFile(content.as_buffer()).iter_batches(
                use_threads=False
            )
