"""Helpers for running NumPy code over size-bounded slices of Arrow batches."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

from tradeyard.runtime.session import get_shuffle_partitions
from tradeyard.schemas import as_struct

# Intermediate arrays are many times larger than the input text, so slice size bounds task memory.
SLICE_BYTES = 1 << 20
_MAX_BLOCK_VALUES = 1 << 13
_BLOCK_SCHEMA = "block int, values binary"


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES`` from strings or numeric lists. No value is split."""
    if pa.types.is_nested(values.type):
        sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(4)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def map_slices(
    func: Callable[[pa.Array], Sequence[Any]], schema: str, values: Column
) -> Column:
    """Apply ``func`` to each slice of ``values`` and return the results as a struct column.

    ``func`` must return one array per field in ``schema``.
    """
    spark_type = as_struct(schema)
    arrow_fields = list(to_arrow_type(spark_type))

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch):
                results = zip(func(chunk), arrow_fields, strict=True)
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return arrow_udf(compute_slices, spark_type)(values)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def sum_text_vectors(
    texts_df: DataFrame,
    partition_func: Callable[[Iterator[pa.Array]], np.ndarray],
    size: int,
    dtype: type[np.number],
) -> np.ndarray:
    """Sum the vectors that ``partition_func`` computes from each partition's text slices.

    Map tasks split their vectors into at least as many blocks as there are shuffle partitions, and
    reduce tasks sum the blocks incrementally. Only the ``size`` totals are collected. Values are
    serialized as ``dtype``, so integer sums are exact regardless of partitioning.
    """
    block_size = min(
        math.ceil(size / get_shuffle_partitions(texts_df.sparkSession)),
        _MAX_BLOCK_VALUES,
    )
    acc_dtype = np.int64 if np.issubdtype(dtype, np.integer) else np.float64

    def compute_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = partition_func(
            chunk for batch in batches for chunk in iter_slices(batch[0])
        ).ravel()
        return _serialize_blocks(
            ((i, vector[i : i + block_size]) for i in range(0, size, block_size)), dtype
        )

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch["block"].to_pylist(), batch["values"]):
                block = np.frombuffer(values.as_buffer(), dtype).astype(acc_dtype)
                sums[start] = block + sums.get(start, 0)
        return _serialize_blocks(sums.items(), dtype)

    blocks_df = texts_df.mapInArrow(compute_blocks, _BLOCK_SCHEMA).repartition("block")
    total = np.zeros(size, dtype)
    for start, values in blocks_df.mapInArrow(sum_blocks, _BLOCK_SCHEMA).collect():
        total[start : start + block_size] = np.frombuffer(values, dtype)
    return total


def _serialize_blocks(
    blocks: Iterable[tuple[int, np.ndarray]], dtype: type[np.number]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"block": pa.int32(), "values": pa.binary()})
    for start, values in blocks:
        if values.any():
            yield pa.record_batch([[start], [values.astype(dtype).tobytes()]], schema)


class _PickleByValue:
    """Unpickles as the wrapped object, even on workers where its class is not installed."""

    def __init__(self, wrapped: object) -> None:
        self.wrapped = wrapped

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.wrapped),)
