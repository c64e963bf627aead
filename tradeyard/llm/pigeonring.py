"""Hamming distance self-join of 64-bit values using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into ``m`` segments arranged in a ring. If two values differ in at most ``d``
bits, there is a starting segment from which every chain of ``l`` consecutive segments differs in at
most ``l * d / m`` bits. The first segments of such a chain provide bucket keys that both values must
share, and the remaining segments prune most other candidate pairs in a bucket before the full
Hamming distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tradeyard.errors import InvalidRequest
from tradeyard.operators.joins import skew_aware_join
from tradeyard.runtime.session import get_shuffle_partitions
from tradeyard.runtime.workspace import Materializer

# Larger buckets are split into blocks, and each pair of blocks (a tile) is searched independently.
BLOCK_SIZE = 1024
# Key length grows with the input size to keep the mean bucket size within this limit.
_MEAN_BUCKET_SIZE = 64
_MAX_PENDING_EDGES = 1 << 20
_BUCKET_COLUMNS = ["layout", "key"]
_TILE_COLUMNS = [*_BUCKET_COLUMNS, "low_block", "high_block"]


class PigeonringScheme:
    """Segment masks and chain thresholds for a given maximum Hamming distance."""

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance <= 12:
            raise InvalidRequest("max_distance must be between 0 and 12")
        self.max_distance = max_distance
        self.size = 2 * max_distance + 1
        boundaries = [64 * i // self.size for i in range(self.size + 1)]
        segments = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
        self.chains = [
            segments[start:] + segments[:start] for start in range(self.size)
        ]
        self._chain_masks = np.array(
            [list(accumulate(chain)) for chain in self.chains], np.uint64
        )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.size

    def key_layouts(self, length: int) -> list[tuple[int, int]]:
        """Return ``(start segment, mask)`` pairs for building bucket keys.

        Values within ``max_distance`` are equal under at least one mask. There is one mask for each
        combination of segments that may differ in a chain of ``length`` segments.
        """
        exclusions = [
            excluded
            for excluded in combinations(range(length), self.budget(length))
            if all(
                num_preceding < self.budget(position + 1)
                for num_preceding, position in enumerate(excluded)
            )
        ]
        return [
            (
                start,
                sum(
                    chain[position]
                    for position in range(length)
                    if position not in excluded
                ),
            )
            for start, chain in enumerate(self.chains)
            for excluded in exclusions
        ]

    def key_length(self, num_values: int) -> int:
        """Return the shortest chain length that keeps buckets small for ``num_values`` values."""
        for length in range(2, min(self.size, 11), 2):
            key_bits = (length - self.budget(length)) * 64 / self.size
            if num_values <= _MEAN_BUCKET_SIZE * 2**key_bits:
                return length
        return min(self.size, 10)

    def close(self, xor_values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that pass all chain filters and are within ``max_distance``."""
        candidates = np.arange(len(xor_values))
        # The threshold increases every second segment, so checking even lengths covers odd ones.
        for length in range(2, self.size, 2):
            chain_diffs = (
                xor_values[candidates]
                & self._chain_masks[starts[candidates], length - 1]
            )
            candidates = candidates[
                np.bitwise_count(chain_diffs) <= self.budget(length)
            ]
        return candidates[np.bitwise_count(xor_values[candidates]) <= self.max_distance]


def find_spanning_edges(
    values_df: DataFrame,
    max_distance: int,
    materializer: Materializer,
    block_values: int = BLOCK_SIZE,
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as all pairs within ``max_distance``.

    ``values_df`` must be a materialized table with one column of distinct values. Candidate pairs
    exist only inside tasks, in bounded batches; each task emits at most one edge per value it reads.
    """
    scheme = PigeonringScheme(max_distance)
    starts, masks = zip(*scheme.key_layouts(scheme.key_length(values_df.count())))
    signed_masks = lit(np.array(masks, np.uint64).view(np.int64))
    keyed = values_df.toDF("value").select(
        "value", posexplode(signed_masks).alias("layout", "mask")
    )
    keyed = keyed.select(
        "layout", F.col("value").bitwiseAND(F.col("mask")).alias("key"), "value"
    )

    block_counts = keyed.groupBy(*_BUCKET_COLUMNS).agg(
        ceil(count("*") / block_values).alias("blocks")
    )
    oversized_buckets = materializer(
        block_counts.filter(F.col("blocks") > 1), "crowded_buckets"
    )
    num_blocks = coalesce("blocks", lit(1))
    tiles = (
        skew_aware_join(keyed, oversized_buckets, _BUCKET_COLUMNS)
        .withColumn("block", pmod(xxhash64("value"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .select(
            *_BUCKET_COLUMNS,
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
            "block",
            "value",
        )
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_tile(batches):
            yield _find_edges_within_tiles(rows, scheme, np.array(starts))

    partitioned = tiles.repartition(
        get_shuffle_partitions(values_df.sparkSession), *_TILE_COLUMNS
    )
    return partitioned.sortWithinPartitions(*_TILE_COLUMNS, "block").mapInArrow(
        find_partition_edges, "a bigint, b bigint"
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches into matrices aligned to tile boundaries."""
    remainder = np.empty((0, len(_TILE_COLUMNS) + 2), np.int64)
    for batch in batches:
        rows = np.vstack(
            [remainder, np.column_stack([col.to_numpy() for col in batch.columns])]
        )
        in_last_tile = _find_run_ends(rows[:, : len(_TILE_COLUMNS)]) == len(rows)
        remainder = rows[in_last_tile]
        yield rows[~in_last_tile]
    yield remainder


def _find_run_ends(keys: np.ndarray) -> np.ndarray:
    """Return, for each row, the exclusive end index of its run of equal keys."""
    ends = np.append(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys))
    return np.repeat(ends, np.diff(ends, prepend=0))


def _find_edges_within_tiles(
    rows: np.ndarray, scheme: PigeonringScheme, layout_starts: np.ndarray
) -> pa.RecordBatch:
    layout, _, low_block, high_block, _, value = np.ascontiguousarray(rows.T)
    bits = value.view(np.uint64)
    starts = layout_starts[layout]
    nodes, node_indices = np.unique(value, return_inverse=True)
    roots = np.arange(len(nodes))

    # Compare each row with later rows in a single-block tile, or otherwise with the next block.
    tile_ends = _find_run_ends(rows[:, : len(_TILE_COLUMNS)])
    left = np.arange(len(rows))
    right = np.where(
        low_block == high_block,
        left + 1,
        _find_run_ends(rows[:, : len(_TILE_COLUMNS) + 1]),
    )
    pending_edges, num_pending = [], 0
    while len(left):
        in_bounds = right < tile_ends[left]
        left, right = left[in_bounds], right[in_bounds]
        matches = scheme.close(bits[left] ^ bits[right], starts[left])
        pending_edges.append(node_indices[np.stack([left[matches], right[matches]])])
        num_pending += len(matches)
        if num_pending >= _MAX_PENDING_EDGES or not len(left):
            roots = _union_edges(roots, np.hstack(pending_edges))
            pending_edges, num_pending = [], 0
        right = right + 1

    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[has_parent], "b": nodes[roots[has_parent]]})


def _union_edges(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest where each node points to its component's smallest node."""
    while True:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return roots
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
