"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, so a group of exact duplicates costs
no more than one document. Only fingerprints and ids are shuffled to find the groups.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, min_by, struct, to_json, xxhash64
from xxhash import xxh64_intdigest

from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import column, unique_column_name
from tradeyard.llm.batches import map_slices
from tradeyard.llm.columns import sanitize_text
from tradeyard.llm.pigeonring import BLOCK_SIZE, find_spanning_edges
from tradeyard.operators.components import label_components
from tradeyard.operators.joins import skew_aware_join
from tradeyard.runtime.workspace import Materializer, materialize, scratch_tables

SHINGLE_SIZE = 4
MAX_HAMMING_DISTANCE = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def fingerprint(text: str = "text", shingle_words: int = SHINGLE_SIZE) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, counting duplicates. A text shorter than the shingle
    size is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    if shingle_words < 1:
        raise InvalidRequest("shingle_words must be positive")

    def compute_fingerprints(texts: pa.Array) -> list[list[int]]:
        contents = texts.cast(pa.large_binary()).to_pylist()
        return [
            [
                _compute_simhash(content.lower().split(), shingle_words)
                for content in contents
            ]
        ]

    return map_slices(compute_fingerprints, "fingerprint bigint", sanitize_text(text))[
        "fingerprint"
    ]


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = BLOCK_SIZE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return only the key, ``fingerprint`` and ``component_id`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest key in the connected component. Null and empty texts share fingerprint zero.
    Duplicate rows are preserved. A row with a null key is assigned to its component, but null keys
    are ignored when choosing the ``component_id``.

    Texts are never truncated, empty input yields empty output, and other columns are ignored
    regardless of their names.
    """
    fingerprints = docs.select(
        column(key).alias("id"), fingerprint(text, shingle_words).alias("value")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    with scratch_tables() as store:
        min_ids = _get_group_min_ids(fingerprints, max_distance, block_size, store)
        groups = materialize(min_ids, "groups")
    return skew_aware_join(fingerprints, groups, "value").select(
        col("id").alias(key),
        col("value").alias("fingerprint"),
        col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_SIZE,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_size: int = BLOCK_SIZE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per group, as defined by ``find_near_duplicate_groups``.

    The row with the smallest key is kept, with null keys ordered last. Ties between rows with the
    same key are broken by content hash, so exact duplicates are also reduced to one row.

    Empty input yields empty output, and all other columns pass through regardless of their names.
    """
    row_id_col = unique_column_name("row", docs)
    row_id = concat_ws(":", column(key).cast("string"), xxhash64(sanitize_text(text)))
    keyed_df = docs.withColumn(row_id_col, row_id)
    sort_key = struct(
        column(key).isNull().alias("unnamed"), column(key).alias("key"), row_id_col
    )
    with scratch_tables() as store:
        fingerprints = keyed_df.select(
            sort_key.alias("id"), fingerprint(text, shingle_words).alias("value")
        )
        fingerprints = store(fingerprints, "fingerprints")
        min_ids = _get_group_min_ids(fingerprints, max_distance, block_size, store)
        row_counts = fingerprints.groupBy(
            col("id")[row_id_col].alias(row_id_col)
        ).count()
        retained_ids = min_ids.select(
            col("first")[row_id_col].alias(row_id_col)
        ).distinct()
        retained_ids = materialize(row_counts.join(retained_ids, row_id_col), "winners")

    unique_df = skew_aware_join(
        keyed_df,
        retained_ids.filter(col("count") == 1).select(row_id_col),
        row_id_col,
        "left_semi",
    ).drop(row_id_col)
    duplicate_ids = retained_ids.filter(col("count") > 1).select(row_id_col)
    if duplicate_ids.isEmpty():
        return unique_df
    row_struct = struct(*map(column, docs.columns))
    tied_df = skew_aware_join(
        keyed_df, materialize(duplicate_ids, "repeated"), row_id_col, "left_semi"
    )
    deduplicated_df = tied_df.groupBy(row_id_col).agg(
        min_by(row_struct, xxhash64(to_json(row_struct))).alias("one")
    )
    return unique_df.union(deduplicated_df.select("one.*"))


def _get_group_min_ids(
    fingerprints: DataFrame, max_distance: int, block_size: int, store: Materializer
) -> DataFrame:
    """Return each distinct ``value`` with ``first``, the smallest ``id`` in its component."""
    vertices = store(
        fingerprints.groupBy("value").agg(F.min("id").alias("first")), "distinct"
    )
    edges = find_spanning_edges(
        vertices.select("value"), max_distance, store, block_size
    )
    labels = label_components(store(edges.distinct(), "links")).toDF("value", "label")
    members = store(vertices.join(labels, "value", "left"), "members")
    connected = members.filter(col("label").isNotNull())
    min_ids = connected.groupBy("label").agg(F.min("first").alias("first"))
    grouped = skew_aware_join(connected.drop("first"), min_ids, "label", "inner")
    return members.filter(col("label").isNull()).unionByName(grouped).drop("label")


def _compute_simhash(words: list[bytes], shingle_words: int) -> int:
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )
