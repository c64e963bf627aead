"""Detect benchmark contamination in documents with Wu-Manber (1994) multi-pattern matching.

Each symbol is a word: a run of digits, letters and non-ASCII characters, with A-Z lowercased.
The patterns are all word n-grams (windows) of the benchmark items. Matching is done map-side,
so a benchmark that fits in one block needs a single scan of the documents and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    inline,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import column, unique_column_name
from tradeyard.llm.batches import map_slices, broadcast_model
from tradeyard.llm.columns import text_hash, sanitize_text, expand_struct
from tradeyard.llm.words import (
    ALPHANUMERIC_MASK,
    WordBatch,
    build_interval_mask,
    group_values_by_text,
    combine_hashes,
    hash_to_bucket,
)
from tradeyard.operators.joins import skew_aware_join
from tradeyard.runtime.workspace import materialize, scratch_tables

WINDOW_WORDS = 10
# A block's lookup tables use about ten times as much memory as its text.
BLOCK_BYTES = 8 << 20

_BLOCK_WORDS = 3
# Positions covered by each cursor. The search is vectorized over many cursors per slice.
_LANE_SIZE = 128
_UNKNOWN_WORD_ID = -1


def find_benchmark_passages(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``items`` columns to every document.

    ``hit_words`` lists the zero-based positions of words covered by a matching window, and
    ``items`` lists the IDs of the matched benchmark items as sorted strings. An item shorter than
    ``window_words`` words forms a single window, and an item with no words matches nothing.
    Duplicate items count once. An item with a null ID contributes to ``hit_words`` but not to
    ``items``. Null or empty documents have no words, and an empty benchmark produces no matches.

    The benchmark size is computed first. If it exceeds ``block_bytes``, the benchmark is split
    into blocks and the documents are scanned once per block, with the same result.

    Texts are searched in full regardless of length, empty input produces empty output, and input
    columns named like the output columns are overwritten. Duplicate documents each get a result,
    regardless of their IDs.
    """
    if window_words < 1 or block_bytes < 1:
        raise InvalidRequest("window_words and block_bytes must be positive")
    items_df = benchmark.select(
        column(item_id).cast("string").alias("item"),
        sanitize_text(item_text).alias("text"),
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(octet_length(concat_ws(" ", "item", "text")))).first()[0]
        or 0
    )
    num_blocks = max(1, math.ceil(total_bytes / block_bytes))

    def broadcast_block_index(block_id: int) -> Broadcast:
        block_df = items_df.filter(
            pmod(xxhash64("item", "text"), lit(num_blocks)) == block_id
        )
        return broadcast_model(
            docs_df.sparkSession, _BenchmarkIndex(block_df.toArrow(), window_words)
        )

    result_df = expand_struct(docs_df, _search_index(broadcast_block_index(0), text))
    if num_blocks == 1:
        return result_df

    join_key = unique_column_name("key", docs_df)
    extra_hits_col = unique_column_name("more", docs_df)
    array_cols = ("hit_words", "items")
    with scratch_tables() as store:
        hit_dfs = []
        for block_id in range(1, num_blocks):
            index = broadcast_block_index(block_id)
            hits_df = docs_df.select(
                text_hash(text).alias(join_key),
                inline(array(_search_index(index, text))),
            )
            hit_dfs.append(
                store(hits_df.filter(F.size("hit_words") > 0).distinct(), "hits")
            )
            index.destroy()
        hits_agg = struct(
            *[flatten(collect_list(name)).alias(name) for name in array_cols]
        )
        hits_by_text_df = (
            reduce(DataFrame.union, hit_dfs)
            .groupBy(join_key)
            .agg(hits_agg.alias(extra_hits_col))
        )
        extra_hits_df = materialize(hits_by_text_df, "hits")
    joined_df = skew_aware_join(
        result_df.withColumn(join_key, text_hash(text)),
        extra_hits_df,
        join_key,
        keys_like=docs_df.select(text_hash(text).alias(join_key)),
    )
    merged_cols = {
        name: sort_array(
            array_union(name, coalesce(col(extra_hits_col)[name], col(name)))
        )
        for name in array_cols
    }
    return joined_df.withColumns(merged_cols).drop(join_key, extra_hits_col)


def _search_index(index: Broadcast, text: str) -> Column:
    schema = "n_words bigint, hit_words array<int>, items array<string>"
    return map_slices(
        lambda texts: index.value.search(texts), schema, sanitize_text(text)
    )


class WuManber:
    """Wu-Manber matcher for distinct, equal-length patterns, given as rows of symbols."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        num_patterns, self.length = patterns.shape
        self.block = min(_BLOCK_WORDS, (self.length + 1) // 2)
        self.bits = min(max((32 * num_patterns).bit_length(), 16), 24)
        symbols = patterns.ravel()
        starts = np.arange(num_patterns) * self.length

        # Shift table: how far a cursor can advance from a block without skipping a pattern's end.
        max_shift = min(self.length - self.block + 1, np.iinfo(np.uint8).max)
        self.shifts = np.full(1 << self.bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self.shifts[self._block_hash(symbols, starts + self.length - shift)] = shift

        keys = self._bucket_key(symbols, starts + self.length)
        self.bucket_members = np.argsort(keys).astype(np.int32)
        self.bucket_keys = keys[self.bucket_members]

    def occurrences(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matches as parallel arrays of start positions and pattern indices."""
        ends = self.possible_ends(symbols)
        keys = self._bucket_key(symbols, ends)
        bucket_pos = np.searchsorted(self.bucket_keys, keys, "left")
        bucket_end = np.searchsorted(self.bucket_keys, keys, "right")
        pending = bucket_pos < bucket_end
        while pending.any():
            ends = ends[pending]
            bucket_pos = bucket_pos[pending]
            bucket_end = bucket_end[pending]
            candidate_ids = self.bucket_members[bucket_pos]
            windows = symbols[ends[:, None] + np.arange(-self.length, 0)]
            is_match = (windows == self.patterns[candidate_ids]).all(axis=1)
            yield ends[is_match] - self.length, candidate_ids[is_match]
            bucket_pos = bucket_pos + 1
            pending = ~is_match & (bucket_pos < bucket_end)

    def possible_ends(self, symbols: np.ndarray) -> np.ndarray:
        """Scan with the shift table and return candidate end positions, where the shift is zero."""
        cursors = np.arange(self.length, len(symbols) + 1, _LANE_SIZE)
        limits = np.minimum(cursors + _LANE_SIZE, len(symbols) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._block_hash(symbols, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidate_ends)

    def _block_hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        block = [symbols[ends - offset] for offset in range(1, self.block + 1)]
        return hash_to_bucket(combine_hashes(*block), self.bits)

    def _bucket_key(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Combine the suffix hash, which selects the bucket, with the prefix hash to narrow it."""
        prefix_hash = self._block_hash(symbols, ends - self.length + self.block)
        return self._block_hash(symbols, ends) << self.bits | prefix_hash


class _WindowIndex:
    """Index of the windows of one length, mapping each to its source benchmark items.

    Each length has its own tables, so a short item does not reduce the shifts for all patterns.
    """

    def __init__(
        self, words: WordBatch, starts: np.ndarray, length: int, item_codes: np.ndarray
    ) -> None:
        windows = np.lib.stride_tricks.sliding_window_view(words.codes, length)[starts]
        patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        self.matcher = WuManber(patterns)
        order = np.argsort(pattern_ids)
        source_items = pa.array(item_codes[words.owners[starts[order]]])
        self.items = group_values_by_text(
            source_items, pattern_ids[order], len(patterns)
        )


class _BenchmarkIndex:
    """Search index for one block of benchmark items, broadcast to the executors."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        item_ids = items["item"].combine_chunks()
        self.item_ids = item_ids.unique().sort()
        item_codes = pc.index_in(item_ids, self.item_ids).to_numpy()
        words = WordBatch(items["text"].combine_chunks(), ALPHANUMERIC_MASK, lower=True)
        self.symbols = {
            word: code for code, word in enumerate(words.distinct.to_pylist())
        }

        starts = {
            size: words.bounds[:-1][words.counts == size]
            for size in range(1, window_words)
        }
        starts[window_words] = words.window_starts(window_words)
        self.windows = [
            _WindowIndex(words, offsets, size, item_codes)
            for size, offsets in starts.items()
            if len(offsets)
        ]

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, list[list[str]]]:
        """Return the word count, matched word positions and matched item IDs for each text."""
        words = WordBatch(texts, ALPHANUMERIC_MASK, lower=True)
        word_ids = [
            self.symbols.get(word, _UNKNOWN_WORD_ID)
            for word in words.distinct.to_pylist()
        ]
        symbols = np.array(word_ids, np.int32)[words.codes]

        hit_mask = np.zeros(len(symbols), bool)
        item_codes_by_text: list[set[int]] = [set() for _ in range(len(texts))]
        for window_index in self.windows:
            length = window_index.matcher.length
            for starts, pattern_ids in window_index.matcher.occurrences(symbols):
                within_one_text = (
                    words.owners[starts] == words.owners[starts + length - 1]
                )
                starts = starts[within_one_text]
                pattern_ids = pattern_ids[within_one_text]
                hit_mask |= build_interval_mask(len(symbols), starts, starts + length)
                order = np.argsort(starts)
                text_ids, group_starts = np.unique(
                    words.owners[starts[order]], return_index=True
                )
                for text_id, matches in zip(
                    text_ids, np.split(pattern_ids[order], group_starts[1:])
                ):
                    items = window_index.items.take(np.unique(matches))
                    item_codes_by_text[text_id].update(
                        items.flatten().unique().to_pylist()
                    )

        text_ids = words.owners[hit_mask]
        positions = pa.array(
            np.flatnonzero(hit_mask) - words.bounds[text_ids], pa.int32()
        )
        item_ids_by_text = [
            (
                self.item_ids.take(sorted(matches)).drop_null().to_pylist()
                if matches
                else []
            )
            for matches in item_codes_by_text
        ]
        return (
            words.counts,
            group_values_by_text(positions, text_ids, len(texts)),
            item_ids_by_text,
        )
