"""BPE merging of adjacent symbol pairs: highest score first, with ties going to the leftmost pair.

Long words keep their candidate pairs in a heap. Short words are merged in vectorized batches: each
word has a row of candidate pairs, and every step merges the best pair in each row.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tradeyard.llm.words import get_bytes_and_offsets


def merge_symbols(word: str, scores: Mapping[str, float]) -> list[str]:
    """Merge a word's adjacent symbols until no pair forms a vocabulary piece."""
    length = len(word)
    # The symbol starting at i ends at ends[i], which is 0 once it is merged into its left neighbor.
    ends = list(range(1, length + 1))
    prev_starts = list(range(-1, length))
    heap: list[tuple[float, int, int, int]] = []

    def push_candidate(left: int, middle: int, right: int) -> None:
        score = scores.get(word[left:right])
        if score is not None:
            heapq.heappush(heap, (-score, left, middle, right))

    for start in range(length - 1):
        push_candidate(start, start + 1, start + 2)
    while heap:
        _, left, middle, right = heapq.heappop(heap)
        if ends[left] != middle or ends[middle] != right:
            continue
        ends[left], ends[middle], prev_starts[right] = right, 0, left
        if left > 0:
            push_candidate(prev_starts[left], left, right)
        if right < length:
            push_candidate(left, right, ends[right])
    return [word[start:end] for start, end in enumerate(ends) if end]


class MergeTable:
    """A lookup table from symbol pairs to their merged piece and its score.

    A symbol is a piece ID or, for an out-of-vocabulary character, its code point's bitwise
    complement.
    """

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]) -> None:
        def to_symbol(text: str) -> int | None:
            return ids.get(text, ~ord(text) if len(text) == 1 else None)

        splits = [
            (
                to_symbol(piece[:split_at]),
                to_symbol(piece[split_at:]),
                piece_id,
                scores[piece],
            )
            for piece, piece_id in ids.items()
            for split_at in range(1, len(piece))
        ]
        pairs = np.array([split for split in splits if None not in split]).reshape(
            -1, 4
        )
        self._pairs = pd.Index(_hash_pairs(*pairs[:, :2].astype(np.int32).T))
        # A lookup miss returns -1, which indexes the sentinel entries appended here.
        self._merged = np.append(pairs[:, 2], 0).astype(np.int32)
        self._scores = np.append(pairs[:, 3], -np.inf).astype(np.float32)
        char_to_id = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._characters = pd.Index(list(char_to_id), np.int32)
        self._character_ids = np.array([*char_to_id.values(), 0], np.int32)

    def merge_words(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of fully merged words, with one row of final symbols per word.

        Each merge shortens a word by one symbol, moving it to the batch of the next smaller width.
        """
        lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            get_bytes_and_offsets(words)[0].decode().encode("utf-32-le"), np.int32
        )
        char_indices = self._characters.get_indexer(code_points)
        char_symbols = np.where(
            char_indices >= 0, self._character_ids[char_indices], ~code_points
        )
        starts = np.cumsum(lengths) - lengths
        max_width = lengths.max(initial=0)

        word_indices = np.empty(0, np.int64)
        symbols = np.empty((0, max_width), np.int32)
        candidates = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_symbols = char_symbols[starts[new_indices, None] + np.arange(width)]
            new_candidates = np.full(new_symbols.shape, -1)
            new_candidates[:, :-1] = self._find(new_symbols[:, :-1], new_symbols[:, 1:])
            word_indices = np.append(word_indices, new_indices)
            symbols = np.vstack([symbols, new_symbols])
            candidates = np.vstack([candidates, new_candidates])

            best = self._scores[candidates].argmax(axis=1)
            can_merge = candidates[np.arange(len(best)), best] >= 0
            yield word_indices[~can_merge], symbols[~can_merge]
            word_indices = word_indices[can_merge]
            symbols, candidates = self._merge_at(
                symbols[can_merge], candidates[can_merge], best[can_merge]
            )

    def _merge_at(
        self, symbols: np.ndarray, candidates: np.ndarray, positions: np.ndarray
    ) -> tuple:
        """Merge one pair per row and update the two candidate pairs that include the new symbol."""
        rows = np.arange(len(positions))
        width = symbols.shape[1] - 1
        merged = self._merged[candidates[rows, positions]]
        keep_mask = np.arange(width + 1) != positions[:, None]
        symbols, candidates = (
            array[keep_mask].reshape(len(positions), width)
            for array in (symbols, candidates)
        )
        symbols[rows, positions] = merged
        for left in (positions - 1, positions):
            in_bounds = (left >= 0) & (left + 1 < width)
            row, left = rows[in_bounds], left[in_bounds]
            candidates[row, left] = self._find(
                symbols[row, left], symbols[row, left + 1]
            )
        return symbols, candidates

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(_hash_pairs(left, right).ravel()).reshape(
            left.shape
        )


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * 0x9E3779B1 + right
