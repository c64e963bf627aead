"""Vectorized tokenization of text batches into flat arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

# Lookup tables marking which byte values are part of a word. All non-ASCII bytes are.
NON_WHITESPACE_MASK = bytes(not bytes([value]).isspace() for value in range(256))
ALPHANUMERIC_MASK = bytes(
    value > 0x7F or bytes([value]).isalnum() for value in range(256)
)


class WordBatch:
    """The dictionary-encoded words of a batch of texts, in their original order.

    Attributes:
        distinct: The vocabulary of unique words, as bytes.
        codes: For each word, its index in ``distinct``.
        bounds: Word offsets; text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``, exclusive.
        counts: The number of words in each text.
        owners: For each word, the index of the text that contains it.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_byte_mask: bytes = NON_WHITESPACE_MASK,
        *,
        lower: bool,
    ) -> None:
        content, offsets = get_bytes_and_offsets(texts)
        if lower:
            content = content.lower()
        is_word_byte = np.frombuffer(content.translate(word_byte_mask), bool)
        is_word_start = is_word_byte.copy()
        is_word_start[1:] &= ~is_word_byte[:-1]
        text_starts = offsets[offsets < len(content)]
        is_word_start[text_starts] = is_word_byte[text_starts]

        word_bytes = np.frombuffer(content, np.uint8)[is_word_byte]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.bounds = np.searchsorted(np.flatnonzero(is_word_start), offsets)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word that is stable across batches."""
        return hash_words(self.distinct)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word n-gram that lies within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text, given an index array or a boolean mask."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Return a mask of the words in any ``width``-word n-gram repeated within the same text."""
        starts = self.window_starts(width)
        window_hashes = combine_hashes(
            self.owners[starts],
            *(self.codes[starts + offset] for offset in range(width)),
        )
        _, inverse, occurrences = np.unique(
            window_hashes, return_inverse=True, return_counts=True
        )
        repeated_starts = starts[occurrences[inverse] > 1]
        return build_interval_mask(
            len(self.codes), repeated_starts, repeated_starts + width
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each word."""
    return np.fromiter(
        map(xxh64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, content = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return content[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def combine_hashes(*arrays: np.ndarray) -> np.ndarray:
    """Hash integer arrays element-wise into one array. The result depends on argument order."""
    state = np.zeros(len(arrays[0]), np.uint64)
    for array in arrays:
        state += array.astype(np.uint64, copy=False)
        # The increment and both multipliers are the SplitMix64 constants.
        state += np.uint64(0x9E3779B97F4A7C15)
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            state *= np.uint64(multiplier)
            state ^= state >> np.uint64(31)
    return state


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map hashes to bucket indices in a table of ``2 ** bits`` entries."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def build_interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any ``[start, end)`` interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def group_values_by_text(
    values: pa.Array, text_indices: np.ndarray, num_texts: int
) -> pa.ListArray:
    """Group values into one list per text. The values must already be sorted by text index."""
    offsets = np.searchsorted(text_indices, np.arange(num_texts + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
