"""Quality rules based on counts and a hashed n-gram likelihood ratio (after Xie et al., 2023).

Trusted text and the raw corpus are modelled as two multinomials over the same hash buckets. A
document's score is the mean log ratio of the two probabilities over its unigrams and bigrams.
Text resembling the trusted corpus scores around zero or higher, while text found only in the raw
corpus scores much lower.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradeyard.errors import InvalidRequest
from tradeyard.llm.batches import map_slices, broadcast_model, sum_text_vectors
from tradeyard.llm.columns import sanitize_text, expand_struct
from tradeyard.llm.words import WordBatch, combine_hashes, hash_to_bucket

BUCKET_BITS = 18
# A document fails if its n-grams are over 20% less likely in trusted text (geometric mean).
MIN_LOG_RATIO = math.log(0.8)
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

_REPEAT_WINDOW = 8
_SYMBOL_PATTERN = re.compile(rb"[#*$%&|<>]")
_SMOOTHING = 5.0
_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, log_ratio double
"""


def fit_log_ratios(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    *,
    bucket_bits: int = BUCKET_BITS,
    text: str = "text",
) -> np.ndarray:
    """Count all n-grams in both inputs and return log ratios for ``2**bucket_bits`` hash buckets.

    Both multinomials get the same proportion of uniform smoothing, so a bucket too rare to appear
    in the trusted text has a log ratio near zero regardless of the raw corpus size. If either input
    has no words, all log ratios are zero.
    """
    if not 1 <= bucket_bits <= 24:
        raise InvalidRequest("bucket_bits must be between 1 and 24")
    trusted_counts, raw_counts = (
        _count_ngram_buckets(df, text, bucket_bits) for df in (trusted_df, raw_df)
    )
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(1 << bucket_bits, np.float32)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    return np.log(
        (trusted_counts + _SMOOTHING) / (expected_counts + _SMOOTHING)
    ).astype(np.float32)


def apply_quality_rules(
    docs: DataFrame,
    log_ratios: np.ndarray,
    *,
    lowest_log_ratio: float = MIN_LOG_RATIO,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    text: str = "text",
) -> DataFrame:
    """Add quality metrics and filter flags to every document, in one pass without a shuffle.

    Words are split on ASCII whitespace. The output columns are:

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in those words.
    - ``n_symbols``: number of characters in ``#*$%&|<>``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by an 8-gram that repeats within the text.
    - ``log_ratio``: mean n-gram log-likelihood ratio.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``kept``: whether the document passes all rules.

    A value equal to its threshold passes. Null or empty text has zero counts and a zero score, so it
    fails the minimum word count. Results depend only on the text, so duplicate rows get the same
    result.

    Texts are never truncated, empty input produces empty output, and existing columns with the same
    names as output columns are overwritten.
    """
    broadcast_ratios = broadcast_model(docs.sparkSession, log_ratios)
    metrics = map_slices(
        lambda texts: _compute_text_metrics(texts, broadcast_ratios.value),
        _METRICS_SCHEMA,
        sanitize_text(text),
    )
    num_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > max_repeated_percent * num_words
    base_failed = (num_words < min_words) | is_repetitive
    passes_rules = ~base_failed & (col("log_ratio") >= lowest_log_ratio)
    return expand_struct(docs, metrics).withColumns(
        {"base_failed": base_failed, "kept": passes_rules}
    )


def _hash_ngrams(words: WordBatch, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    hashes = words.hashes()
    bigram_starts = words.window_starts(2)
    ngram_hashes = np.concatenate(
        [hashes, combine_hashes(hashes[bigram_starts], hashes[bigram_starts + 1])]
    )
    return hash_to_bucket(ngram_hashes, bucket_bits), np.concatenate(
        [words.owners, words.owners[bigram_starts]]
    )


def _count_ngram_buckets(df: DataFrame, text: str, bucket_bits: int) -> np.ndarray:
    num_buckets = 1 << bucket_bits

    def count_partition(batches: Iterator[pa.Array]) -> np.ndarray:
        counts = np.zeros(num_buckets, np.int64)
        for texts in batches:
            np.add.at(
                counts, _hash_ngrams(WordBatch(texts, lower=False), bucket_bits)[0], 1
            )
        return counts

    return sum_text_vectors(
        df.select(sanitize_text(text).alias("text")),
        count_partition,
        num_buckets,
        np.int64,
    )


def _compute_text_metrics(texts: pa.Array, log_ratios: np.ndarray) -> list:
    words = WordBatch(texts, lower=False)
    contents = texts.cast(pa.large_binary()).to_pylist()
    word_lengths = pc.utf8_length(words.distinct.cast(pa.large_string())).to_numpy()[
        words.codes
    ]
    buckets, text_indices = _hash_ngrams(words, len(log_ratios).bit_length() - 1)
    log_ratio_sums = np.bincount(text_indices, log_ratios[buckets], len(texts))
    return [
        words.counts,
        np.diff(np.append(0, np.cumsum(word_lengths))[words.bounds]),
        [len(_SYMBOL_PATTERN.findall(content)) for content in contents],
        [_count_duplicate_lines(content) for content in contents],
        words.count_per_text(words.in_repeated_windows(_REPEAT_WINDOW)),
        log_ratio_sums / np.maximum(2 * words.counts - 1, 1),
    ]


def _count_duplicate_lines(content: bytes) -> int:
    lines = [line for line in content.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
