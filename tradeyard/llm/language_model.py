"""Train a maximum-entropy language model on a corpus and score documents with it.

Training counts all tokens, then runs one epoch of a few synchronous mini-batch steps. In each
step, tasks compute the gradient over their partition of the mini-batch, a shuffle sums the
gradients, and the updated weights are broadcast. Only fixed-size tables are collected or
broadcast. Rare-word counts grow with the corpus, so they stay in a materialized table and are
joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tradeyard.errors import InvalidRequest
from tradeyard.functions.names import column
from tradeyard.llm.batches import (
    map_slices,
    broadcast_model,
    iter_slices,
    sum_text_vectors,
)
from tradeyard.llm.columns import sanitize_text
from tradeyard.llm.maxent import END_TOKEN, FAN_OUT, TokenBatch, Vocabulary
from tradeyard.llm.words import WordBatch, group_values_by_text
from tradeyard.operators.joins import skew_aware_join
from tradeyard.runtime import filesystem
from tradeyard.runtime.workspace import materialize

MAX_FREQUENT_WORDS = 1 << 18
TABLE_BITS = 17
TRAINING_STEPS = 6

# Additive smoothing: added to every token count so that unseen words get a nonzero probability.
_SMOOTHING_ALPHA = 0.1
_LEARNING_RATE = 0.7
_DAMPING = 8.0
_MAX_WEIGHT = 8.0
_SCORE_SCHEMA = """
    n_tokens bigint, n_frequent bigint, frequent_score double, gain double, rare array<binary>
"""


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is a stored ``token, count`` table; the rest has bounded size."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent_words: int
    vocabulary: Vocabulary
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    *,
    frequent_words: int = MAX_FREQUENT_WORDS,
    table_bits: int = TABLE_BITS,
    steps: int = TRAINING_STEPS,
    text: str = "text",
) -> LanguageModel:
    """Train for one epoch. Each text is tokenized into ASCII-lowercased words plus an end token.

    A null text yields only the end token, and duplicate rows are counted each time. With an empty
    corpus, every token maps to the unknown word and has probability one.

    Args:
        frequent_words: the maximum vocabulary size used for word classes and features.
        table_bits: the weight table has ``2**table_bits`` rows of ``FAN_OUT`` weights.
        steps: the number of mini-batches to split the texts into, one per gradient step.
    """
    if not (0 < frequent_words <= 1 << 22 and 4 <= table_bits <= 22 and steps >= 0):
        raise InvalidRequest(
            "a model has up to 2**22 frequent words, and 4 to 22 table bits"
        )
    texts = docs.select(sanitize_text(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token binary, count bigint")
    counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    unigram_model = _build_unigram_model(
        materialize(counts, "token_counts"), frequent_words
    )
    weights = _fit_weights(
        texts, unigram_model.train_tokens, unigram_model.vocabulary, table_bits, steps
    )
    return replace(unigram_model, weights=weights)


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save a model to a new directory as the Parquet tables ``counts`` and ``weights``.

    The weights are written last, so a partially written model cannot be loaded.
    """
    model.counts.write.parquet(filesystem.join(path, "counts"))
    offsets = np.arange(0, model.weights.size + 1, FAN_OUT, np.int32)
    rows = pa.ListArray.from_arrays(offsets, model.weights.ravel())
    table = pa.table({"row": np.arange(len(rows)), "weights": rows})
    weights_df = model.counts.sparkSession.createDataFrame(table).coalesce(1)
    weights_df = weights_df.withColumn("frequent_words", lit(model.frequent_words))
    weights_df.write.parquet(filesystem.join(path, "weights"))


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a saved model, which reproduces the original scores. The counts are read in place."""
    counts, weights_df = (
        spark.read.parquet(filesystem.escape_glob(filesystem.join(path, name)))
        for name in ("counts", "weights")
    )
    table = weights_df.toArrow().sort_by("row")
    flat_weights = table["weights"].combine_chunks().flatten().to_numpy()
    unigram_model = _build_unigram_model(counts, table["frequent_words"][0].as_py())
    return replace(unigram_model, weights=flat_weights.reshape(-1, FAN_OUT))


def score_documents(
    docs: DataFrame, model: LanguageModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score documents, returning only the key, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

    ``score`` is the log10 probability of the whole text under the model, and ``base_score`` is the
    same under the smoothed unigram model. ``n_known`` counts the tokens seen in training. A null
    or empty text is scored as just the end token. Each input row produces one output row, even
    with null or duplicate keys.

    Texts are never truncated, empty input gives empty output, and other columns are ignored
    regardless of their names.
    """
    model_bc = broadcast_model(
        docs.sparkSession, (model.vocabulary, np.exp(model.weights))
    )
    scores = map_slices(
        lambda texts: _score_texts(texts, *model_bc.value),
        _SCORE_SCHEMA,
        sanitize_text(text),
    )
    scored = docs.select(column(key).alias("key"), inline(array(scores)))
    # Materialize so that the row IDs stay stable across task retries.
    scored = materialize(
        scored.withColumn("row", monotonically_increasing_id()), "scores"
    )

    rare_words = scored.select("row", explode("rare").alias("token"))
    rare_stats = skew_aware_join(rare_words, model.counts, "token", "inner").groupBy(
        "row"
    )
    rare_stats = rare_stats.agg(
        count("*").alias("n_seen"),
        F.sum(log10(1 + col("count") / _SMOOTHING_ALPHA)).alias("above_unseen"),
    )
    unseen_log_prob = math.log10(
        _SMOOTHING_ALPHA / _smoothed_total(model.train_tokens, model.distinct_tokens)
    )
    n_rare = col("n_tokens") - col("n_frequent")
    base_score = (
        col("frequent_score")
        + n_rare * unseen_log_prob
        + coalesce("above_unseen", lit(0.0))
    )
    return scored.join(rare_stats, "row", "left").select(
        col("key").alias(key),
        "n_tokens",
        (col("n_frequent") + coalesce("n_seen", lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
    )


def _build_unigram_model(counts: DataFrame, frequent_words: int) -> LanguageModel:
    """Build a unigram model from stored token counts, with all weights set to zero."""
    n_tokens, n_distinct = counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    frequent = _get_most_frequent_tokens(counts, frequent_words)
    frequent_counts = frequent["count"].to_numpy()
    rare_count = (
        n_tokens
        - frequent_counts.sum()
        + _SMOOTHING_ALPHA * (n_distinct - len(frequent_counts) + 1)
    )
    total = _smoothed_total(n_tokens, n_distinct)
    tokens = frequent["token"].combine_chunks()
    vocabulary = Vocabulary(
        tokens, (frequent_counts + _SMOOTHING_ALPHA) / total, rare_count / total
    )
    weights = np.zeros((FAN_OUT, FAN_OUT), np.float32)
    return LanguageModel(
        counts, n_tokens, n_distinct, frequent_words, vocabulary, weights
    )


def _smoothed_total(n_tokens: int, n_distinct: int) -> float:
    return n_tokens + _SMOOTHING_ALPHA * (n_distinct + 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_slice(texts: pa.Array) -> pa.Table:
        words = WordBatch(texts, lower=True)
        tokens = pa.concat_arrays(
            [words.distinct.cast(pa.binary()), pa.array([END_TOKEN])]
        )
        return pa.table(
            {"token": tokens, "count": np.append(np.bincount(words.codes), len(texts))}
        )

    for batch in filter(len, batches):
        per_slice_counts = pa.concat_tables(
            map(count_slice, iter_slices(batch["text"]))
        )
        sums = per_slice_counts.group_by("token", use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from sums.rename_columns({"count_sum": "count"}).to_batches()


def _get_most_frequent_tokens(counts: DataFrame, max_words: int) -> pa.Table:
    """Return the end token and the words above the lowest cutoff that keeps at most ``max_words``.

    There are at most sqrt(2 * total tokens) distinct count values, so the histogram is small.
    """
    histogram = counts.groupBy(col("count").alias("times")).count()
    top_bins = histogram.orderBy(desc("times")).limit(max_words + 1).toArrow()
    excluded_counts = top_bins["times"].to_numpy()[
        np.cumsum(top_bins["count"].to_numpy()) > max_words
    ]
    is_frequent = col("count") > int(excluded_counts.max(initial=0))
    return counts.filter(is_frequent | (col("token") == lit(END_TOKEN))).toArrow()


def _fit_weights(
    texts: DataFrame, n_tokens: int, vocabulary: Vocabulary, table_bits: int, steps: int
) -> np.ndarray:
    """Fit the weights by gradient ascent, scaling each update by its accumulated curvature."""
    spark = texts.sparkSession
    weights = np.zeros((1 << table_bits, FAN_OUT), np.float32)
    if not n_tokens or not steps:
        return weights
    curvature = np.full_like(weights, _DAMPING)
    vocabulary_bc = broadcast_model(spark, vocabulary)
    # Each task emits a dense gradient, which only pays off with about one token read per weight.
    max_useful_tasks = math.ceil(n_tokens / steps / weights.size)
    min_tasks = min(max_useful_tasks, spark.sparkContext.defaultParallelism)
    n_tasks = max(texts.rdd.getNumPartitions() // steps, min_tasks)
    for step in range(steps):
        minibatch = texts.filter(pmod(xxhash64("text"), lit(steps)) == step).coalesce(
            n_tasks
        )
        exp_weights_bc = broadcast_model(spark, np.exp(weights))
        observed, expected = _compute_event_counts(
            minibatch, vocabulary_bc, exp_weights_bc, weights.shape
        )
        exp_weights_bc.destroy()
        batch_curvature = (observed + expected) / 2
        weights += (
            _LEARNING_RATE * (observed - expected) / (batch_curvature + curvature)
        )
        np.clip(weights, -_MAX_WEIGHT, _MAX_WEIGHT, out=weights)
        curvature += batch_curvature / 2
    vocabulary_bc.destroy()
    return weights


def _compute_event_counts(
    texts: DataFrame,
    vocabulary_bc: Broadcast,
    exp_weights_bc: Broadcast,
    shape: tuple[int, ...],
) -> np.ndarray:
    def count_events(slices: Iterator[pa.Array]) -> np.ndarray:
        totals, counts = np.zeros((2, 2, *shape), np.float32)
        for text_slice in slices:
            # Sum per slice: float32 would lose small probabilities added directly to task totals.
            counts.fill(0)
            TokenBatch(
                WordBatch(text_slice, lower=True), vocabulary_bc.value
            ).add_counts(exp_weights_bc.value, *counts)
            totals += counts
        return totals

    return sum_text_vectors(
        texts, count_events, 2 * math.prod(shape), np.float32
    ).reshape(2, *shape)


def _score_texts(
    texts: pa.Array, vocabulary: Vocabulary, exp_weights: np.ndarray
) -> list:
    words = WordBatch(texts, lower=True)
    tokens = TokenBatch(words, vocabulary)
    is_frequent = tokens.ids != vocabulary.rare
    text_indices = tokens.owners[is_frequent]
    probs = vocabulary.probabilities[tokens.ids[is_frequent]]
    is_rare = tokens.word_ids == vocabulary.rare
    rare_words = words.distinct.take(words.codes[is_rare]).cast(pa.binary())
    return [
        words.counts + 1,
        np.bincount(text_indices, minlength=len(texts)),
        np.bincount(text_indices, np.log10(probs), len(texts)).astype(float),
        np.bincount(tokens.owners, tokens.log_gains(exp_weights), len(texts))
        / math.log(10),
        group_values_by_text(rare_words, words.owners[is_rare], len(texts)),
    ]
