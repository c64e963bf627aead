"""Tests for the unigram baseline and the language model's normalization and training."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    make_documents_df,
    prose,
    read_column_by_doc_id,
    words_of,
)
from tradeyard.llm.language_model import (
    load_language_model,
    save_language_model,
    score_documents,
    train_language_model,
)
from tradeyard.llm.maxent import END_TOKEN, FAN_OUT, TokenBatch, Vocabulary
from tradeyard.llm.queries import language_model_scores
from tradeyard.llm.words import WordBatch

WORDS = [f"w{number}" for number in range(6000)]


def tokens_of(text):
    return [*words_of(ascii_lower(text)), None]


def reference_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            pytest.approx(
                sum(
                    math.log10((counts[token] + 0.1) / smoothed_total)
                    for token in tokens
                ),
                1e-9,
            ),
        )
        for tokens in map(tokens_of, texts)
    ]


@pytest.fixture(scope="module")
def vocabulary():
    probs = 1 / np.arange(1, len(WORDS) + 3)
    probs /= probs.sum()
    return Vocabulary(
        pa.array([END_TOKEN, *map(str.encode, WORDS)]), probs[:-1], probs[-1]
    )


@pytest.fixture
def weights():
    return np.random.default_rng(0).normal(0, 0.7, (256, FAN_OUT)).astype(np.float32)


def test_next_token_probabilities_sum_to_one(vocabulary, weights):
    texts = [f"w3 w900 w1 {word}" for word in [*WORDS, "unknown", ""]]
    tokens = TokenBatch(WordBatch(pa.array(texts), lower=True), vocabulary)
    next_token_indices = np.searchsorted(tokens.owners, range(len(texts))) + 3
    log_gains = tokens.log_gains(np.exp(weights))[next_token_indices]
    assert log_gains.std() > 1
    assert vocabulary.probabilities[tokens.ids[next_token_indices]] @ np.exp(
        log_gains
    ) == pytest.approx(1, 1e-5)


def test_log_likelihood_gradient_matches_finite_difference(vocabulary, weights):
    tokens = TokenBatch(
        WordBatch(pa.array(["w1 w2 w1 w2 w77 other", "w5"]), lower=True), vocabulary
    )
    observed, expected = np.zeros((2, *weights.shape), np.float32)
    tokens.add_counts(np.exp(weights), observed, expected)
    delta = np.random.default_rng(1).normal(0, 0.01, weights.shape).astype(np.float32)
    loglik_plus, loglik_minus = (
        tokens.log_gains(np.exp(weights + step)).sum() for step in (delta, -delta)
    )
    assert (loglik_plus - loglik_minus) / 2 == pytest.approx(
        ((observed - expected) * delta).sum(), rel=0.01
    )


@pytest.mark.parametrize("frequent_words", [1, 20, 100_000])
def test_base_scores_are_exact_for_any_broadcast_vocabulary_size(spark, frequent_words):
    train_texts = [*EDGE_CASE_TEXTS[::2], prose(1), prose(1)]
    texts = [*EDGE_CASE_TEXTS, prose(2)]
    model = train_language_model(
        make_documents_df(spark, train_texts), frequent_words=frequent_words, steps=0
    )
    assert model.vocabulary.rare <= frequent_words + 1
    scored_df = score_documents(make_documents_df(spark, texts), model)
    rows = collect_by_doc_id(scored_df, "n_tokens", "n_known", "base_score", "score")
    assert [row[:3] for row in rows] == reference_scores(train_texts, texts)
    assert [row[3] for row in rows] == pytest.approx([row[2] for row in rows], 1e-5)


def test_learns_skip_gram_features_regardless_of_partitioning(spark):
    rng = random.Random(0)

    def generate_text(shift):
        id_pairs = [(rng.randrange(6), rng.randrange(200)) for _ in range(40)]
        return " ".join(
            f"open{n} fill{filler} close{(n + shift) % 6}" for n, filler in id_pairs
        )

    train_df = make_documents_df(spark, [generate_text(0) for _ in range(200)])
    model, single_partition_model = (
        train_language_model(docs_df, table_bits=14, steps=3)
        for docs_df in (train_df, train_df.repartition(1))
    )
    assert np.allclose(model.weights, single_partition_model.weights, atol=1e-3)
    matching_score, shifted_score = collect_by_doc_id(
        score_documents(
            make_documents_df(spark, [generate_text(0), generate_text(1)]), model
        ),
        "score",
    )
    assert matching_score > shifted_score + 20


def test_saved_model_round_trips_and_is_not_overwritten(spark, target):
    train_df = make_documents_df(spark, map(prose, range(20)))
    model = train_language_model(train_df, frequent_words=30, table_bits=10, steps=1)
    save_language_model(model, target)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_language_model(model, target)
    docs_df = make_documents_df(spark, [prose(1), prose(99), None])
    original_scores, reloaded_scores = (
        np.array(
            collect_by_doc_id(
                score_documents(docs_df, lm), "n_known", "base_score", "score"
            )
        )
        for lm in (model, load_language_model(spark, target))
    )
    assert model.weights.any() and reloaded_scores == pytest.approx(
        original_scores, rel=1e-12
    )


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = train_language_model(make_documents_df(spark, []))
    scored_df = score_documents(make_documents_df(spark, ["a b", None]), model)
    rows = collect_by_doc_id(scored_df, "n_tokens", "n_known", "base_score", "score")
    assert rows == [(3, 0, 0, 0), (1, 0, 0, 0)]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = read_column_by_doc_id(sample_dir, "documents", "text")
    held_out_mask = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts]
    train_texts = [
        text for text, held_out in zip(texts.values(), held_out_mask) if not held_out
    ]
    columns = ("n_tokens", "n_known", "base_score", "score", "held_out", "train_tokens")
    rows = collect_by_doc_id(language_model_scores(spark, sample_dir), *columns)
    assert [row[:3] for row in rows] == reference_scores(train_texts, texts.values())
    n_train_tokens = sum(len(tokens_of(text)) for text in train_texts)
    assert [row[4:] for row in rows] == [
        (held_out, n_train_tokens) for held_out in held_out_mask
    ]
    n_tokens, _, base_score, score = np.sum([row[:4] for row in rows if row[4]], axis=0)
    assert (score - base_score) / n_tokens > 0.1
