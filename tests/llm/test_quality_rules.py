"""Test quality rule counts against a Python reference and the likelihood ratio against labels."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    junk,
    make_documents_df,
    prose,
    read_column_by_doc_id,
    words_of,
)
from tradeyard.llm.quality_rules import apply_quality_rules, fit_log_ratios
from tradeyard.llm.queries import quality_rule_verdicts

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
ZERO_RATIOS = np.zeros(16, np.float32)


def plain_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    noise = ["".join(rng.choices(["a ", "b ", "é\n", "<"], k=200)) for _ in range(20)]
    texts = [*EDGE_CASE_TEXTS, *noise, prose(1), prose(1), *map(junk, range(3))]
    result_df = apply_quality_rules(make_documents_df(spark, texts), ZERO_RATIOS)
    assert collect_by_doc_id(result_df, *COUNT_COLUMNS) == list(
        map(plain_counts, texts)
    )


def test_value_equal_to_threshold_passes(spark):
    def make_distinct_words(count):
        return " ".join(f"w{i}" for i in range(count))

    phrase = "a b c d e f g h i "
    texts = [
        make_distinct_words(20),
        make_distinct_words(19),
        phrase * 2 + make_distinct_words(42),
        phrase * 2 + make_distinct_words(41),
    ]
    result_df = apply_quality_rules(
        make_documents_df(spark, texts), ZERO_RATIOS, lowest_log_ratio=0.0
    )
    assert collect_by_doc_id(result_df, "kept") == [True, False, True, False]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def count_ngrams(texts):
        tokenized = list(map(words_of, texts))
        return Counter(
            ngram for words in tokenized for ngram in [*words, *zip(words, words[1:])]
        )

    trusted = ["a b a c"] * 9
    raw = ["a b a c"] * 20 + ["x x a", "b", None] * 10
    trusted_counts = count_ngrams(trusted)
    raw_counts = count_ngrams(raw)
    scale = trusted_counts.total() / raw_counts.total()
    expected_ratios = {
        ngram: math.log((trusted_counts[ngram] + 5) / (raw_counts[ngram] * scale + 5))
        for ngram in raw_counts
    }
    expected = [
        np.mean(
            [expected_ratios[ngram] for ngram in count_ngrams([text]).elements()] or 0
        )
        for text in raw
    ]

    ratios = fit_log_ratios(
        make_documents_df(spark, trusted), make_documents_df(spark, raw)
    )
    scores = collect_by_doc_id(
        apply_quality_rules(make_documents_df(spark, raw), ratios), "log_ratio"
    )
    assert scores == pytest.approx(expected, abs=1e-6)


def test_log_ratios_are_zero_without_trusted_text(spark):
    assert not fit_log_ratios(
        make_documents_df(spark, []), make_documents_df(spark, EDGE_CASE_TEXTS)
    ).any()


def test_report_drops_low_quality_and_keeps_clean_unlabeled_documents(
    spark, sample_dir
):
    texts = read_column_by_doc_id(sample_dir, "documents", "text")
    labels = read_column_by_doc_id(sample_dir, "labels", "quality")
    rows = dict(
        zip(
            texts,
            collect_by_doc_id(
                quality_rule_verdicts(spark, sample_dir), *COUNT_COLUMNS, "kept"
            ),
        )
    )
    assert [row[:-1] for row in rows.values()] == list(
        map(plain_counts, texts.values())
    )
    assert (
        np.mean(
            [rows[doc_id][-1] for doc_id, quality in labels.items() if quality == 0]
        )
        < 0.1
    )
    clean_unlabeled_rows = [
        row
        for doc_id, row in rows.items()
        if doc_id not in labels and not row[2] and not row[5]
    ]
    assert np.mean([row[-1] for row in clean_unlabeled_rows]) > 0.98
