"""Tests for benchmark decontamination, checked against a brute-force search and reference SQL."""

import random
import re

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    make_documents_df,
    prose,
    write_corpus,
)
from tests.support import assert_matches_sql, make_df, get_physical_plan
from tradeyard.llm.decontamination import WuManber, find_benchmark_passages
from tradeyard.llm.queries import BENCHMARK_OVERLAP_SQL, benchmark_overlap

BENCHMARK_ITEMS = [
    (2, prose(100, 30)),
    (10, prose(100, 30).upper()),
    (10, prose(100, 30)),
    (3, "two, words!"),
    (4, "École"),
    (5, None),
    (6, " ... "),
    (None, "nameless item"),
    (7, "again and " * 6),
]
TEXTS = [
    *EDGE_CASE_TEXTS[:-1],
    f"{prose(1)} {prose(100, 30)} {prose(2)}",
    "--".join(prose(100, 30).split()[5:15]),
    " ".join(prose(100, 30).split()[5:14]),
    "a nameless item",
    "it ends with two",
    "words begin the next text",
]


def reference_search(text, items, ngram_size=10):
    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(value))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def search(spark, texts, items, **options):
    benchmark_df = make_df(spark, "item_id bigint, text string", items)
    docs_df = make_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    matches_df = find_benchmark_passages(docs_df, benchmark_df, **options)
    return collect_by_doc_id(matches_df, "n_words", "hit_words", "items")


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 200], ids=["one block", "several blocks"]
)
def test_results_match_brute_force_search(spark, block_bytes):
    texts = [*TEXTS, EDGE_CASE_TEXTS[-1] + " " + BENCHMARK_ITEMS[0][1]]
    matches = search(spark, texts, BENCHMARK_ITEMS, block_bytes=block_bytes)
    assert matches == [reference_search(text, BENCHMARK_ITEMS) for text in texts]
    assert matches[-1][2] == ["10", "2"]


def test_distinguishes_ngrams_with_same_prefix_and_suffix(spark):
    rng = random.Random(1)
    items = [(n, " ".join(rng.choices("ab", k=rng.randint(6, 14)))) for n in range(40)]
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 400))) for _ in range(30)]
    assert search(spark, texts, items) == [
        reference_search(text, items) for text in texts
    ]


def test_empty_benchmark_produces_no_matches(spark):
    assert search(spark, ["some words", None], []) == [(2, [], []), (0, [], [])]


def test_shift_table_prunes_most_candidate_positions():
    rng = np.random.default_rng(0)
    patterns = rng.integers(0, 500, (200, 10))
    symbols = rng.integers(0, 500, 50_000)
    symbols[1279:1289] = patterns[7]
    matcher = WuManber(patterns)
    assert len(matcher.possible_ends(symbols)) < 100
    matches = [
        pair
        for starts, pattern_ids in matcher.occurrences(symbols)
        for pair in zip(starts, pattern_ids)
    ]
    assert matches == [(1279, 7)]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_overlap_report_matches_reference_sql_without_shuffle(
    spark, sample_dir, tmp_path, tables
):
    edge_case_dir = write_corpus(
        tmp_path, documents=enumerate(TEXTS), benchmark=BENCHMARK_ITEMS
    )
    data_dir = sample_dir if tables == "sample" else edge_case_dir
    table_names = ("documents", "benchmark")
    view_ddls = [
        f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet';"
        for name in table_names
    ]
    report_df = benchmark_overlap(spark, data_dir)
    assert_matches_sql(report_df, "".join(view_ddls) + BENCHMARK_OVERLAP_SQL, data_dir)
    assert report_df.filter("contaminated").count() > 0
    assert (
        "Exchange" not in get_physical_plan(report_df)
        and get_physical_plan(report_df).count("ArrowEvalPython") == 1
    )
