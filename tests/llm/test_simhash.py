"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    make_documents_df,
    prose,
    read_column_by_doc_id,
    words_of,
)
from tests.support import assert_rows_equal, make_df, collect_rows
from tradeyard.llm.pigeonring import PigeonringScheme, find_spanning_edges
from tradeyard.llm.queries import simhash_groups
from tradeyard.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tradeyard.runtime.workspace import scratch_tables


def plain_fingerprint(text):
    words = words_of(ascii_lower(text))
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return [find_root(node) for node in nodes]


def reference_clusters(fingerprints):
    nodes = range(len(fingerprints))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return reference_components(nodes, edges)


def flip_random_bits(rng, value, num_bits, among=64):
    return value ^ sum(1 << bit for bit in rng.sample(range(among), num_bits))


def test_groups_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(seed % 5, 900)} {prose(seed, seed)}" for seed in range(40)),
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    actual = collect_by_doc_id(
        find_near_duplicate_groups(make_documents_df(spark, texts)),
        "fingerprint",
        "component_id",
    )
    assert [value % 2**64 for value, _ in actual] == fingerprints
    assert [component_id for _, component_id in actual] == reference_clusters(
        fingerprints
    )
    assert len({component_id for _, component_id in actual}) < len(set(fingerprints))


def test_report_returns_hex_fingerprints_and_complete_groups(spark, sample_dir):
    fingerprints = list(
        map(
            plain_fingerprint,
            read_column_by_doc_id(sample_dir, "documents", "text").values(),
        )
    )
    expected = [
        (f"{value:016x}", component_id)
        for value, component_id in zip(fingerprints, reference_clusters(fingerprints))
    ]
    assert (
        collect_by_doc_id(
            simhash_groups(spark, sample_dir), "fingerprint", "component_id"
        )
        == expected
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_pairs_within_distance_share_a_key_and_pass_chain_filter(distance):
    scheme = PigeonringScheme(distance)
    rng = random.Random(distance)
    differences = np.array(
        [flip_random_bits(rng, 0, rng.randint(0, distance)) for _ in range(3000)], "u8"
    )
    for length in {scheme.key_length(10**exponent) for exponent in range(12)}:
        matched = np.zeros(len(differences), bool)
        for start, mask in scheme.key_layouts(length):
            passed = scheme.close(differences, np.full(len(differences), start))
            matched[passed] |= differences[passed] & np.uint64(mask) == 0
        assert matched.all()


def test_chain_over_threshold_is_pruned_even_if_pair_is_within_distance():
    scheme = PigeonringScheme(4)
    two_bits_in_third_segment = np.array([0b11 << 14] * 2, "u8")
    assert scheme.close(two_bits_in_third_segment, np.array([0, 3])).tolist() == [1]
    assert (
        scheme.key_length(10**5) < scheme.key_length(10**8) < scheme.key_length(10**11)
    )


def test_splitting_skewed_buckets_preserves_connectivity(spark, no_broadcast):
    rng = random.Random(0)
    dense_cluster = {
        flip_random_bits(rng, 1 << 62, rng.randint(1, 6), among=30) for _ in range(700)
    }
    chain = [rng.getrandbits(63)]
    for _ in range(100):
        chain.append(
            flip_random_bits(rng, chain[-1], rng.choice([4, 4, 4, 5]), among=63)
        )
    values = sorted(dense_cluster | set(chain))
    with scratch_tables() as store:
        values_df = make_df(spark, "value bigint", [(value,) for value in values])
        edges = collect_rows(find_spanning_edges(values_df, 4, store, block_values=50))
    assert reference_components(values, edges) == [
        values[i] for i in reference_clusters(values)
    ]


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = prose(1, 3000)
    second_text = prose(2)
    third_text = prose(3)
    rows = [
        (7, long_text + " more", "a"),
        (5, long_text, "b"),
        (None, long_text, "c"),
        (5, second_text, "repeated"),
        (5, second_text, "repeated"),
        (None, third_text, None),
        (9, None, "d"),
        (8, " ", "e"),
    ]
    docs_df = make_df(spark, "doc_id bigint, text string, _row string", rows)
    assert_rows_equal(
        drop_near_duplicates(docs_df), [rows[1], rows[3], rows[5], rows[7]]
    )
