"""Test fuzzy matching against a brute-force reference. All names are synthetic."""

import random
from functools import cache

from tests.support import assert_rows_equal, make_df, write_tables
from tradeyard.operators.similar_text import find_pairs_within_edit_distance
from tradeyard.reports.screening import screen_customers_against_watchlist


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


def test_pairs_within_edit_distance_match_brute_force(spark):
    rng = random.Random(0)
    left, right = (
        [
            (rng.randrange(2), "".join(rng.choices("ab🙂", k=rng.randrange(9))))
            for _ in range(250)
        ]
        for _ in range(2)
    )
    left_df = make_df(spark, "part int, a string", [*left, (0, None), (None, "a")])
    right_df = make_df(spark, "part int, b string", right)
    result_df = find_pairs_within_edit_distance(
        left_df, "a", right_df, "b", ["part"], 2
    )
    pairs = {
        (left_key, a, b, edits(a, b))
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key
    }
    assert_rows_equal(result_df, [pair for pair in pairs if pair[3] <= 2])


def test_returns_entity_count_and_closest_match_per_name(spark, tmp_path):
    watchlist_lines = [
        {"c8": "Ana", "c10": "Nobody"},
        {"c0": "9", "c8": "Ana", "c10": "Berg"},
        {"c8": "Alma", "c10": "Burg"},
        {"c0": "10", "c8": " ANNE", "c10": "BERG "},
        {"c0": "1", "c8": "Axel", "c10": "Borge"},
        {"c0": "2", "c8": "N/A", "c10": "Berg"},
    ]
    customer_names = [
        ("Ada", "berg"),
        ("Ada", "berg"),
        ("Ada", "Bürge"),
        ("Nils", "Berg"),
        ("A", "Nobody"),
    ]
    data_dir = write_tables(
        tmp_path,
        watchlist_rows=[
            {"line_id": line_id, **line} for line_id, line in enumerate(watchlist_lines)
        ],
        customer_records=[*customer_names, (None, "Berg")],
    )
    assert_rows_equal(
        screen_customers_against_watchlist(spark, data_dir),
        [
            ("Ada", "berg", 2, 3, 0, "10"),
            ("Ada", "Bürge", 1, 3, 1, "1"),
            ("Nils", "Berg", 1, 0, None, None),
            ("A", "Nobody", 1, 0, None, None),
            (None, "Berg", 1, 0, None, None),
        ],
    )
