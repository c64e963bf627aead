import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows_equal, make_df
from tradeyard.operators.components import (
    MAX_EDGES_PER_TASK,
    connected_components,
    build_edges_by_shared_value,
)
from tradeyard.operators.distances import find_nearest_sources

_rng = random.Random(3)
CHAIN_EDGES = [(f"chain{n}", f"chain{n + 1}") for n in range(30)]
STAR_EDGES = [(f"spoke{n}", "hub") for n in range(60)] + [("spoke0", "chain0")]
RANDOM_EDGES = [(f"n{_rng.randrange(90)}", f"n{_rng.randrange(90)}") for _ in range(70)]
EDGES = (
    CHAIN_EDGES
    + STAR_EDGES
    + RANDOM_EDGES
    + RANDOM_EDGES[:5]
    + [("alone", "alone"), ("￿", "x"), ("x", "🙂")]
)


def shortest_distances(start):
    adjacency = defaultdict(set)
    for a, b in EDGES:
        adjacency[a].add(b)
        adjacency[b].add(a)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


@pytest.fixture
def links(spark):
    return make_df(spark, "a string, b string", [*EDGES, (None, "hub")])


@pytest.mark.parametrize(
    "task_links", [0, MAX_EDGES_PER_TASK], ids=["joins only", "finished in memory"]
)
def test_connected_components_match_reference_bfs(links, task_links):
    reachable = {node: shortest_distances(node) for edge in EDGES for node in edge}
    expected = [
        (node, min(members), len(members)) for node, members in reachable.items()
    ]
    assert_rows_equal(connected_components(links, task_links), expected)


@pytest.mark.parametrize(
    "task_links", [2, MAX_EDGES_PER_TASK], ids=["shortened first", "rest in memory"]
)
def test_nearest_sources_match_reference_bfs(spark, links, task_links):
    sources = ["spoke5", "spoke40", "n1", "n2", "n30", "unlinked", "￿", "🙂"]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in shortest_distances(source).items():
            candidates_by_node[node].append((hops, source))
    sources_df = make_df(
        spark, "id string", [(source,) for source in [*sources, "n1", None]]
    )
    result_df = find_nearest_sources(
        links, sources_df, task_links=task_links, join_levels=3
    )
    assert_rows_equal(
        result_df,
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()],
    )


def test_chain_exceeding_task_edge_limit_is_fully_traversed(spark):
    chain_df = spark.range(3 * MAX_EDGES_PER_TASK).select("id", col("id") + 1)
    result_df = find_nearest_sources(chain_df, spark.range(1), join_levels=2)
    is_correct = (col("hops") == col("node")) & (col("nearest") == 0)
    assert_rows_equal(
        result_df.groupBy(is_correct).count(), [(True, 3 * MAX_EDGES_PER_TASK + 1)]
    )


def test_falls_back_to_joins_when_graph_cannot_be_contracted(spark):
    edges = [
        (node, node + step)
        for node in range(30)
        for step in range(1, 6)
        if node + step <= 30
    ]
    edges_df = make_df(spark, "a long, b long", edges)
    result_df = find_nearest_sources(
        edges_df, spark.range(1), task_links=2, join_levels=1
    )
    assert_rows_equal(result_df, [(node, (node + 4) // 5, 0) for node in range(31)])


def test_skewed_value_creates_at_most_one_edge_per_row(spark):
    df = spark.range(1000)
    edges_df = build_edges_by_shared_value(
        df, "id", [lit("same"), lit(None).cast("string")]
    )
    assert_rows_equal(
        edges_df.filter(col("a") != col("b")), [(n, 0) for n in range(1, 1000)]
    )
