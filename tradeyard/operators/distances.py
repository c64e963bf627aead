"""Multi-source shortest paths: find the nearest source for each node of an undirected graph.

A join-based breadth-first search (BFS) processes all components at once, one Spark job per level.
Most graphs are shallow, so this is usually enough. Any subgraph still unvisited after
``join_levels`` levels tends to be deep and sparse, so it is contracted first: each iteration
replaces a constant fraction of the low-degree nodes with weighted shortcut edges. The contracted
graph is solved, then distances for the removed nodes are backfilled from their neighbors in
reverse order. No single-task search receives more than ``task_links`` undirected edges.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from tradeyard.operators.components import MAX_EDGES_PER_TASK, symmetrize_edges
from tradeyard.operators.joins import skew_aware_join
from tradeyard.runtime.session import register_pickle_by_value
from tradeyard.runtime.workspace import Materializer, materialize, scratch_tables

MAX_JOIN_LEVELS = 16
# Contracting a node of degree three or less never increases the edge count.
_MAX_CONTRACTION_DEGREE = 3
# Stop contracting once an iteration retains more than this fraction of the edges.
_STALL_RATIO = 0.95

register_pickle_by_value(__name__)


def find_nearest_sources(
    edges: DataFrame,
    sources: DataFrame,
    *,
    task_links: int = MAX_EDGES_PER_TASK,
    join_levels: int = MAX_JOIN_LEVELS,
) -> DataFrame:
    """Return ``node, hops, nearest`` for the sources and every node reachable from one.

    ``edges`` has two columns and ``sources`` has one. ``hops`` is the shortest path length to any
    source, and ``nearest`` is the smallest source at that distance.
    """
    edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    source_nodes = sources.toDF("node").dropna().distinct()
    source_nodes = source_nodes.withColumns({"hops": lit(0), "nearest": col("node")})
    with scratch_tables() as materializer:
        directed_edges = materializer(
            symmetrize_edges(edges).distinct().withColumn("length", lit(1)), "arrows"
        )
        levels = [materializer(source_nodes, "level")]
        levels += islice(
            _iter_bfs_levels(directed_edges, levels[0], materializer), join_levels
        )
        distances = reduce(DataFrame.unionByName, levels)
        if len(levels) > join_levels:
            remaining_edges = skew_aware_join(
                directed_edges,
                distances.select(col("node").alias("b")),
                "b",
                "left_anti",
            )
            remaining_distances = _search_remaining_nodes(
                materializer(remaining_edges, "arrows"),
                levels[-1],
                task_links,
                materializer,
            )
            distances = distances.unionByName(remaining_distances)
        return materialize(distances, "distances")


def _expand_frontier(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the shortest candidate path to each node one outgoing edge from ``frontier``."""
    outgoing_edges = skew_aware_join(
        edges, frontier.withColumnRenamed("node", "a"), "a", "inner"
    )
    hops = (col("hops") + col("length")).alias("hops")
    return _select_shortest_paths(
        outgoing_edges.select(col("b").alias("node"), hops, "nearest")
    )


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    shortest = F.min(struct("hops", "nearest")).alias("way")
    return paths.groupBy("node").agg(shortest).select("node", "way.*")


def _iter_bfs_levels(
    edges: DataFrame, frontier: DataFrame, materializer: Materializer
) -> Iterator[DataFrame]:
    """Lazily yield the non-empty BFS levels after ``frontier``."""
    visited = frontier
    while True:
        level = materializer(
            _expand_frontier(edges, frontier).join(visited, "node", "left_anti"),
            "level",
        )
        if level.isEmpty():
            return
        yield level
        # In an undirected graph, an already visited neighbor must be in one of the last two levels.
        visited = frontier.unionByName(level)
        frontier = level


def _search_remaining_nodes(
    edges: DataFrame, frontier: DataFrame, task_links: int, materializer: Materializer
) -> DataFrame:
    """Return distances for all nodes beyond ``frontier``, which must have no incoming edges."""
    contraction_history = []
    edge_count = edges.count()
    while edge_count > 2 * task_links:
        incoming_edges, edges = _contract_independent_set(
            edges, len(contraction_history), materializer
        )
        contraction_history.append(incoming_edges)
        edge_count, previous_count = edges.count(), edge_count
        if edge_count > _STALL_RATIO * previous_count:
            break
    if edge_count > 2 * task_links:
        distances = _run_bellman_ford(edges, frontier, materializer)
    else:
        distances = materializer(_search_in_single_task(edges, frontier), "far")
    for incoming_edges in reversed(contraction_history):
        distances = materializer(
            distances.unionByName(
                _expand_frontier(incoming_edges, distances.unionByName(frontier))
            ),
            "far",
        )
    return distances


def _contract_independent_set(
    edges: DataFrame, seed: int, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Contract non-adjacent low-degree nodes; return their incoming edges and the new graph."""

    def hash_rank(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node")
        )

    low_degree_nodes = (
        edges.groupBy("b").count().filter(col("count") <= _MAX_CONTRACTION_DEGREE)
    )
    low_degree_nodes = materializer(low_degree_nodes.select("b"), "thin")
    conflict_edges = skew_aware_join(
        edges.filter(hash_rank("a") < hash_rank("b")),
        low_degree_nodes.toDF("a"),
        "a",
        "left_semi",
    )
    removed_nodes = materializer(
        low_degree_nodes.join(conflict_edges.select("b").distinct(), "b", "left_anti"),
        "gone",
    )

    incoming_edges = materializer(
        skew_aware_join(edges, removed_nodes, "b", "left_semi"), "entries"
    )
    outgoing_edges = skew_aware_join(edges, removed_nodes.toDF("a"), "a", "left_semi")
    outgoing_edges = outgoing_edges.select(
        col("a").alias("b"), struct("b", "length").alias("exit")
    )
    length = (col("length") + col("exit.length")).alias("length")
    shortcut_edges = (
        incoming_edges.join(outgoing_edges, "b")
        .select("a", "exit.b", length)
        .filter(col("a") != col("b"))
    )
    retained_edges = skew_aware_join(
        skew_aware_join(edges, removed_nodes, "b", "left_anti"),
        removed_nodes.toDF("a"),
        "a",
        "left_anti",
    )
    contracted_edges = (
        retained_edges.unionByName(shortcut_edges)
        .groupBy("a", "b")
        .agg(F.min("length").alias("length"))
    )
    return incoming_edges, materializer(contracted_edges, "arrows")


def _run_bellman_ford(
    edges: DataFrame, frontier: DataFrame, materializer: Materializer
) -> DataFrame:
    """Relax weighted edges until no distance improves (Bellman-Ford)."""
    distances = improved = materializer(_expand_frontier(edges, frontier), "far")
    while not improved.isEmpty():
        current_best = distances.select("node", struct("hops", "nearest").alias("held"))
        is_better = col("held").isNull() | (struct("hops", "nearest") < col("held"))
        candidates = _expand_frontier(edges, improved).join(
            current_best, "node", "left"
        )
        improved = materializer(candidates.filter(is_better).drop("held"), "improved")
        distances = materializer(
            _select_shortest_paths(distances.unionByName(improved)), "far"
        )
    return distances


def _search_in_single_task(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    initial_distances = _expand_frontier(edges, frontier)
    combined_df = initial_distances.unionByName(edges, allowMissingColumns=True)
    return combined_df.repartition(1).mapInArrow(
        _run_dijkstra, initial_distances.schema
    )


def _run_dijkstra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run Dijkstra's algorithm in memory. The caller must ensure the graph fits in one task."""
    adjacency = defaultdict(list)
    heap = []
    distances = {}
    schema = None
    for batch in batches:
        schema = batch.select(["node", "hops", "nearest"]).schema
        for row in batch.to_pylist():
            if row["node"] is None:
                adjacency[row["a"]].append((row["b"], row["length"]))
            else:
                heapq.heappush(heap, (row["hops"], row["nearest"], row["node"]))
    while heap:
        hops, nearest, node = heapq.heappop(heap)
        if node not in distances:
            distances[node] = {"node": node, "hops": hops, "nearest": nearest}
            for neighbor, length in adjacency[node]:
                heapq.heappush(heap, (hops + length, nearest, neighbor))
    if distances:
        yield pa.RecordBatch.from_pylist(list(distances.values()), schema)
