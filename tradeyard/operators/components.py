"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node merges into the node with the lowest hash among itself and its
neighbors. On average this removes a constant fraction of the nodes regardless of graph topology,
so even a long chain takes a logarithmic number of iterations. High-degree nodes add no overhead:
the merge target is a ``min`` aggregate, and adjacency lists are never collected.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from tradeyard.functions.names import column
from tradeyard.operators.joins import skew_aware_join
from tradeyard.runtime.session import register_pickle_by_value
from tradeyard.runtime.workspace import materialize, scratch_tables, stored

# Up to this many edges, a single in-memory task is faster than another join-based iteration.
MAX_EDGES_PER_TASK = 20_000

register_pickle_by_value(__name__)


def build_edges_by_shared_value(
    df: DataFrame, key: str, values: Sequence[Column]
) -> DataFrame:
    """Build edges between rows that match on any of ``values``, plus a self-loop for every row.

    Nulls never match. Each row is connected only to the minimum key sharing its value, which
    gives the same components as connecting all pairs with just one edge per row and value.
    """
    values_df = df.select(
        column(key).alias("a"), posexplode(array(*values)).alias("kind", "value")
    ).filter(col("value").isNotNull())
    shared_values_df = (
        values_df.groupBy("kind", "value")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges = skew_aware_join(
        values_df, shared_values_df, ["kind", "value"], "inner"
    ).select("a", "b")
    return edges.union(df.select(column(key), column(key)))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge ``(a, b)`` together with its reverse ``(b, a)``."""
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reversed_edge)))


def label_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, label`` for every node, where the label is an arbitrary component member.

    ``edges`` has columns ``(a, b)`` and is read more than once, so it should be materialized.
    Endpoints must not be null, and isolated nodes must be given as self-loops.
    """
    with scratch_tables() as materializer:
        merge_history = []
        while not merge_history or edges.count() > max_edges_per_task:
            merge_history.append(
                materializer(_choose_merges(edges, seed=len(merge_history)), "merges")
            )
            edges = materializer(_contract_edges(edges, merge_history[-1]), "links")

        labels = edges.coalesce(1).mapInArrow(_label_in_memory, edges.schema)
        for merges in reversed(merge_history):
            labels = skew_aware_join(
                merges, labels.toDF("label", "final"), "label"
            ).select("node", coalesce("final", "label").alias("label"))
        return materialize(labels, "labels")


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``node, component, component_size``, using the smallest node as the component ID."""
    with stored(edges.toDF("a", "b").dropna().distinct(), "links") as distinct_edges:
        labels = label_components(distinct_edges, max_edges_per_task)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return skew_aware_join(labels, components, "label", "inner").drop("label")


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
        )

    min_rank = F.min(least(hash_rank("a"), hash_rank("b")))
    edges_by_node = symmetrize_edges(edges).groupBy(col("a").alias("node"))
    return edges_by_node.agg(min_rank["node"].alias("label"))


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel endpoints with their merge targets, dropping self-loops and duplicate edges."""
    relabeled = skew_aware_join(edges, merges.toDF("a", "new_a"), "a", "inner")
    relabeled = skew_aware_join(
        relabeled, merges.toDF("b", "new_b"), "b", "inner", keys_like=edges
    )
    return (
        relabeled.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label components with union-find. The caller must ensure the graph fits in one task."""
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = parent[parent_node]
            node = parent[node]
        return node

    schema = None
    for batch in batches:
        schema = batch.schema
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
    if parent:
        yield pa.record_batch(
            [list(parent), [find_root(node) for node in parent]], schema=schema
        )
