"""K-means clustering with caller-supplied initial centroids.

MLlib's k-means uses random initialization, so its clusters and their IDs depend on the
partitioning, and it may leave clusters empty. Here cluster i corresponds to initial centroid i.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import dist

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    desc,
    from_json,
    lit,
    struct,
    transform,
)

Centroids = Sequence[Sequence[float]]


def find_nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` ID."""
    # Generated code receives constant arrays by reference, so it can be reused across iterations.
    centroid_array = from_json(
        lit(str([list(map(float, c)) for c in centroids])), "array<array<double>>"
    )

    def compute_distance(centroid: Column, cluster_id: Column) -> Column:
        diffs = [col(name) - centroid[axis] for axis, name in enumerate(features)]
        return struct(
            sum(diff * diff for diff in diffs).alias("distance"),
            cluster_id.alias("cluster"),
        )

    return array_min(transform(centroid_array, compute_distance))


def fit_centroids(
    points_df: DataFrame,
    features: Sequence[str],
    start: Centroids,
    *,
    max_iterations: int = 20,
    tolerance: float = 1e-3,
) -> Centroids:
    """Run k-means from ``start`` until convergence within ``tolerance``, or ``max_iterations``.

    ``points_df`` is scanned once per iteration, so it should be materialized. No cluster is left
    empty as long as there are at least as many distinct points as centroids.
    """
    centroids = [list(centroid) for centroid in start]
    means = _compute_cluster_means(points_df, features, centroids)
    for _ in range(max_iterations):
        centroids, means = _reseed_empty_clusters(points_df, features, centroids, means)
        if all(
            dist(centroids[cluster_id], mean) <= tolerance
            for cluster_id, mean in means.items()
        ):
            return centroids
        centroids = [
            means.get(cluster_id, centroid)
            for cluster_id, centroid in enumerate(centroids)
        ]
        means = _compute_cluster_means(points_df, features, centroids)
    return _reseed_empty_clusters(points_df, features, centroids, means)[0]


def _compute_cluster_means(
    points_df: DataFrame, features: Sequence[str], centroids: Centroids
) -> dict[int, list[float]]:
    """Return the mean feature vector of each non-empty cluster."""
    mean = array(*map(avg, features))
    assigned_df = points_df.withColumn(
        "cluster", find_nearest_centroid(features, centroids)["cluster"]
    )
    return dict(assigned_df.groupBy("cluster").agg(mean).collect())


def _reseed_empty_clusters(
    points_df: DataFrame,
    features: Sequence[str],
    centroids: Centroids,
    means: dict[int, list[float]],
) -> tuple[Centroids, dict[int, list[float]]]:
    """Reseed each empty cluster at the point farthest from its nearest centroid.

    That point is then at distance zero, so it is guaranteed to be assigned to the cluster.
    """
    centroids = list(centroids)
    while empty_clusters := [
        cluster_id for cluster_id in range(len(centroids)) if cluster_id not in means
    ]:
        distances_df = points_df.withColumn(
            "distance", find_nearest_centroid(features, centroids)["distance"]
        )
        farthest = (
            distances_df.filter(col("distance") > 0)
            .orderBy(desc("distance"), *features)
            .first()
        )
        if farthest is None:
            break
        centroids[empty_clusters[0]] = [farthest[name] for name in features]
        means = _compute_cluster_means(points_df, features, centroids)
    return centroids, means
