"""Deterministic k-means clustering, independent of partitioning, row order and scale."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, count, expr, lit, struct, xxhash64

from wattmart.operators.placement import with_columns_evaluated_once

_NUM_INITIALIZATIONS = 10


def _squared_distances(centroids: np.ndarray) -> Column:
    def squared_distance_sql(centroid: np.ndarray) -> str:
        values = ", ".join(f"{value}D" for value in centroid)
        differences = f"zip_with(point, array({values}), (own, mean) -> own - mean)"
        return f"aggregate({differences}, 0D, (total, gap) -> total + gap * gap)"

    return expr(f"array({', '.join(map(squared_distance_sql, centroids))})").cast(
        "array<double>"
    )


def with_nearest_centroid(
    points: DataFrame, centroids: np.ndarray, output_col: str
) -> DataFrame:
    """Add the index of the centroid nearest to each ``point`` and the ``square_distance`` to it."""
    with_distances = with_columns_evaluated_once(
        points, distances=_squared_distances(centroids)
    )
    nearest_index = expr("int(array_position(distances, array_min(distances)) - 1)")
    new_columns = {output_col: nearest_index, "square_distance": array_min("distances")}
    return with_distances.withColumns(new_columns).drop("distances")


def _fit_sample(
    sample: np.ndarray, num_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm from one k-means++ initialization and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(sample[:, None] - centroids).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids, cost = rng.choice(sample, 1), np.inf
    while (
        len(centroids) < num_clusters
        and (weights := squared_distances(centroids).min(axis=1)).any()
    ):
        centroids = np.vstack(
            [centroids, rng.choice(sample, p=weights / weights.sum())]
        )
    while (new_cost := squared_distances(centroids).min(axis=1).sum()) < cost:
        cost, labels = new_cost, squared_distances(centroids).argmin(axis=1)
        centroids = np.array(
            [sample[labels == label].mean(axis=0) for label in set(labels)]
        )
    return cost, centroids


def fit_centroids(
    points: DataFrame,
    keys: Sequence[str],
    num_clusters: int,
    max_reassigned_fraction: float = 0.005,
    seed_rows: int = 2000,
) -> np.ndarray:
    """Fit centroids for ``num_clusters`` non-empty clusters, or fewer if distinct points run out.

    Each iteration updates the centroids to their cluster means. Fitting stops once at most
    ``max_reassigned_fraction`` of the points are nearer to another cluster's mean than to their
    own. Centroids are initialized from ``seed_rows`` points, sampled by a hash of their ``keys``.
    ``points`` is read once per iteration. If ``point`` holds integer values, every sum is exact
    regardless of order.
    """
    sampled_rows = points.orderBy(xxhash64(*keys)).select("point").take(seed_rows)
    if not sampled_rows:
        return np.empty((0, 0))
    sample = np.array([row.point for row in sampled_rows])
    fits = (
        _fit_sample(sample, num_clusters, seed) for seed in range(_NUM_INITIALIZATIONS)
    )
    previous_centroids = None
    centroids = min(fits, key=lambda fit: fit[0])[1]
    sums_sql = ", ".join(f"sum(point[{dim}])" for dim in range(sample.shape[1]))

    while True:
        assignments = points.withColumn("was", lit(-1))
        if previous_centroids is not None:
            assignments = with_nearest_centroid(points, previous_centroids, "was")
        assignments = with_nearest_centroid(assignments, centroids, "cluster")
        agg_exprs = (
            count("*"),
            expr("count_if(cluster != was)"),
            expr(f"array({sums_sql})"),
        )
        _, sizes, reassigned_counts, sums = zip(
            *sorted(assignments.groupBy("cluster").agg(*agg_exprs).collect())
        )
        means = np.array(sums) / np.array(sizes)[:, None]
        if len(means) < num_clusters:
            max_squared_distance, farthest_point = assignments.agg(
                F.max(struct("square_distance", "point"))
            ).first()[0]
            if max_squared_distance > 0:
                previous_centroids = None
                centroids = np.vstack([means, farthest_point])
                continue
            return means
        if sum(reassigned_counts) <= max_reassigned_fraction * sum(sizes):
            return previous_centroids
        previous_centroids, centroids = centroids, means
