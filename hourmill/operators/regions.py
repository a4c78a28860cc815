"""Cluster user coordinates into regions with k-means, using Euclidean distance on degrees.

Every pass over the users runs in Spark and sums with exact decimals. The result is therefore
deterministic, regardless of row order or partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID_DEGREES = 2
"""Cell size of the aggregation grid used to initialize the centroids. The grid has at most 91 x 181 cells."""

CONVERGENCE_TOLERANCE = 0.005
"""Fitting stops when updating the centroids would reduce the total squared distance by at most this fraction."""

_GRID_NUM_INITS = 4
_GRID_MAX_ITERATIONS = 50
_EPSILON = 1e-9


def _extract_valid_points(registrations: DataFrame) -> DataFrame:
    points = registrations.selectExpr(
        "login_uuid",
        "location_coordinates_latitude AS latitude",
        "location_coordinates_longitude AS longitude",
    )
    return points.filter(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )


def _collect_group_stats(
    points: DataFrame, group_expr: str, *extra_aggs: str
) -> np.ndarray:
    """Collect one row per group, sorted by ID: group ID, count, mean coordinates and ``extra_aggs``."""
    aggs = (
        "count(*)",
        "double(sum(latitude)) / count(*)",
        "double(sum(longitude)) / count(*)",
        *extra_aggs,
    )
    rows = points.groupBy(F.expr(group_expr)).agg(*map(F.expr, aggs)).collect()
    return np.array(sorted(map(tuple, rows)), dtype=float).reshape(-1, len(aggs) + 1)


def _fit_to_cells(
    cells: np.ndarray, weights: np.ndarray, count: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ (Arthur and Vassilvitskii, 2007) on grid cells and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (cells[:, :1] - centroids[:, 0]) ** 2 + (
            cells[:, 1:] - centroids[:, 1]
        ) ** 2

    rng = np.random.default_rng(seed)
    centroids, sampling_weights = np.empty((0, 2)), weights
    while len(centroids) < count and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_GRID_MAX_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        sizes, *sums = (
            np.bincount(labels, weights * factor)
            for factor in (1, cells[:, 0], cells[:, 1])
        )
        previous_centroids, centroids = (
            centroids,
            np.column_stack(sums)[sizes > 0] / sizes[sizes > 0, None],
        )
        if np.array_equal(previous_centroids, centroids):
            break
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each point's nearest centroid as ``cluster_id``, and the squared ``distance`` to it."""
    distance_exprs = ", ".join(
        f"pow(y - ({lat!r}D), 2) + pow(x - ({lon!r}D), 2)"
        for lat, lon in centroids.tolist()
    )
    return (
        points.selectExpr("*", "double(latitude) AS y", "double(longitude) AS x")
        .selectExpr("*", f"array({distance_exprs}) AS squares")
        .selectExpr("*", "array_min(squares) AS distance")
        .selectExpr(
            "*", "CAST(array_position(squares, distance) - 1 AS INT) AS cluster_id"
        )
    )


def _fit_centroids(points: DataFrame, count: int) -> np.ndarray:
    """Initialize from the best grid fit, then run Lloyd's algorithm over all points until convergence."""
    grid = _collect_group_stats(
        points,
        f"floor(latitude / {GRID_DEGREES}) * 1000 + floor(longitude / {GRID_DEGREES})",
    )
    if not len(grid):
        return np.zeros((1, 2))
    fits = (
        _fit_to_cells(grid[:, 2:], grid[:, 1], count, seed)
        for seed in range(_GRID_NUM_INITS)
    )
    centroids = min(fits, key=lambda fit: fit[0])[1]
    while True:
        assigned = _assign_clusters(points, centroids)
        clusters = _collect_group_stats(
            assigned, "cluster_id", "sum(CAST(distance AS DECIMAL(28, 9)))"
        )
        active_centroids = centroids[clusters[:, 0].astype(int)]
        sizes = clusters[:, 1]
        means = clusters[:, 2:4]
        if len(active_centroids) < count:
            distance, *farthest_point = assigned.selectExpr(
                "max(struct(distance, y, x))"
            ).first()[0]
            if distance > _EPSILON:
                centroids = np.vstack([means, farthest_point])
                continue
        cost_reduction = sizes @ ((means - active_centroids) ** 2).sum(axis=1)
        if cost_reduction <= CONVERGENCE_TOLERANCE * clusters[:, 4].sum() + _EPSILON:
            return active_centroids
        centroids = means


def cluster_locations(registrations: DataFrame, count: int = 12) -> DataFrame:
    """Assign every user with valid coordinates to the nearest of ``count`` fitted centroids."""
    points = _extract_valid_points(registrations)
    centroids = _fit_centroids(points, count)
    latitudes, longitudes = centroids.T.tolist()
    return _assign_clusters(points, centroids).select(
        "login_uuid",
        "cluster_id",
        F.get(F.lit(latitudes), "cluster_id").alias("centre_latitude"),
        F.get(F.lit(longitudes), "cluster_id").alias("centre_longitude"),
    )
