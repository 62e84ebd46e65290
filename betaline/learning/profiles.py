"""Risk-reward profiles learned by k-means, as an alternative to the fixed quadrants."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    element_at,
    floor,
    lit,
    struct,
)

from betaline.functions.numeric import clamp
from betaline.market import BENCHMARK_LABEL

_NUM_PROFILES = 4
_TOLERANCE = 0.005
_MAX_ITERATIONS = 200

# Points lie in a square of side 4, so there are at most 129 x 129 cells per quadrant label.
_CELLS_PER_UNIT = 32


def profile_points(points: DataFrame) -> DataFrame:
    """Return fund risk and reward as `x` and `y`, on comparable scales with outliers clipped."""
    is_fund = col("investment_type") != BENCHMARK_LABEL
    return points.filter(is_fund & col("total_return_pct").isNotNull()).select(
        "symbol",
        "date",
        clamp(col("avg_risk_beta"), -1.0, 3.0).alias("x"),
        clamp(col("total_return_pct") / 25, -2.0, 2.0).alias("y"),
        "investment_type",
    )


def cluster_profiles(points: DataFrame) -> DataFrame:
    """Add a cluster, numbered in centroid order, and its centroid to materialized `profile_points`.

    Lloyd's algorithm starts from the quadrant means and never increases inertia, so it fits at
    least as well as the quadrants. Clustering a grid summary first provides a warm start; if its
    result passes the inertia check on the full data, one or two scans replace dozens.
    """
    cell_keys = (floor(col(axis) * _CELLS_PER_UNIT) for axis in "xy")
    cells = (
        points.groupBy("investment_type", *cell_keys)
        .agg(*_centroid_aggregates())
        .toArrow()
    )
    if not len(cells):
        return _with_cluster(points, np.zeros((1, 2)))
    cells = cells.sort_by([("x", "ascending"), ("y", "ascending")])
    coords = np.column_stack([cells["x"], cells["y"]])
    weights = cells["points"].to_numpy()
    quadrant_means = _compute_centroids(
        coords, weights, np.unique(cells["investment_type"], return_inverse=True)[1]
    )

    centroids = _run_kmeans(points, _lloyd_on_cells(coords, weights, quadrant_means))
    if _compute_inertia(points, centroids) > _compute_inertia(points, quadrant_means):
        centroids = _run_kmeans(points, quadrant_means)
    return _with_cluster(points, centroids)


def _run_kmeans(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all points, seeding any missing centroid at the farthest point."""
    for _ in range(_MAX_ITERATIONS):
        centroids = np.unique(centroids, axis=0)
        nearest = _nearest_centroid(centroids)
        farthest = F.max(struct(nearest["distance"], "x", "y")).alias("farthest")
        clusters = (
            points.groupBy(nearest["at"].alias("at"))
            .agg(*_centroid_aggregates(), farthest)
            .collect()
        )
        means = np.array([(cluster.x, cluster.y) for cluster in sorted(clusters)])
        distance, *outlier = max(cluster.farthest for cluster in clusters)
        if len(means) < _NUM_PROFILES and distance > 0:
            centroids = np.vstack(
                [centroids[[cluster.at for cluster in clusters]], outlier]
            )
        elif (
            means.shape == centroids.shape
            and np.abs(means - centroids).max() <= _TOLERANCE
        ):
            return centroids
        else:
            centroids = means
    raise ArithmeticError("The risk profiles did not converge.")


def _lloyd_on_cells(
    coords: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        nearest = ((coords[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids, previous = _compute_centroids(coords, weights, nearest), centroids
        if np.array_equal(centroids, previous):
            break
    return centroids


def _compute_centroids(
    coords: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    masks = (labels == label for label in np.unique(labels))
    return np.array(
        [np.average(coords[mask], axis=0, weights=weights[mask]) for mask in masks]
    )


def _centroid_aggregates() -> list[Column]:
    return [count("*").alias("points"), avg("x").alias("x"), avg("y").alias("y")]


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its index, `at`."""
    candidates = []
    for index, (x, y) in enumerate(centroids.tolist()):
        dx, dy = col("x") - x, col("y") - y
        candidates.append(
            struct((dx * dx + dy * dy).alias("distance"), lit(index).alias("at"))
        )
    return array_min(array(*candidates))


def _compute_inertia(points: DataFrame, centroids: np.ndarray) -> float:
    return points.select(F.sum(_nearest_centroid(centroids)["distance"])).first()[0]


def _with_cluster(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroid_columns = {
        f"centre_{axis}": element_at(lit(values), col("cluster"))
        for axis, values in zip("xy", centroids.T.tolist())
    }
    clustered = points.withColumn("cluster", _nearest_centroid(centroids)["at"] + 1)
    return clustered.withColumns(centroid_columns).drop("investment_type")
