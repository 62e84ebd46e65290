"""Similarity-based blocking to prune fund pairs when searching for high correlations."""

import datetime
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from betaline.comovement.vectors import MAX_SESSIONS, QUARTER
from betaline.functions.arrays import as_lists, as_matrix
from betaline.operators.tiles import (
    BLOCK,
    MEETS,
    ColumnArrays,
    map_group_batches,
    sum_group_batches,
)

MAX_CELLS = 64

# Results are exact for any centroids, so a few k-means iterations are enough.
_KMEANS_ITERATIONS = 4
_EPSILON = 1e-6


class _Cells(NamedTuple):
    centres: np.ndarray
    sizes: np.ndarray


def assign_similarity_blocks(
    vectors: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Assign each vector a `BLOCK` and list the candidate blocks to compare it with in `MEETS`.

    Each fund belongs to the cell of its nearest centroid, and cells are hash-partitioned into
    blocks. The distance to the hyperplane bisecting two centroids is a lower bound on the distance
    to any fund in the other cell. If that bound exceeds the angle implied by `threshold`, the whole
    cell is pruned. `vectors` should be materialized.
    """
    cells = _fit_cells(vectors, block_size)
    columns = vectors.columns
    search_radius = math.sqrt(1 - max(threshold, 0) ** 2)

    def assign_blocks(quarter: datetime.date, batch: pa.RecordBatch) -> ColumnArrays:
        centroids, sizes = cells[quarter]
        block_counts = np.maximum(np.ceil(sizes / block_size), 1).astype(int)
        similarity = _to_padded_matrix(batch) @ centroids.T
        cell_ids = similarity.argmax(axis=1)
        centroid_dist = np.linalg.norm(centroids[:, None] - centroids, axis=2)[cell_ids]
        in_radius = (
            similarity.max(axis=1, keepdims=True) - similarity
            <= search_radius * centroid_dist + _EPSILON
        )
        is_candidate = np.repeat(in_radius, block_counts, axis=1)
        return {
            **{name: batch[name] for name in columns},
            BLOCK: (np.cumsum(block_counts) - block_counts)[cell_ids]
            + batch["lot"].to_numpy() % block_counts[cell_ids],
            MEETS: as_lists(
                np.broadcast_to(np.arange(block_counts.sum()), is_candidate.shape),
                is_candidate,
            ),
        }

    schema = f"{vectors.schema.toDDL()}, {BLOCK} bigint, {MEETS} array<bigint>"
    return map_group_batches(
        vectors.withColumn("lot", xxhash64("symbol")), QUARTER, assign_blocks, schema
    )


def _fit_cells(vectors: DataFrame, block_size: int) -> dict[datetime.date, _Cells]:
    """Fit spherical k-means on all funds per quarter. Quarters that fit in a block get one cell."""
    initial_centroids = _normalize_rows(
        np.random.default_rng(0).standard_normal((MAX_CELLS, MAX_SESSIONS))
    )
    cells = {
        quarter: _Cells(
            initial_centroids[: 2 * math.ceil(num_funds / block_size) - 1],
            np.array([num_funds]),
        )
        for quarter, num_funds in vectors.groupBy(QUARTER).count().collect()
    }
    centroids = {
        quarter: model.centres
        for quarter, model in cells.items()
        if len(model.centres) > 1
    }

    def compute_cell_sums(quarter: datetime.date, batch: pa.RecordBatch) -> np.ndarray:
        points = _to_padded_matrix(batch)
        membership = np.eye(len(centroids[quarter]))[
            (points @ centroids[quarter].T).argmax(axis=1)
        ]
        return np.column_stack([membership.sum(axis=0), membership.T @ points]).ravel()

    multi_cell_vectors = vectors.filter(col(QUARTER).isin(list(centroids)))
    for _ in range(_KMEANS_ITERATIONS if centroids else 0):
        for quarter, sums in sum_group_batches(
            multi_cell_vectors, QUARTER, compute_cell_sums
        ).items():
            sums = sums.reshape(-1, 1 + MAX_SESSIONS)
            cells[quarter] = _Cells(centroids[quarter], sums[:, 0])
            centroids[quarter] = _normalize_rows(
                sums[:, 1:] + _EPSILON * centroids[quarter]
            )
    return cells


def _to_padded_matrix(batch: pa.RecordBatch) -> np.ndarray:
    points = as_matrix(batch["vector"])
    return np.pad(points, ((0, 0), (0, MAX_SESSIONS - points.shape[1])))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
