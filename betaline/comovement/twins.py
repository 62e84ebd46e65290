"""Approximate search for highly correlated fund pairs using locality-sensitive hashing (LSH).

Random hyperplanes (Charikar, 2002) rarely separate two vectors at a small angle. Each band of
hyperplanes hashes the funds into buckets, and only funds that collide in some band are compared.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    count,
    greatest,
    least,
    lit,
    log,
    log1p,
    posexplode,
)

from betaline.comovement.neighbours import HIGH_CORRELATION, iter_correlation_chunks
from betaline.comovement.vectors import MAX_SESSIONS, QUARTER
from betaline.functions.arrays import as_lists, as_matrix
from betaline.operators.tiles import ColumnArrays, assign_hash_blocks, map_tiles
from betaline.session import materialize

# Unrelated funds still share market exposure, so they take more hyperplanes to separate than noise.
_BASELINE_CORRELATION = 0.5

# Hash even small universes so the method and its recall are the same at any size.
_MIN_PLANES = 4


def find_correlated_pairs_lsh(
    vectors: DataFrame,
    threshold: float = HIGH_CORRELATION,
    recall: float = 0.97,
    bucket_size: int = 1024,
    block_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return each quarter's LSH candidate pairs whose exact correlation is at least `threshold`.

    A pair at the threshold is found with probability `recall`, which rises with correlation.
    Oversized buckets are split into tiles rather than truncated. Each pair is emitted only by the
    first band in which it collides, which avoids a deduplication step.
    """

    @arrow_udf("array<bigint>")
    def compute_buckets(
        vector: pa.Array, num_planes: pa.Array, num_bands: pa.Array
    ) -> pa.Array:
        return _hash_all_bands(
            as_matrix(vector), num_planes.to_numpy(), num_bands.to_numpy(), seed
        )

    def verify_candidates(left: pa.Table, right: pa.Table) -> Iterator[ColumnArrays]:
        band = left["band"][0].as_py()
        num_planes = left["planes"][0].as_py()

        # Rehashing a tile is cheaper than shuffling the full signature with every band's row.
        @cache
        def hash_earlier_bands() -> list[list[np.ndarray]]:
            matrices = as_matrix(left["vector"]), as_matrix(right["vector"])
            return [
                [_hash_band(matrix, num_planes, i, seed) for matrix in matrices]
                for i in range(band)
            ]

        for row_idx, correlations in iter_correlation_chunks(left, right):
            is_match = correlations >= threshold
            a, b = np.nonzero(
                np.triu(is_match, row_idx[0]) if left is right else is_match
            )
            for left_buckets, right_buckets in hash_earlier_bands() if len(a) else ():
                is_new = left_buckets[row_idx[a]] != right_buckets[b]
                a, b = a[is_new], b[is_new]
            yield {
                QUARTER: right[QUARTER].take(b),
                "a": left["symbol"].take(row_idx[a]),
                "b": right["symbol"].take(b),
                "correlation": correlations[a, b],
            }

    with_params = vectors.join(
        broadcast(_compute_lsh_params(vectors, threshold, recall, bucket_size)), QUARTER
    )
    buckets = compute_buckets("vector", "planes", "bands").alias("buckets")
    signatures = materialize(with_params.select(QUARTER, "symbol", "planes", buckets))
    exploded_buckets = posexplode("buckets").alias("band", "bucket")
    bucket_entries = signatures.select(QUARTER, "symbol", "planes", exploded_buckets)
    bucket_keys = [QUARTER, "band", "bucket"]
    blocked = assign_hash_blocks(
        bucket_entries, bucket_keys, "symbol", block_size
    ).join(vectors.select(QUARTER, "symbol", "vector"), [QUARTER, "symbol"])
    schema = f"{QUARTER} date, a string, b string, correlation double"
    pairs = map_tiles(blocked, bucket_keys, "symbol", verify_candidates, schema)
    return pairs.select(
        QUARTER,
        least("a", "b").alias("symbol_a"),
        greatest("a", "b").alias("symbol_b"),
        "correlation",
    )


def _compute_lsh_params(
    vectors: DataFrame, threshold: float, recall: float, bucket_size: int
) -> DataFrame:
    """Compute each quarter's `planes` per band for `bucket_size`, and `bands` for `recall`."""
    reduction_factor = 1 / _collision_probability(_BASELINE_CORRELATION)
    num_planes = greatest(
        ceil(log(reduction_factor, count("*") / bucket_size)), lit(_MIN_PLANES)
    )
    band_collision_prob = F.pow(_collision_probability(threshold), num_planes)
    num_bands = ceil(math.log1p(-recall) / log1p(-band_collision_prob))
    return vectors.groupBy(QUARTER).agg(
        num_planes.alias("planes"), num_bands.alias("bands")
    )


def _collision_probability(correlation: float) -> float:
    return 1 - math.acos(correlation) / math.pi


def _hash_all_bands(
    vectors: np.ndarray, num_planes: np.ndarray, num_bands: np.ndarray, seed: int
) -> pa.Array:
    """Return each vector's bucket IDs, one per band."""
    full_hashes = [
        _hash_band(vectors, num_planes.max(), band, seed)
        for band in range(num_bands.max())
    ]
    buckets = np.column_stack(full_hashes) % (1 << num_planes[:, None])
    return as_lists(buckets, np.arange(num_bands.max()) < num_bands[:, None])


def _hash_band(
    vectors: np.ndarray, num_planes: int, band: int, seed: int
) -> np.ndarray:
    """Hash each vector to an integer with one sign bit per hyperplane in the band."""
    normals = np.random.default_rng([seed, band]).standard_normal(
        (num_planes, MAX_SESSIONS)
    )
    return (vectors @ normals[:, : vectors.shape[1]].T > 0) @ (
        1 << np.arange(num_planes)
    )
