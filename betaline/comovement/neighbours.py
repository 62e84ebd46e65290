"""Nearest-neighbour search and clustering of funds by correlation.

Both are exact, so their cost is quadratic in the number of distinct vectors per quarter; funds with
identical returns are deduplicated and share one result. Correlations are computed as matrix
products on fixed-size tiles, and only the required pairs are emitted as rows. Clustering skips the
pairs pruned by `cells`. If that is still too expensive, `twins` finds correlated pairs using LSH.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, zeroifnull

from betaline.comovement.cells import assign_similarity_blocks
from betaline.comovement.vectors import QUARTER
from betaline.functions.arrays import as_matrix
from betaline.operators.components import connected_components, union_roots
from betaline.operators.ranking import top_n_per_key
from betaline.operators.tiles import ColumnArrays, assign_hash_blocks, map_tiles
from betaline.session import materialize

HIGH_CORRELATION = 0.9
BLOCK_SIZE = 8192

# Keep each chunk of correlations small enough to fit in a core's cache.
_MAX_CHUNK_ELEMENTS = 1 << 18

# Round off floating-point noise so equal correlations tie regardless of where they were computed.
_ROUNDING_DIGITS = 12

_VECTOR_DEDUP_KEYS = [QUARTER, "vector"]


def iter_correlation_chunks(
    left: pa.Table, right: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of `left` row indices and their correlations with every row of `right`.

    Self-correlations are set to negative infinity.
    """
    left_matrix = as_matrix(left["vector"])
    right_transposed = as_matrix(right["vector"]).T
    chunk_size = max(_MAX_CHUNK_ELEMENTS // len(right), 1)
    for row_idx in np.split(
        np.arange(len(left)), range(chunk_size, len(left), chunk_size)
    ):
        correlations = left_matrix[row_idx] @ right_transposed
        np.round(correlations, _ROUNDING_DIGITS, out=correlations)
        if left is right:
            correlations[np.arange(len(row_idx)), row_idx] = -np.inf
        yield row_idx, correlations


def closest_peers(
    vectors: DataFrame, count: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the `count` most correlated peers for each fund and quarter."""

    def find_tile_candidates(left: pa.Table, right: pa.Table) -> Iterator[ColumnArrays]:
        for funds, peers, top_idx, correlations in _find_top_peers(left, right, count):
            for rank in range(len(top_idx)):
                yield {
                    QUARTER: funds[QUARTER],
                    "symbol": funds["symbol"],
                    "peer": peers["symbol"].take(top_idx[rank]),
                    "correlation": correlations[rank],
                }

    schema = f"{QUARTER} date, symbol string, peer string, correlation double"
    # Only the first `count + 1` duplicates of a vector can be peers. The rest reuse the last one's results.
    funds = vectors.select(QUARTER, "symbol", "vector")
    eligible_funds = materialize(
        top_n_per_key(funds, _VECTOR_DEDUP_KEYS, ["symbol"], count + 1)
    )
    blocked = assign_hash_blocks(
        eligible_funds.drop("place"), [QUARTER], "symbol", block_size
    )
    candidates = map_tiles(blocked, [QUARTER], "symbol", find_tile_candidates, schema)
    ranked = top_n_per_key(
        candidates, [QUARTER, "symbol"], [desc("correlation"), "peer"], count
    )
    peers = ranked.select(QUARTER, "symbol", "place", "peer", "correlation")
    return _expand_to_duplicates(
        peers, eligible_funds.filter(col("place") > count), vectors
    )


def correlation_clusters(
    vectors: DataFrame,
    threshold: float = HIGH_CORRELATION,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find connected components per quarter, linking funds with correlation >= `threshold`.

    Each tile counts its edges and reduces them to one per fund, so the row count for a group of
    near-duplicates is linear in its size rather than quadratic.
    """

    def build_tile_forest(left: pa.Table, right: pa.Table) -> Iterator[ColumnArrays]:
        funds = left if left is right else pa.concat_tables([left, right])
        degrees, roots = _link_funds(left, right, threshold)
        linked_idx = np.flatnonzero(degrees)
        yield {
            QUARTER: funds[QUARTER].take(linked_idx),
            "symbol": funds["symbol"].take(linked_idx),
            "root": funds["symbol"].take(roots[linked_idx]),
            "links": degrees[linked_idx],
        }

    schema = f"{QUARTER} date, symbol string, root string, links bigint"
    by_vector = vectors.groupBy(*_VECTOR_DEDUP_KEYS)
    deduped = materialize(
        by_vector.agg(F.min("symbol").alias("symbol"), F.count("*").alias("copies"))
    )
    blocked = assign_similarity_blocks(deduped, threshold, block_size)
    forest = materialize(
        map_tiles(blocked, [QUARTER], "symbol", build_tile_forest, schema)
    )
    components = connected_components(forest, [QUARTER], "symbol", "root")
    join_keys = [QUARTER, "symbol"]
    members = (
        deduped.join(
            forest.groupBy(*join_keys).agg(F.sum("links").alias("links")),
            join_keys,
            "left",
        )
        .join(components.withColumnRenamed("node", "symbol"), join_keys, "left")
        .withColumn("cluster", coalesce("component", "symbol"))
    )
    sizes = members.groupBy(QUARTER, "cluster").agg(
        F.sum("copies").alias("cluster_size")
    )
    degree = zeroifnull("links") + col("copies") - 1
    clusters = members.join(sizes, [QUARTER, "cluster"]).select(
        *join_keys, "cluster", "cluster_size", degree.alias("links")
    )
    return _expand_to_duplicates(clusters, deduped.filter(col("copies") > 1), vectors)


def _expand_to_duplicates(
    results: DataFrame, representatives: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Copy each representative's results to funds with the same vector and a later symbol.

    All join inputs are materialized, which lets Spark split skewed keys across tasks.
    """
    results = materialize(results)
    representatives = representatives.select(
        *_VECTOR_DEDUP_KEYS, col("symbol").alias("stand_in")
    )
    duplicate_results = (
        vectors.select(*_VECTOR_DEDUP_KEYS, "symbol")
        .join(representatives, _VECTOR_DEDUP_KEYS)
        .filter(col("symbol") > col("stand_in"))
        .join(results.withColumnRenamed("symbol", "stand_in"), [QUARTER, "stand_in"])
    )
    return results.union(duplicate_results.select(*results.columns))


def _find_top_peers(
    left: pa.Table, right: pa.Table, count: int
) -> Iterator[tuple[pa.Table, pa.Table, np.ndarray, np.ndarray]]:
    """Yield (funds, peers, top peer indices, correlations) for each side of a tile.

    The arrays are indexed by rank, then fund. Both sides reuse the same matrix product, and ties
    are broken by row order.
    """
    shape = min(count, len(right) - (left is right)), len(left)
    top_idx = np.empty(shape, int)
    values = np.empty(shape)
    shape = min(count, len(left)), len(right)
    reverse_top_idx = np.zeros(shape, int)
    reverse_values = np.full(shape, -np.inf)
    for row_idx, correlations in iter_correlation_chunks(left, right):
        if left is not right:
            _update_top_k(reverse_top_idx, reverse_values, row_idx, correlations)
        for rank in range(len(top_idx)):
            top_idx[rank, row_idx] = correlations.argmax(axis=1)
            max_idx = np.arange(len(row_idx)), top_idx[rank, row_idx]
            values[rank, row_idx], correlations[max_idx] = (
                correlations[max_idx],
                -np.inf,
            )
    yield left, right, top_idx, values
    if left is not right:
        yield right, left, reverse_top_idx, reverse_values


def _update_top_k(
    top_idx: np.ndarray, values: np.ndarray, row_idx: np.ndarray, chunk: np.ndarray
) -> None:
    """Merge a chunk into each column's top k in place. Few columns change after the first chunks."""
    update_cols = np.flatnonzero(chunk.max(axis=0) > values[-1])
    candidates = np.vstack(
        [top_idx[:, update_cols], np.tile(row_idx[:, None], len(update_cols))]
    )
    scores = np.vstack([values[:, update_cols], chunk[:, update_cols]])
    order = np.argsort(-scores, axis=0, kind="stable")[: len(top_idx)]
    top_idx[:, update_cols] = np.take_along_axis(candidates, order, axis=0)
    values[:, update_cols] = np.take_along_axis(scores, order, axis=0)


def _link_funds(
    left: pa.Table, right: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the degree and union-find root of each fund in a tile, with `left` rows first.

    Each edge is weighted by the other fund's `copies`. The root is the component's first fund.
    """
    left_copies, right_copies = (
        side["copies"].to_numpy().astype(float) for side in (left, right)
    )
    offset = 0 if left is right else len(left)
    degrees = np.zeros(offset + len(right))
    roots = np.arange(offset + len(right))
    for row_idx, correlations in iter_correlation_chunks(left, right):
        is_edge = correlations >= threshold
        degrees[offset:] += left_copies[row_idx] @ is_edge
        if left is not right:
            degrees[row_idx] = is_edge @ right_copies
        a, b = np.nonzero(is_edge & (roots[row_idx, None] != roots[offset:]))
        roots = union_roots(roots, row_idx[a], b + offset)
    return degrees.astype(np.int64), roots
