"""Exact nearest-neighbour search by cosine similarity, as a block matrix join over int8 codes.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is
one unit of work, so nothing is broadcast and memory does not grow with the data. Within a block
pair, the vectors are quantised to int8 and multiplied tile by tile. The known quantisation errors
give a lower and an upper bound on each cosine. Only pairs whose upper bound reaches a query's
current top-k threshold are rescored in double precision and pushed to its heap, so no true
neighbour is missed.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
)

from betaline.operators.ranking import top_n_per_key
from betaline.session import get_shuffle_partitions

TILE_QUERIES, TILE_CANDIDATES = 256, 4096

_CODE_LIMIT = 127
_MAX_BATCH_VALUES = 1 << 20

# Approximate memory footprint of one heap entry, measured in vector elements.
_HEAP_ENTRY_VALUES = 8

# Tolerance for single-precision rounding error in the bounds.
_EPSILON = 1e-5

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    count: int = 5,
    block_values: int = 1 << 23,
) -> DataFrame:
    """Return the `count` nearest candidates for each query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The output columns are
    `query_id`, `rank` (starting at 1), `vec_id` and `score`.

    A candidate with the same id as the query, or with a different dimension, never matches. Ties
    go to the smaller id. Rows with a null id are dropped, as are vectors that are null, all zero or
    contain a null or non-finite value. Rows are deduplicated by id, keeping the lexicographically
    smallest valid vector. A block holds up to about `block_values` vector elements; larger blocks
    shuffle less data but need more memory.
    """
    sizes = _count_values(queries, count * _HEAP_ENTRY_VALUES), _count_values(
        candidates
    )
    tasks = get_shuffle_partitions(candidates.sparkSession)
    query_blocks, candidate_blocks = block_grid(*sizes, block_values, tasks)
    # Only the first count + 1 identical vectors can be returned; one may be the query itself.
    pruned_candidates = top_n_per_key(
        _prepare_vectors(candidates), ["vector"], ["id"], count + 1
    ).drop("place")
    query_side = _prepare_vectors(queries).withColumns(
        {"is_query": lit(True), "row": _hash_block_id(query_blocks)}
    )
    candidate_side = pruned_candidates.withColumns(
        {"is_query": lit(False), "column": _hash_block_id(candidate_blocks)}
    )

    def search(block: pa.Table) -> pa.Table:
        sides = block.filter(block["is_query"]), block.filter(
            pc.invert(block["is_query"])
        )
        if not all(map(len, sides)):
            return _RESULT_SCHEMA.empty_table()
        return _search_block(*sides, count)

    block_results = (
        query_side.withColumn("column", _explode_block_ids(candidate_blocks))
        .unionByName(candidate_side.withColumn("row", _explode_block_ids(query_blocks)))
        .withColumn("length", F.size("vector"))
        .groupBy("length", "row", "column")
        .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    top_k = top_n_per_key(block_results, ["query_id"], [desc("score"), "vec_id"], count)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def block_grid(
    query_values: int, candidate_values: int, block_values: int, tasks: int
) -> tuple[int, int]:
    """Return the number of query blocks and candidate blocks.

    Each side is replicated once per block of the other, so blocks are as large as memory allows.
    Candidates are split further only as needed to keep all `tasks` busy.
    """
    rows, columns = (
        math.ceil(n / block_values) for n in (query_values, candidate_values)
    )
    min_columns = min(
        math.ceil(tasks / rows), math.ceil(candidate_values / _MAX_BATCH_VALUES)
    )
    return rows, max(columns, min_columns)


@dataclass(frozen=True)
class Quantised:
    """Vectors and their int8 codes. Each normalised vector is within `error` of `scale * codes`."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Quantised":
        vectors = (
            pc.list_flatten(table["vector"])
            .to_numpy()
            .astype(float)
            .reshape(len(table), -1)
        )
        # Scaling by a power of two preserves cosines and keeps the squares from overflowing.
        mantissas, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        vectors = np.ldexp(vectors, -exponents)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        steps = mantissas / _CODE_LIMIT
        codes = np.rint(vectors / steps).astype(np.int8)
        errors = np.linalg.norm(vectors - steps * codes, axis=1) / norms
        scales = (steps[:, 0] / norms).astype(np.float32)
        errors = errors.astype(np.float32)
        return cls(table["id"].to_numpy(), vectors, norms, codes, scales, errors)


def cosine_bounds(
    queries: Quantised, candidates: Quantised
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on each pair's cosine similarity, computed from its codes."""
    # NumPy has no fast integer matmul, but floats represent these integers exactly.
    dtype = (
        np.float32 if queries.codes.shape[1] * _CODE_LIMIT**2 < 1 << 24 else np.float64
    )
    estimate = queries.codes.astype(dtype) @ candidates.codes.astype(dtype).T
    estimate *= queries.scales[:, None]
    estimate *= candidates.scales
    margin = np.outer(1 + queries.errors, 1 + candidates.errors) - (1 - _EPSILON)
    return estimate - margin, estimate + margin


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_rows = df.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda v: v != 0)
    )
    vectors = valid_rows.select(
        col("vec_id").cast("bigint").alias("id"), vector.alias("vector")
    )
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _count_values(df: DataFrame, extra_per_row: int = 0) -> int:
    return df.agg(F.sum(array_size("embedding") + extra_per_row)).first()[0] or 1


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(F.hash("id"), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _search_block(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Return the `count` nearest candidates for each query within one block pair.

    Only one tile of candidates is held in double precision at a time.
    """
    # Each min-heap holds (score, -id) with the worst match on top, pre-filled with sentinels.
    query_tiles = [
        (tile, [[(-math.inf, 0)] * count for _ in tile.ids])
        for tile in _iter_tiles(queries, TILE_QUERIES)
    ]
    for candidate_tile in _iter_tiles(candidates, TILE_CANDIDATES):
        for tile, heaps in query_tiles:
            _search_tile(tile, candidate_tile, heaps)
    return pa.concat_tables(_heaps_to_table(tile, heaps) for tile, heaps in query_tiles)


def _iter_tiles(table: pa.Table, size: int) -> Iterator[Quantised]:
    return (
        Quantised.of(table.slice(start, size)) for start in range(0, len(table), size)
    )


def _heaps_to_table(queries: Quantised, heaps: list[list]) -> pa.Table:
    records = [
        {"query_id": query_id, "vec_id": -negated_id, "score": score}
        for query_id, heap in zip(queries.ids.tolist(), heaps, strict=True)
        for score, negated_id in heap
        if score > -math.inf
    ]
    return pa.Table.from_pylist(records, _RESULT_SCHEMA)


def _search_tile(queries: Quantised, candidates: Quantised, heaps: list[list]) -> None:
    count = len(heaps[0])
    lower, upper = cosine_bounds(queries, candidates)
    is_self = queries.ids[:, None] == candidates.ids
    lower[is_self] = -np.inf
    thresholds = np.array([heap[0][0] for heap in heaps])
    if len(candidates.ids) >= count:
        thresholds = np.maximum(
            thresholds, np.partition(lower, -count, axis=1)[:, -count]
        )
    rows, columns = np.nonzero((upper >= thresholds[:, None]) & ~is_self)
    scores = _compute_cosines(queries, rows, candidates, columns)
    ids = candidates.ids[columns]
    order = np.lexsort((ids, -scores, rows))
    for idx in order[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < count
    ].tolist():
        heapq.heappushpop(heaps[rows[idx]], (float(scores[idx]), -int(ids[idx])))


def _compute_cosines(
    queries: Quantised, rows: np.ndarray, candidates: Quantised, columns: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of the selected pairs in double precision.

    Each dot product is summed separately, so identical vectors tie regardless of their position.
    """
    dot_products = np.empty(len(rows))
    batch_size = max(1, _MAX_BATCH_VALUES // queries.vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        terms = queries.vectors[rows[batch]] * candidates.vectors[columns[batch]]
        dot_products[batch] = terms.sum(axis=1)
    return dot_products / (queries.norms[rows] * candidates.norms[columns])
