import math

import numpy as np
import pyarrow as pa
import pytest

from betaline.llm import neighbours
from betaline.llm.definitions import NEAREST_EMBEDDINGS_SQL
from betaline.llm.neighbours import (
    Quantised,
    block_grid,
    cosine_bounds,
    nearest_neighbours,
)
from betaline.llm.queries import nearest_embeddings
from tests.llm.support import run_duckdb_query, with_extra_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_similarity_matrix(vectors):
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    return (vectors[:, None] * vectors).sum(axis=2) / np.outer(norms, norms)


@pytest.mark.parametrize("length", [1, 3, 64, 1500])
def test_cosine_bounds_are_valid_and_tight(length):
    rng = np.random.default_rng(length)
    vectors = rng.normal(size=(100, length)) * 10.0 ** rng.integers(-20, 20, (100, 1))
    quantised = Quantised.of(pa.table({"id": range(100), "vector": vectors.tolist()}))
    lower, upper = cosine_bounds(quantised, quantised)
    assert quantised.codes.dtype == np.int8
    assert (lower <= cosine_similarity_matrix(vectors)).all() and (
        cosine_similarity_matrix(vectors) <= upper
    ).all()
    assert (upper - lower).max() < 0.05


def test_tiled_search_matches_brute_force_with_exact_and_near_duplicates(monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 7)
    monkeypatch.setattr(neighbours, "TILE_CANDIDATES", 16)
    vectors = np.random.default_rng(0).normal(size=(450, 16))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + vectors[1::3] / 1000
    vectors_df = make_df(VECTORS_SCHEMA, enumerate(vectors.tolist()))
    actual = collect_sorted_rows(
        nearest_neighbours(
            vectors_df.filter("vec_id % 4 = 0"), vectors_df, block_values=16 * 60
        )
    )
    similarities = cosine_similarity_matrix(vectors) - 9 * np.eye(len(vectors))
    assert actual == [
        (
            query_id,
            rank,
            neighbour_id,
            pytest.approx(similarities[query_id, neighbour_id], abs=1e-15),
        )
        for query_id in range(0, len(vectors), 4)
        for rank, neighbour_id in enumerate(
            np.argsort(-similarities[query_id], kind="stable")[:5], 1
        )
    ]


def test_block_size_scales_with_input_up_to_limit():
    million = 1 << 20
    assert block_grid(1, 1, 8 * million, tasks=200) == (1, 1)
    assert block_grid(million, 50 * million, 8 * million, tasks=200) == (1, 50)
    assert block_grid(10 * million, 500 * million, 8 * million, tasks=200) == (2, 100)
    assert block_grid(160 * million, 8000 * million, 8 * million, tasks=200) == (
        20,
        1000,
    )


def test_handles_invalid_vectors_mixed_dimensions_and_duplicate_or_null_ids():
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 0.0]),
        (1, [1e300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    vectors_df = make_df(
        VECTORS_SCHEMA,
        [*valid_rows, (3, [1.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, 4)],
    )
    vectors_df = with_extra_columns(vectors_df, "id", "vector", "row", "place", "score")
    assert collect_sorted_rows(nearest_neighbours(vectors_df, vectors_df)) == [
        (0, 1, 1, 1.0),
        (0, 2, 2, -1.0),
        (1, 1, 0, 1.0),
        (1, 2, 2, -1.0),
        (2, 1, 0, -1.0),
        (2, 2, 1, -1.0),
    ]


def test_empty_queries_or_candidates_return_no_rows():
    vectors_df = make_df(VECTORS_SCHEMA, [(0, [1.0]), (1, [2.0])])
    empty_df = make_df(VECTORS_SCHEMA)
    assert (
        nearest_neighbours(vectors_df, empty_df).isEmpty()
        and nearest_neighbours(empty_df, vectors_df).isEmpty()
    )


def test_query_matches_reference_sql(spark, sample_market):
    expected = run_duckdb_query(NEAREST_EMBEDDINGS_SQL, sample_market)
    assert_same_rows(nearest_embeddings(spark, sample_market), expected)
