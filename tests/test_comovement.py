"""Tests comparing the co-movement jobs with references computed from full matrices."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from betaline.comovement import neighbours
from betaline.comovement.cells import assign_similarity_blocks
from betaline.comovement.factors import common_factors
from betaline.comovement.neighbours import closest_peers, correlation_clusters
from betaline.comovement.parity import parity_weights
from betaline.comovement.twins import find_correlated_pairs_lsh
from betaline.comovement.vectors import quarter_vectors
from betaline.operators.tiles import BLOCK, MEETS, map_tiles
from betaline.session import materialize
from tests.support import (
    LARGE_DATA_CONF,
    configured,
    run_reference_sql,
    collect_sorted_rows,
    series,
)


def simulate_returns(num_funds, seed=0):
    """Simulate a quarter of returns: a third of funds are identical and 20 form a correlation chain."""
    rng = np.random.default_rng(seed)
    sector_returns = rng.normal(0, 0.01, (4, 60))
    noise = rng.normal(0, 1, (num_funds, 60)) * rng.uniform(
        0.002, 0.008, (num_funds, 1)
    )
    returns = (
        sector_returns[rng.integers(4, size=num_funds)]
        * rng.choice([1, 1, 2, -1], (num_funds, 1))
        + noise
    )
    returns[::3] = returns[0]
    shocks = rng.normal(0, 0.01, (60, 60))
    returns[1:60:3] = [shocks[start : start + 20].mean(axis=0) for start in range(20)]
    return pd.DataFrame(returns.T, columns=[f"F{i:04d}" for i in range(num_funds)])


def build_quarter_vectors(returns):
    returns_by_symbol = {symbol: returns[symbol] for symbol in returns}
    return materialize(
        quarter_vectors(
            series("daily_return", SPY=[0.0] * len(returns), **returns_by_symbol)
        )
    )


def load_quarterly_returns_and_results(data_dir, result_df):
    """Yield each quarter's eligible returns, pivoted by date and symbol, with its result rows."""
    returns_by_quarter = dict(
        list(
            run_reference_sql("quarter_returns", data_dir)
            .to_pandas()
            .groupby("quarter_start")
        )
    )
    results_by_quarter = dict(list(result_df.toPandas().groupby("quarter_start")))
    assert returns_by_quarter and returns_by_quarter.keys() == results_by_quarter.keys()
    for quarter, returns in returns_by_quarter.items():
        yield returns.pivot(
            index="date", columns="symbol", values="daily_return"
        ), results_by_quarter[quarter]


def assert_principal_components(returns, result):
    correlations = returns.corr().to_numpy()
    eigenvalues = np.linalg.eigvalsh(correlations)[::-1][:3]
    pivoted = result.pivot(index="symbol", columns="factor")
    loadings = pivoted.loading.to_numpy()
    assert list(pivoted.index) == list(returns.columns)
    np.testing.assert_allclose(
        pivoted.explained_share - eigenvalues / len(pivoted), 0, atol=1e-9
    )
    np.testing.assert_allclose(
        correlations @ loadings, loadings * eigenvalues, atol=1e-7
    )
    np.testing.assert_allclose(
        loadings.T @ loadings, np.eye(len(eigenvalues)), atol=1e-7
    )
    assert (loadings.sum(axis=0) >= -1e-9).all()


def assert_risk_parity(returns, result):
    result = result.sort_values("symbol")
    covariances = 0.9 * returns.cov().to_numpy() + 0.1 * np.diag(returns.var())
    weights = result.parity_weight.to_numpy()
    risk_contributions = weights * (covariances @ weights)
    assert list(result.symbol) == list(returns.columns)
    assert (weights > 0).all() and weights.sum() == pytest.approx(1)
    np.testing.assert_allclose(risk_contributions, risk_contributions.mean(), rtol=1e-7)
    np.testing.assert_allclose(result.daily_volatility, returns.std())


@pytest.fixture(scope="module")
def crowd():
    returns = simulate_returns(700)
    return returns, build_quarter_vectors(returns)


@pytest.mark.parametrize("block_size", [90, 1000])
def test_closest_peers_are_exact_and_break_ties_by_symbol(crowd, block_size):
    returns, vectors_df = crowd
    correlations = returns.corr().round(11)
    expected = [
        (symbol, rank, peer)
        for symbol in returns
        for rank, peer in enumerate(
            correlations[symbol].drop(symbol).nlargest(5).index, 1
        )
    ]
    peers_df = closest_peers(vectors_df, block_size=block_size)
    assert collect_sorted_rows(peers_df, "symbol", "place", "peer") == expected


@pytest.mark.parametrize("block_size", [90, 1000])
def test_clusters_are_transitive_across_tiles(crowd, block_size):
    returns, vectors_df = crowd
    reachability = adjacency = returns.corr().to_numpy() >= 0.9
    for _ in range(10):
        reachability = reachability.astype(float) @ reachability > 0
    clusters = returns.columns[reachability.argmax(axis=1)]
    expected = list(
        zip(
            returns.columns,
            clusters,
            reachability.sum(axis=1),
            adjacency.sum(axis=1) - 1,
        )
    )
    assert (reachability != adjacency).any()
    clusters_df = correlation_clusters(vectors_df, block_size=block_size)
    assert collect_sorted_rows(clusters_df.drop("quarter_start")) == expected


@pytest.mark.parametrize(
    ("job", "copies_needed"), [(closest_peers, 6), (correlation_clusters, 1)]
)
def test_duplicate_vectors_are_pruned_before_tiling(
    crowd, monkeypatch, job, copies_needed
):
    returns, vectors_df = crowd
    input_row_counts = []

    def map_tiles_spy(blocked_df, *args):
        input_row_counts.append(blocked_df.count())
        return map_tiles(blocked_df, *args)

    monkeypatch.setattr(neighbours, "map_tiles", map_tiles_spy)
    assert job(vectors_df).select("symbol").distinct().count() == len(returns.columns)
    assert input_row_counts == [len(returns.T.drop_duplicates()) - 1 + copies_needed]


def test_similarity_blocking_prunes_most_pairs_without_false_negatives(crowd):
    returns, vectors_df = crowd
    assignments = collect_sorted_rows(
        assign_similarity_blocks(vectors_df, 0.9, 90), "symbol", BLOCK, MEETS
    )
    is_candidate = np.array(
        [
            np.isin([block for _, block, _ in assignments], candidate_blocks)
            for _, _, candidate_blocks in assignments
        ]
    )
    is_compared = is_candidate & is_candidate.T
    assert (
        is_compared[returns.corr().to_numpy() >= 0.9].all() and is_compared.mean() < 0.5
    )


@pytest.mark.parametrize("bucket_size, block_size", [(8, 60), (1000, 1000)])
def test_lsh_has_high_recall_and_no_duplicate_pairs(crowd, bucket_size, block_size):
    returns, vectors_df = crowd
    correlations = returns.corr().stack()
    expected = {
        (a, b): value
        for (a, b), value in correlations[correlations >= 0.9].items()
        if a < b
    }
    rows = find_correlated_pairs_lsh(
        vectors_df, bucket_size=bucket_size, block_size=block_size
    ).collect()
    actual = {(row.symbol_a, row.symbol_b): row.correlation for row in rows}
    assert len(actual) == len(rows)
    np.testing.assert_allclose(
        list(actual.values()), [expected[pair] for pair in actual]
    )
    assert (
        np.mean([pair in actual for pair, value in expected.items() if value < 0.92])
        >= 0.9
    )


def test_pca_and_risk_parity_with_more_funds_than_sessions_across_partitions():
    returns = simulate_returns(150)
    with configured(LARGE_DATA_CONF):
        vectors_df = build_quarter_vectors(returns)
        assert_principal_components(returns, common_factors(vectors_df).toPandas())
        assert_risk_parity(
            returns, parity_weights(vectors_df, guess_from=40).toPandas()
        )


@pytest.mark.parametrize("signs", [[1], [1, -1], [1, 2, 3, -1]])
def test_pca_and_risk_parity_with_collinear_returns(signs):
    base_returns = np.random.default_rng(0).normal(0, 0.01, 60)
    returns = pd.DataFrame(
        {f"F{i}": multiplier * base_returns for i, multiplier in enumerate(signs)}
    )
    vectors_df = build_quarter_vectors(returns)
    assert_principal_components(returns, common_factors(vectors_df).toPandas())
    assert_risk_parity(returns, parity_weights(vectors_df).toPandas())
