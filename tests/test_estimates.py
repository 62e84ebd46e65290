"""Tests for the defining properties of regressions and sketches that have no SQL reference."""

import math

import numpy as np
import pytest

from betaline.history.macro import factor_betas
from betaline.history.queries import macro_factor_betas
from betaline.insights.queries import beta_quantiles_approx
from betaline.quality.feed import estimate_distinct_keys
from betaline.quality.queries import distinct_keys_approx
from betaline.risk.queries import robust_beta
from betaline.risk.robust import fit_huber_regression
from tests.support import (
    day,
    run_reference_sql,
    make_df,
    moment,
    collect_sorted_rows,
    series,
)


def huber_slope_gradient(x, y, slope):
    """Return the negative slope gradient of the Huber loss, bisecting for the optimal intercept."""
    low = (y - slope * x).min()
    high = (y - slope * x).max()
    for _ in range(200):
        intercept = (low + high) / 2
        clipped_residuals = np.clip(y - slope * x - intercept, -0.02, 0.02)
        low, high = (
            (intercept, high) if clipped_residuals.sum() > 0 else (low, intercept)
        )
    return clipped_residuals @ x


@pytest.mark.parametrize("noise", [0.0, 0.003, 0.5, 20.0])
def test_huber_regression_converges_with_extreme_residuals(noise):
    rng = np.random.default_rng(0)
    x = rng.normal(0, 0.01, 200)
    y = 1.3 * x + noise * rng.standard_t(2, 200)
    y[:2] = 9.0, -0.9
    assert huber_slope_gradient(
        x, y, fit_huber_regression(x, y, 0.02)[1]
    ) == pytest.approx(0, abs=1e-10)


@pytest.mark.parametrize("fuel_per_rate", [0.0, 3.0])
def test_factor_betas_are_null_for_constant_or_collinear_factors(fuel_per_rate):
    rng = np.random.default_rng(0)
    closes_df = series(
        "close", SPY=rng.uniform(40, 50, 100), A=rng.uniform(40, 50, 100)
    )
    releases = [
        (indicator, day(day_offset), day(day_offset), value)
        for day_offset, rate in enumerate(rng.uniform(1, 5, 100))
        for indicator, value in (
            ("short_rate", rate),
            ("fuel_index", 7 + fuel_per_rate * rate),
        )
    ]
    betas_df = factor_betas(closes_df, make_df("macro_releases", releases))
    assert collect_sorted_rows(betas_df) == [("A", 99, None, None, None, None)]


def test_approx_distinct_counts_are_within_five_percent(spark, market):
    accepted = run_reference_sql("accepted_rows", market).to_pandas()
    expected, cumulative_keys = [], set()
    for fetch_date, batch in accepted.groupby(accepted.fetched_at.dt.date):
        batch_keys = set(zip(batch.symbol, batch.date))
        cumulative_keys |= batch_keys
        counts = (batch.symbol.nunique(), len(batch_keys), len(cumulative_keys))
        expected.append(
            (
                fetch_date,
                len(batch),
                *(pytest.approx(n, rel=0.05, abs=2) for n in counts),
            )
        )
    assert collect_sorted_rows(distinct_keys_approx(spark, market)) == expected


def test_approx_distinct_counts_ignore_duplicates_and_row_order():
    schema = "fetched_at timestamp_ntz, symbol string, date date"
    bars = [(moment("02:30"), f"F{i}", day(i % 9)) for i in range(9000)]
    unique_df = make_df(schema, bars).coalesce(1)
    duplicated_df = make_df(schema, bars[::-1] * 2).repartition(3)
    fetch_date, row_count, *estimates = estimate_distinct_keys(unique_df).first()
    assert collect_sorted_rows(estimate_distinct_keys(duplicated_df)) == [
        (fetch_date, 2 * row_count, *estimates)
    ]
