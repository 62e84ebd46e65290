"""Tests for forecaster guarantees and out-of-sample accuracy."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, datediff, lit

from betaline.forecasting import queries
from betaline.forecasting.evaluation import backtest_forecaster
from betaline.forecasting.training import normal_quantile, training_set
from betaline.forecasting.trend import walk_forward_errors
from tests.support import day, make_df, collect_sorted_rows, series

FORECAST_COLUMNS = ["lower_bound", "forecast", "upper_bound"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_holdout_accuracy_is_comparable_to_naive_baseline(spark, data_root, scale):
    backtest = queries.beta_forecast_backtest(spark, str(data_root / scale)).toPandas()
    error, naive_error = (
        (backtest[c] - backtest.actual_beta).abs() for c in ("forecast", "last_beta")
    )
    assert len(backtest) >= 500
    assert error.median() <= 0.005 + 1.25 * naive_error.median()
    assert (
        backtest.actual_beta.between(backtest.lower_bound, backtest.upper_bound).mean()
        >= 0.85
    )
    assert (backtest.upper_bound - backtest.lower_bound).median() <= 1.5


def test_prediction_intervals_have_nominal_coverage_on_random_walks():
    walks = np.random.default_rng(0).normal(0, 0.02, (150, 500)).cumsum(axis=1)
    betas_df = series("rolling_beta", **{f"F{i}": walk for i, walk in enumerate(walks)})
    day_offset = datediff("date", lit(day(0)))
    weekday_betas_df = betas_df.withColumn(
        "date", date_add("date", (day_offset / 5).cast("int") * 2)
    )
    backtest = backtest_forecaster(weekday_betas_df).toPandas()
    assert (
        0.92
        <= backtest.actual_beta.between(
            backtest.lower_bound, backtest.upper_bound
        ).mean()
        <= 0.98
    )


def test_backtest_has_no_lookahead_bias():
    history = np.random.default_rng(0).normal(1, 0.1, 100).tolist()
    backtest_df = backtest_forecaster(
        series("rolling_beta", A=history + [1.0] * 30, B=history + [9.0] * 30)
    )
    a, b = (
        collect_sorted_rows(
            backtest_df.where(col("symbol") == s), "date", *FORECAST_COLUMNS
        )
        for s in "AB"
    )
    assert a == b and len(a) == 30


def test_training_lookback_is_730_days_inclusive():
    dates = collect_sorted_rows(
        training_set(series("rolling_beta", A=[1.0] * 800), day(750)), "date"
    )
    assert (dates[0], dates[-1]) == ((day(20),), (day(750),))


def test_normal_quantile_returns_z_score_and_rejects_invalid_level():
    assert normal_quantile(0.95) == 1.959964
    with pytest.raises(ValueError):
        normal_quantile(95)


def test_walk_forward_errors_match_independent_fits_with_date_gaps():
    rng = np.random.default_rng(6)
    day_offsets = np.cumsum(rng.choice([1, 2, 3, 100], 400, p=[0.7, 0.15, 0.14, 0.01]))
    betas = rng.normal(1, 0.3, len(day_offsets))
    expected = []
    months = [day(offset).replace(day=1) for offset in day_offsets]
    for window in (90, 365, 730):
        errors = []
        for origin in range(len(day_offsets) - 30):
            train_indices = np.flatnonzero(
                (day_offsets >= day_offsets[origin] - window)
                & (day_offsets <= day_offsets[origin])
            )
            if months[origin] != months[origin + 1] and len(train_indices) >= 3:
                predicted = np.polyval(
                    np.polyfit(train_indices, betas[train_indices], 1), origin + 30
                )
                errors.append(
                    np.abs(np.array([predicted, betas[origin]]) - betas[origin + 30])
                )
        expected.append(
            ("A", window, len(errors), *map(pytest.approx, np.mean(errors, axis=0)))
        )
    observations = [
        ("A", day(offset), beta)
        for offset, beta in zip(day_offsets, betas, strict=True)
    ]
    betas_df = make_df(
        "symbol string, date date, rolling_beta double",
        [("A", day(0), None), *observations],
    )
    assert collect_sorted_rows(walk_forward_errors(betas_df)) == expected
