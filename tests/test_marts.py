"""Tests for the core mart models against hand-computed values."""

import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from betaline.ingest.universe import standard_sectors
from betaline.marts.bars import stage_bars, deduplicate_bars, deduplicate_closes
from betaline.marts.returns import compute_simple_returns
from betaline.marts.risk_reward import build_risk_reward_mart
from betaline.marts.volatility import (
    with_rolling_beta,
    latest_betas,
    compute_rolling_betas,
    build_volatility_mart,
)
from betaline.operators.ranking import first_per_key
from betaline.plans.inputs import InputTables
from tests.support import assert_same_rows, day, make_df, collect_sorted_rows, series

DUPLICATE_KEY_ROWS = [
    ("xlk", day(0), 1.0, 10.0, 1.0, 1.0, 5),
    ("XLK", day(0), 1.0, 10.0, 1.0, 1.0, 5),
    ("XLK", day(0), 9.0, 10.0, 9.0, 9.0, None),
    ("XLK", day(0), 7.0, math.inf, 7.0, 7.0, 7),
    (None, day(0), 1.0, 1.0, 1.0, 1.0, 1),
    ("XLK", None, 1.0, 1.0, 1.0, 1.0, 1),
]


def test_staging_drops_exact_duplicates_but_keeps_key_conflicts_for_quality_checks():
    keys = collect_sorted_rows(
        stage_bars(make_df("market_data", DUPLICATE_KEY_ROWS)), "pk_symbol_date"
    )
    assert keys == [(None,)] + [("XLK|2024-01-01",)] * 3


def test_deduplication_keeps_row_with_highest_finite_close():
    bars_df = deduplicate_bars(make_df("market_data", DUPLICATE_KEY_ROWS))
    assert collect_sorted_rows(bars_df) == [("XLK", day(0), 1.0, 1.0, 1.0, 10.0, 5)]
    assert collect_sorted_rows(deduplicate_bars(bars_df)) == collect_sorted_rows(
        bars_df
    )
    assert collect_sorted_rows(
        deduplicate_closes(make_df("market_data", DUPLICATE_KEY_ROWS))
    ) == [("XLK", day(0), 10.0)]


def test_return_is_dropped_after_null_close_and_null_after_zero_close():
    returns_df = compute_simple_returns(
        series("close", A=[10.0, None, 10.0, 0.0, 5.0, 10.0])
    )
    assert collect_sorted_rows(returns_df, "date", "daily_return") == [
        (day(1), None),
        (day(3), -1.0),
        (day(4), None),
        (day(5), 1.0),
    ]


def test_volatility_mart_matches_hand_computed_values(spark):
    closes_df = series(
        "close", SPY=[100.0, 110.0, 99.0], XLK=[50.0, 60.0, 45.0, 1.0], ZZZ=[1.0, 2.0]
    )
    first_row, second_row, unknown_sector_row = collect_sorted_rows(
        build_volatility_mart(
            compute_simple_returns(closes_df), standard_sectors(spark)
        )
    )
    assert first_row == ("XLK", "Technology", day(1), None, None, 0.0, 0.0)
    assert second_row[:3] == ("XLK", "Technology", day(2))
    assert second_row[3:] == pytest.approx((0.045, 0.02, 2.25, 0.77175))
    assert unknown_sector_row == ("ZZZ", None, day(1), None, None, 0.0, None)


def test_beta_scales_with_fund_returns():
    rng = random.Random(0)
    market_returns = [rng.gauss(0, 0.01) for _ in range(120)]
    returns_df = series(
        "daily_return",
        SPY=market_returns,
        SAME=market_returns,
        SHORT=[-3 * m for m in market_returns],
    )
    betas_df = compute_rolling_betas(returns_df).filter(col("date") > day(0))
    assert collect_sorted_rows(
        betas_df.select("symbol", F.round("rolling_beta", 9)).distinct()
    ) == [
        ("SAME", 1.0),
        ("SHORT", -3.0),
    ]


def test_rolling_beta_window_spans_91_rows():
    market_returns = [0.0] * 5 + [0.01] + [0.0] * 100
    betas_df = compute_rolling_betas(
        series("daily_return", SPY=market_returns, A=[2 * m for m in market_returns])
    )
    expected = [0.0] * 5 + [2.0] * 91 + [0.0] * 10
    assert [
        beta for _, beta in collect_sorted_rows(betas_df, "date", "rolling_beta")
    ] == pytest.approx(expected)


def test_null_return_is_included_in_row_count_but_excluded_from_sums():
    returns_df = series("daily_return", SPY=[0.1, 0.2, 0.3], A=[None, 0.4, 0.9])
    covariance_numerator = 0.08 + 0.27 - 0.6 * 1.3 / 3
    variance_numerator = 0.14 - 0.36 / 3
    betas = [
        beta
        for _, beta in collect_sorted_rows(
            compute_rolling_betas(returns_df), "date", "rolling_beta"
        )
    ]
    assert betas == [
        None,
        pytest.approx(4.0),
        pytest.approx(covariance_numerator / variance_numerator),
    ]


def test_beta_fast_paths_match_full_rolling_computation(spark, awkward_market):
    closes_df = InputTables(spark, awkward_market).closes()
    settings = {"benchmark": "MESSY", "window": 17}
    betas_df = compute_rolling_betas(compute_simple_returns(closes_df), **settings)
    latest_df = first_per_key(betas_df, ["symbol"], [desc("date")])
    assert_same_rows(latest_betas(closes_df, **settings).drop("needs_from"), latest_df)
    closes_with_beta_df = with_rolling_beta(closes_df, **settings)
    assert_same_rows(
        closes_with_beta_df,
        closes_df.join(betas_df, ["symbol", "date"], "left").select(
            *closes_with_beta_df.columns
        ),
    )


def test_risk_reward_quadrant_classification_and_boundaries(spark):
    cases = {
        "SPY": (90.0, None, "S&P 500 Benchmark", 1.0, "Benchmark"),
        "XLK": (105.0, 0.99, "Technology", 0.99, "Safety (Buy)"),
        "A": (105.0, 1.0, "A", 1.0, "Momentum (Ride)"),
        "B": (100.0, 1.0, "B", 1.0, "Toxic (Sell)"),
        "C": (100.0, 0.5, "C", 0.5, "Stagnant (Avoid)"),
        "D": (None, 1.5, "D", 1.5, "Stagnant (Avoid)"),
        "E": (105.0, None, "E", 0.0, "Safety (Buy)"),
    }
    bars = [(symbol, day(0), 100.0, None) for symbol in cases]
    bars += [(symbol, day(1), *case[:2]) for symbol, case in cases.items()]
    closes_with_beta_df = make_df(
        "symbol string, date date, close double, rolling_beta double", bars
    )
    mart_df = build_risk_reward_mart(
        closes_with_beta_df, standard_sectors(spark), lag=1
    )
    actual = collect_sorted_rows(
        mart_df, "symbol", "sector_name", "avg_risk_beta", "investment_type"
    )
    assert actual == sorted((symbol, *case[2:]) for symbol, case in cases.items())
