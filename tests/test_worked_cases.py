"""Small test cases with hand-computed expected values, independent of the reference SQL."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from betaline.comovement.diversification import index_diversification
from betaline.comovement.vectors import quarter_vectors
from betaline.history import actions
from betaline.insights import concentration, quadrants, sectors
from betaline.insights.spells import find_regime_episodes
from betaline.market import MOMENTUM, SAFETY
from betaline.risk import betas, reliance, tails
from tests.support import day, make_df, collect_sorted_rows, series

JANUARY, FEBRUARY, MARCH = (datetime.date(2024, month, 1) for month in (1, 2, 3))
ALTERNATING_RETURNS = np.array([0.01, -0.01] * 50)


def assert_rows(result_df, columns, *expected):
    def approx_if_float(value):
        return pytest.approx(value, abs=1e-7) if isinstance(value, float) else value

    assert collect_sorted_rows(result_df, *columns.split()) == [
        tuple(map(approx_if_float, row)) for row in expected
    ]


def impacts(*rows):
    schema = "symbol string, date date, sector_name string, approx_weight_pct double"
    df = make_df(f"{schema}, rolling_beta double", rows)
    return df.withColumn(
        "weighted_impact", expr("rolling_beta * approx_weight_pct / 100")
    )


def pairs(market_returns, fund_returns):
    rows = [
        ("A", day(offset), market, fund)
        for offset, (market, fund) in enumerate(
            zip(market_returns, fund_returns, strict=True)
        )
    ]
    return make_df(
        "symbol string, date date, market_return double, fund_return double", rows
    )


@pytest.fixture
def one_day():
    funds = [("A", "Tech", 20, 2), ("B", "Tech", 20, 1), ("C", None, 60, 0.5)]
    funds.append(("D", "Oil", 100, 0.1))
    return impacts(*((symbol, day(0), *rest) for symbol, *rest in funds))


def test_top_contributor_shares_are_relative_to_daily_total(one_day):
    contributors_df = concentration.top_contributors(one_day, 2)
    assert_rows(
        contributors_df, "place symbol impact_share", (1, "A", 0.4), (2, "C", 0.3)
    )


def test_sector_influence_reports_weight_and_impact_shares(one_day):
    assert_rows(
        concentration.sector_influence(one_day),
        "sector_name sector_beta weight_share impact_share",
        ("Oil", 0.1, 0.5, 0.1),
        ("Tech", 1.5, 0.2, 0.6),
        ("Unclassified", 0.5, 0.3, 0.3),
    )


def test_effective_fund_counts(one_day):
    counts_df = concentration.effective_fund_counts(one_day)
    columns = "effective_by_impact effective_by_weight top3_impact_share"
    assert_rows(counts_df, columns, (1 / 0.3, 1 / 0.36, 0.9))


def test_high_beta_episode_ends_when_beta_drops_below_threshold():
    episodes_df = concentration.find_high_beta_episodes(
        series("rolling_beta", A=[3, 7, 1, 3], B=[1, 1, 1, 1])
    )
    columns = "symbol start_date sessions peak_ratio is_open"
    assert_rows(
        episodes_df, columns, ("A", day(0), 2, 1.75, False), ("A", day(3), 1, 1.5, True)
    )


def test_monthly_sector_betas_average_rows_and_compare_only_adjacent_months():
    daily_betas = [("A", 0, 1), ("A", 1, 2), ("B", 0, 6), ("A", 40, 4), ("A", 99, 9)]
    monthly_df = sectors.monthly_sector_betas(
        impacts(
            *(
                (symbol, day(offset), "Tech", 1, beta)
                for symbol, offset, beta in daily_betas
            )
        )
    )
    columns = "mean_beta symbols beta_change"
    assert_rows(monthly_df, columns, (3.0, 2, None), (4.0, 1, 1.0), (9.0, 1, None))


def test_sector_index_weights_only_funds_with_returns():
    weights_df = make_df("sector_metadata", [("A", "Tech", 3.0), ("B", "Tech", 1.0)])
    returns_df = sectors.sector_returns(
        series("daily_return", A=[0.1, -0.5], B=[0.5, None]), weights_df
    )
    assert_rows(
        sectors.with_index_level(returns_df),
        "members index_level",
        (1, 60.0),
        (2, 120.0),
    )


def test_sector_covariances_use_only_overlapping_dates():
    returns_df = series("sector_return", A=[1, 2, 3, 10], B=[6, 4, 2])
    returns_df = returns_df.withColumnRenamed("symbol", "sector_name")
    covariances_df = sectors.yearly_sector_covariances(returns_df).filter(
        "sector_b = 'B'"
    )
    columns = "sector_a sessions covariance correlation"
    assert_rows(covariances_df, columns, ("A", 3, -2.0, -1.0), ("B", 3, 4.0, 1.0))


def test_regime_episodes_treat_zero_spread_as_defensive_and_skip_nulls():
    spreads_df = series("sentiment_spread", X=[1, None, 3, 0, -2])
    episodes_df = find_regime_episodes(
        spreads_df.withColumn("tech_bubble_ratio", lit(1))
    )
    columns = "regime sessions mean_spread is_current"
    assert_rows(
        episodes_df, columns, ("defensive", 2, -1.0, True), ("offensive", 2, 2.0, False)
    )


def test_transition_probabilities_are_normalized_per_source_quadrant():
    quadrant_history = enumerate([SAFETY, SAFETY, SAFETY, MOMENTUM, SAFETY])
    rows = [("A", day(offset), quadrant) for offset, quadrant in quadrant_history]
    points_df = make_df("symbol string, date date, investment_type string", rows)
    assert_rows(
        quadrants.transition_matrix(points_df),
        "from_type to_type probability",
        (MOMENTUM, SAFETY, 1.0),
        (SAFETY, MOMENTUM, 1 / 3),
        (SAFETY, SAFETY, 2 / 3),
    )


def test_forward_returns_by_quadrant():
    closes_df = series("close", A=[1] * 90 + [100, 110, 99, 198]).withColumn(
        "rolling_beta", lit(2)
    )
    columns = "investment_type observations mean_return_pct median_return_pct hit_rate"
    result_df = quadrants.forward_returns_by_quadrant(closes_df, bars_ahead=1)
    assert_rows(result_df, columns, (MOMENTUM, 3, 100 / 3, 10.0, 2 / 3))


def test_efficient_frontier_keeps_ties_and_drops_weakly_dominated_points():
    points = {"A": (1, 5), "TWIN": (1, 5), "B": (3, 9), "C": (0, -1)}
    points |= {"RISKIER": (2, 5), "POORER": (1, 4)}
    schema = "date date, symbol string, avg_risk_beta double, total_return_pct double"
    rows = [(day(0), symbol, *point, "") for symbol, point in points.items()]
    frontier_df = quadrants.efficient_points(
        make_df(f"{schema}, investment_type string", rows)
    )
    assert_rows(frontier_df, "symbol", ("A",), ("B",), ("C",), ("TWIN",))


def test_beta_for_each_lookback_is_null_until_window_is_full():
    result_df = betas.compute_betas_by_window(
        pairs([0, 1, 2], [0, 1, 4]), lookbacks=(1, 2)
    )
    assert_rows(result_df, "beta_1 beta_2", (None, None), (1.0, None), (3.0, 2.0))


def test_up_and_down_betas_ignore_flat_days():
    result_df = betas.compute_betas_by_direction(
        pairs([1, 2, 0, -1, -3], [1, 2, 9, -3, -9]), min_days=2
    )
    assert_rows(result_df, "up_days up_beta down_beta", (2, 1.0, 3.0))


def test_ewma_beta_and_volatility():
    result_df = betas.compute_ewma_betas(pairs([1, 1], [1, 4]), decay=0.5)
    assert_rows(
        result_df,
        "ewma_beta ewma_volatility",
        (1.0, 252**0.5),
        (3.0, (252 * 11) ** 0.5),
    )


def test_risk_decomposes_into_systematic_and_idiosyncratic_components():
    market_returns = np.array([1, 1, -1, -1])
    residuals = np.array([1, -1, 1, -1])
    result_df = betas.decompose_risk(
        pairs(market_returns * 1.0, 3.0 * market_returns + 4 * residuals + 1), window=4
    )
    scale = (252 * 4 / 3) ** 0.5
    columns = "volatility own_volatility market_share alpha"
    assert_rows(result_df, columns, (5 * scale, 4 * scale, 0.36, 252.0))


def test_spike_z_score_uses_preceding_returns_as_baseline():
    returns_df = series(
        "daily_return", A=[1, 2, 3, 7], EDGE=[1, 2, 3, 6], SPY=[1, 2, 3, -4]
    )
    spikes_df = tails.find_return_spikes(returns_df, baseline=3)
    assert_rows(
        spikes_df, "symbol z_score market_wide", ("A", 5.0, True), ("SPY", -6.0, True)
    )


def test_value_at_risk_excludes_current_day():
    result_df = tails.compute_historical_value_at_risk(
        series("daily_return", A=[-4, 1, -2, 3, -3, -2]), 4, 2
    )
    columns = "date value_at_risk expected_shortfall breached"
    assert_rows(result_df, columns, (day(4), 2.0, 3.0, True), (day(5), 2.0, 2.5, False))


def test_kupiec_flags_value_at_risk_as_too_low_when_breached_daily():
    result_df = reliance.run_kupiec_test(
        series("daily_return", A=range(0, -8, -1)), history=3, tail=1
    )
    assert_rows(
        result_df,
        "days breaches statistic verdict",
        (5, 5, 10 * math.log(4), "too_low"),
    )


def test_max_drawdown_reports_peak_trough_and_recovery_dates():
    drawdowns_df = tails.compute_max_drawdowns(
        series("close", A=[10, 8, 20, 15, 10, 19, 20], UP=[1, 2])
    )
    columns = "symbol max_drawdown peak_date trough_date recovery_date"
    assert_rows(
        drawdowns_df,
        columns,
        ("A", 0.5, day(2), day(4), day(6)),
        ("UP", 0.0, None, None, None),
    )


def test_beta_hedge_removes_all_market_risk_in_partial_year():
    hedges_df = reliance.compute_hedge_effectiveness(
        series("daily_return", SPY=ALTERNATING_RETURNS, A=2 * ALTERNATING_RETURNS)
    )
    assert_rows(hedges_df, "days removed_by_beta removed_one_for_one", (9, 1.0, 0.75))


def test_stress_returns_report_shortfall_against_beta_implied_return():
    returns_df = series(
        "daily_return",
        SPY=[*ALTERNATING_RETURNS, -0.1],
        A=[*(2 * ALTERNATING_RETURNS), -0.3],
    )
    stress_df = reliance.compute_stress_returns(returns_df, worst_share=0.005)
    assert_rows(stress_df, "stress_days implied_return shortfall", (1, -0.2, -0.1))


def test_splits_and_dividends_are_not_counted_as_losses():
    closes_df = series("close", A=[100, 98, 49, 49 * math.e])
    action_rows = [(1, "a", day(2), "split", 3.0), (2, "A", day(2), "SPLIT", 2.0)]
    action_rows.append((3, "A", day(1), "dividend", 2.0))
    actions_df = make_df("corporate_actions", action_rows)
    adjusted_df = actions.adjust_for_splits(closes_df, actions_df).filter(
        col("date") < day(3)
    )
    assert_rows(
        adjusted_df, "split_factor close", (1.0, 49.0), (2.0, 49.0), (2.0, 50.0)
    )
    log_returns_df = actions.adjusted_log_returns(closes_df, actions_df)
    assert_rows(log_returns_df, "daily_return", (math.log(0.98),), (0.0,), (1.0,))
    total_returns_df = actions.returns_with_dividends(closes_df, actions_df)
    assert_rows(
        total_returns_df, "dividends growth", (0.0, 1.0), (0.0, math.e), (1.0, 1.0)
    )


def test_two_uncorrelated_equal_risk_funds_count_as_two_independent_bets():
    returns_df = series(
        "daily_return", SPY=[0.0] * 60, A=[1, -1] * 30, B=[2, 2, -2, -2] * 15
    )
    weights_df = make_df("sector_metadata", [("A", "x", 2.0), ("B", "x", 1.0)])
    result_df = index_diversification(quarter_vectors(returns_df), weights_df)
    assert_rows(result_df, "funds independent_bets", (2, 2.0))
