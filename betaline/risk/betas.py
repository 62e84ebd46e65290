"""Alternative beta estimates and risk decomposition. All take non-null fund/market return pairs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, sqrt, try_divide, when, year

from betaline.functions.numeric import clamp, ratio_or_zero, safe_sqrt, slope
from betaline.market import BETA_WINDOW, SESSIONS_PER_YEAR
from betaline.marts.volatility import BETA_TERMS, co_moment, build_return_terms
from betaline.operators.columns import with_columns_once
from betaline.operators.rolling import with_exponential_sums, with_rolling_sums
from betaline.operators.series import symbol_window, with_streak


def compute_betas_by_window(
    pairs: DataFrame, lookbacks: Sequence[int] = (30, 90, 250)
) -> DataFrame:
    """Compute `beta_<k>` over the current and `k` preceding rows; null until the window is full."""
    window_sizes = {f"beta_{lookback}": lookback + 1 for lookback in lookbacks}
    terms = build_return_terms(*BETA_TERMS)
    sums_df = with_rolling_sums(
        _with_market_streak(pairs), symbol_window(), terms, window_sizes, block=7
    )
    betas = (
        when(col(name)["rows"] == size, _beta(col(name))).alias(name)
        for name, size in window_sizes.items()
    )
    return sums_df.select("symbol", "date", *betas)


def compute_partial_window_betas(
    pairs: DataFrame, output_col: str, window: int = BETA_WINDOW
) -> DataFrame:
    """Compute the rolling beta and its `observations` count, including partial windows."""
    terms = build_return_terms(*BETA_TERMS)
    sums_df = with_rolling_sums(
        _with_market_streak(pairs), symbol_window(), terms, {"sums": window}
    )
    observations = col("sums.rows").cast("bigint").alias("observations")
    return sums_df.select(
        "symbol", "date", observations, _beta(col("sums")).alias(output_col)
    )


def compute_betas_by_direction(pairs: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute up-market and down-market betas per fund and year."""
    market_return = col("market_return")
    returns_by_direction = {
        "up": when(market_return > 0, market_return),
        "down": when(market_return < 0, market_return),
    }
    day_counts = (
        count(returns).alias(f"{direction}_days")
        for direction, returns in returns_by_direction.items()
    )
    betas = (
        when(count(returns) >= min_days, slope("fund_return", returns)).alias(
            f"{direction}_beta"
        )
        for direction, returns in returns_by_direction.items()
    )
    return pairs.groupBy("symbol", year("date").alias("year")).agg(*day_counts, *betas)


def compute_ewma_betas(pairs: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute exponentially weighted beta and annualised volatility, without demeaning returns."""
    terms = build_return_terms("mm", "ms", "ss") | {"weight": lit(1.0)}
    return with_exponential_sums(pairs, terms, decay).select(
        "symbol",
        "date",
        ratio_or_zero(col("ms"), col("mm")).alias("ewma_beta"),
        sqrt(SESSIONS_PER_YEAR * col("ss") / col("weight")).alias("ewma_volatility"),
    )


def decompose_risk(pairs: DataFrame, window: int = BETA_WINDOW) -> DataFrame:
    """Decompose annualised volatility into market and idiosyncratic risk for each full window."""
    sums = col("sums")
    streaks_df = with_streak(
        _with_market_streak(pairs), symbol_window(), col("fund_return"), "streak"
    )
    terms = build_return_terms(*BETA_TERMS, "ss")
    sums_df = with_rolling_sums(streaks_df, symbol_window(), terms, {"sums": window})

    moments = {
        "shared": co_moment(sums, "m", "s"),
        "market": when(
            col("market_streak") < window, co_moment(sums, "m", "m")
        ).otherwise(0.0),
        "total": when(col("streak") < window, co_moment(sums, "s", "s")).otherwise(0.0),
        "beta": _beta(sums),
    }
    cross_moment, market_moment, fund_moment, beta = map(col, moments)
    annualisation_factor = math.sqrt(SESSIONS_PER_YEAR / (window - 1))
    metrics_df = with_columns_once(
        sums_df.filter(sums["rows"] == window), moments
    ).select(
        "symbol",
        "date",
        (safe_sqrt(fund_moment) * annualisation_factor).alias("volatility"),
        clamp(
            try_divide(cross_moment, safe_sqrt(market_moment * fund_moment)), -1.0, 1.0
        ).alias("correlation"),
        ((sums["s"] - beta * sums["m"]) / window * SESSIONS_PER_YEAR).alias("alpha"),
        (safe_sqrt(fund_moment - beta * cross_moment) * annualisation_factor).alias(
            "own_volatility"
        ),
    )
    return metrics_df.withColumn("market_share", col("correlation") ** 2)


def _with_market_streak(pairs: DataFrame) -> DataFrame:
    return with_streak(pairs, symbol_window(), col("market_return"), "market_streak")


def _beta(sums: Column) -> Column:
    """Return a window's beta; exactly 0 for constant market returns, whose computed variance is only near 0."""
    beta = ratio_or_zero(co_moment(sums, "m", "s"), co_moment(sums, "m", "m"))
    return when(col("market_streak") >= sums["rows"], 0.0).otherwise(beta)
