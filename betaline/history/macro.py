"""Point-in-time macroeconomic readings and fund factor betas."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    lag,
    lit,
    struct,
    try_divide,
    when,
)

from betaline.functions.numeric import clamp, finite, varies
from betaline.market import BENCHMARK, BETA_WINDOW
from betaline.marts.returns import get_complete_pairs, compute_simple_returns
from betaline.operators.series import calendar_window, join_calendar, cumulative_window

INDICATORS = ("short_rate", "fuel_index", "price_index")

_FACTORS = {
    "market_beta": "market_return",
    "rate_beta": "rate_change",
    "fuel_beta": "fuel_change",
}

# Treat factors as collinear if their correlation determinant is 0 within floating-point error.
_COLLINEARITY_TOLERANCE = 1e-12


def get_point_in_time_readings(
    releases: DataFrame,
    closes: DataFrame,
    indicators: Sequence[str] = INDICATORS,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Return the latest revision of each indicator's latest period as of each benchmark session.

    Releases are first aggregated to one row per day, so the result is bounded by the calendar size.
    """
    valid_releases = releases.filter(
        col("released_on").isNotNull() & finite("reading").isNotNull()
    )
    sessions = closes.filter(col("symbol") == benchmark).select("date")
    events = valid_releases.withColumn("date", col("released_on")).unionByName(
        sessions.withColumn("is_session", lit(True)), allowMissingColumns=True
    )
    release = struct("period_end", "released_on", "reading")
    daily_events = events.groupBy("date").agg(
        F.max("is_session").alias("is_session"),
        *(
            F.max(when(col("indicator") == name, release)).alias(name)
            for name in indicators
        ),
    )
    as_of_readings = {
        name: F.max(name).over(cumulative_window(calendar_window()))["reading"]
        for name in indicators
    }
    return (
        daily_events.withColumns(as_of_readings).filter("is_session").drop("is_session")
    )


def factor_betas(
    closes: DataFrame,
    releases: DataFrame,
    min_observations: int = BETA_WINDOW,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Regress each fund's returns on market returns and daily changes in rates and fuel prices.

    Covariances are computed in one aggregation, and Cramer's rule solves the three normal
    equations. Betas and R-squared are null if the factors are constant or collinear.
    """

    def daily_change(indicator: str) -> Column:
        return col(indicator) - lag(indicator).over(calendar_window())

    changes = get_point_in_time_readings(releases, closes, benchmark=benchmark).select(
        "date",
        daily_change("short_rate").alias("rate_change"),
        daily_change("fuel_index").alias("fuel_change"),
    )
    observations = join_calendar(
        get_complete_pairs(compute_simple_returns(closes), benchmark), changes.dropna()
    )
    variables = [*_FACTORS.values(), "fund_return"]
    moments = observations.groupBy("symbol").agg(
        count("*").alias("observations"),
        (varies(variables[0]) & varies(variables[1]) & varies(variables[2])).alias(
            "factors_vary"
        ),
        varies("fund_return").alias("fund_varies"),
        *(
            covar_pop(variables[i], variables[j]).alias(f"cov_{i}{j}")
            for i, j in combinations_with_replacement(range(4), 2)
        ),
    )
    return _solve_factor_betas(moments.filter(col("observations") >= min_observations))


def _solve_factor_betas(moments: DataFrame) -> DataFrame:
    def cov(i: int, j: int) -> Column:
        return col(f"cov_{min(i, j)}{max(i, j)}")

    def determinant(a: int, b: int, c: int) -> Column:
        """Return the determinant of the factors' covariances with variables `a`, `b` and `c`."""
        return sum(
            cov(i, a) * (cov(j, b) * cov(k, c) - cov(k, b) * cov(j, c))
            for i, j, k in ((0, 1, 2), (1, 2, 0), (2, 0, 1))
        )

    fund_idx = 3
    cov_det = determinant(0, 1, 2)
    is_full_rank = col("factors_vary") & (
        cov_det > _COLLINEARITY_TOLERANCE * cov(0, 0) * cov(1, 1) * cov(2, 2)
    )
    numerators = (
        determinant(fund_idx, 1, 2),
        determinant(0, fund_idx, 2),
        determinant(0, 1, fund_idx),
    )
    betas = {
        name: when(is_full_rank, try_divide(num, cov_det))
        for name, num in zip(_FACTORS, numerators)
    }
    explained_variance = sum(
        col(name) * cov(i, fund_idx) for i, name in enumerate(_FACTORS)
    )
    r_squared = clamp(try_divide(explained_variance, cov(fund_idx, fund_idx)), 0.0, 1.0)
    return moments.withColumns(betas).select(
        "symbol",
        "observations",
        *betas,
        when(col("fund_varies"), r_squared).alias("r_squared"),
    )
