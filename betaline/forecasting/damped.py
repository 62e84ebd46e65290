"""Nightly forecasting model: a random walk with damped momentum, fitted robustly per fund.

Consecutive betas share all but one of their 91 returns, so the last beta is already a strong
forecast. The model only adds a geometric decay of the latest change, as in ARIMA(1,1,0). The
harder part is the prediction interval. One bad price distorts beta for an entire window and would
dominate a variance estimate, so the scale is estimated from quantiles of the fund's historical
changes, and the momentum from their signs only.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    max_by,
    percentile,
    signum,
    sin,
    try_divide,
    unix_date,
)

from betaline.forecasting.training import (
    has_enough_rows,
    interval_columns,
    normal_quantile,
    with_horizon,
)
from betaline.functions.numeric import clamp, finite
from betaline.market import FORECAST_DAYS, FORECAST_LEVEL
from betaline.operators.series import symbol_window

_SESSIONS_PER_MONTH = 21
_MAX_MOMENTUM = 0.8


def fit_damped_walk(training: DataFrame) -> DataFrame:
    """Fit one model per symbol, excluding series that are too short or not finite."""
    return damped_walk_fits(training).filter(is_valid_walk_fit())


def is_valid_walk_fit() -> Column:
    """Check that a fit has enough training rows and a finite `last_move` and `step_spread`."""
    is_finite = finite(col("last_move") + col("step_spread")).isNotNull()
    return has_enough_rows() & is_finite


def damped_walk_fits(training: DataFrame) -> DataFrame:
    """Estimate model parameters for every symbol, including invalid fits.

    The standard error after `h` sessions is `step_spread * h ** spread_growth`. The exponent is
    estimated from the fund's monthly changes and clamped between 0.5 (random walk) and 1.0
    (constant drift).
    """
    beta = col("rolling_beta")
    change = col("move")
    changes = training.withColumns(
        {
            "move": beta - lag(beta).over(symbol_window()),
            "previous_move": lag(beta).over(symbol_window())
            - lag(beta, 2).over(symbol_window()),
            "monthly_move": beta - lag(beta, _SESSIONS_PER_MONTH).over(symbol_window()),
        }
    )
    # Shrink toward zero with a month of uncorrelated pseudo-observations to avoid spurious
    # momentum in short series.
    sign_autocorrelation = F.sum(signum(change * col("previous_move"))) / (
        count("previous_move") + _SESSIONS_PER_MONTH
    )
    stddev_ratio = try_divide(
        _robust_stddev(col("monthly_move")), _robust_stddev(change)
    )
    exponent = coalesce(log(float(_SESSIONS_PER_MONTH), stddev_ratio), lit(0.5))
    return changes.groupBy("symbol").agg(
        count("*").alias("training_rows"),
        F.max("date").alias("last_date"),
        max_by(beta, "date").alias("last_beta"),
        max_by(change, "date").alias("last_move"),
        clamp(sin(sign_autocorrelation * math.pi / 2), 0.0, _MAX_MOMENTUM).alias(
            "momentum"
        ),
        _robust_stddev(change).alias("step_spread"),
        clamp(exponent, 0.5, 1.0).alias("spread_growth"),
    )


def predict_damped_walk(
    models: DataFrame, days: int = FORECAST_DAYS, level: float = FORECAST_LEVEL
) -> DataFrame:
    """Forecast `days` calendar days past each model's last beta, with prediction intervals."""
    sessions = _weekday_number(col("date")) - _weekday_number(col("last_date"))
    momentum = col("momentum")
    step_stddev = col("step_spread")
    # Clip jumps: they come from a bad price entering or leaving the window and do not continue.
    clipped_change = clamp(col("last_move"), -step_stddev, step_stddev)
    drift = clipped_change * momentum * (1 - F.pow(momentum, sessions)) / (1 - momentum)
    std_err = step_stddev * F.pow(greatest(sessions, lit(1)), "spread_growth")
    return with_horizon(models, days).select(
        "symbol",
        "date",
        "last_beta",
        *interval_columns(col("last_beta") + drift, std_err, level)
    )


def _robust_stddev(change: Column) -> Column:
    """Aggregate: estimate a normal standard deviation from the 95th percentile of `abs(change)`."""
    return percentile(F.abs(change), 0.95) / normal_quantile(0.95)


def _weekday_number(date: Column) -> Column:
    """Return a date's running weekday count. Weekends map to the preceding Friday."""
    weekday = F.weekday(date)
    return floor((unix_date(date) - weekday) / 7) * 5 + least(weekday, lit(4))
