"""Shared beta forecasting helpers: training sets, forecast horizons and prediction intervals."""

import datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, explode, lit, sequence, when

from betaline.market import TRAINING_DAYS
from betaline.marts.volatility import drop_null_betas

MIN_TRAINING_ROWS = 3


def latest_date(df: DataFrame) -> Column:
    """Return the maximum date as a scalar subquery."""
    return df.select(F.max("date")).scalar()


def training_set(
    betas: DataFrame,
    as_of: datetime.date | Column | None = None,
    days: int = TRAINING_DAYS,
) -> DataFrame:
    """Select the non-null betas in the `days` calendar days up to `as_of`.

    `as_of` defaults to the latest date in `betas`, which makes reruns reproducible. Pass
    `current_date()` to use today's date instead.
    """
    cutoff = latest_date(betas) if as_of is None else lit(as_of)
    recent = drop_null_betas(betas).filter(
        col("date").between(date_sub(cutoff, days), cutoff)
    )
    return recent.select("date", "rolling_beta", "symbol")


def has_enough_rows() -> Column:
    """Check that a fit has at least `MIN_TRAINING_ROWS` training rows."""
    return col("training_rows") >= MIN_TRAINING_ROWS


def skipped_series(fits: DataFrame, is_valid: Column) -> DataFrame:
    """Return the symbols with an invalid fit and the `reason` each was skipped."""
    reason = when(has_enough_rows(), "not_finite").otherwise("too_few_rows")
    return fits.filter(~is_valid).select(
        "symbol", "training_rows", reason.alias("reason")
    )


def with_horizon(models: DataFrame, days: int) -> DataFrame:
    """Explode each model into one row per `step`, dated `step` calendar days after `last_date`."""
    if days < 1:
        raise ValueError(f"The horizon must be at least one day, not {days}.")
    steps = models.withColumn("step", explode(sequence(lit(1), lit(days))))
    return steps.withColumn("date", date_add("last_date", "step"))


def normal_quantile(level: float) -> float:
    """Return the two-sided z-score for a confidence level, rounded to match statistical tables."""
    if not 0 < level < 1:
        raise ValueError(f"The interval's level must lie between 0 and 1, not {level}.")
    return round(NormalDist().inv_cdf((1 + level) / 2), 6)


def interval_columns(
    forecast: Column, standard_error: Column, level: float
) -> list[Column]:
    """Build the `forecast`, `lower_bound` and `upper_bound` columns."""
    margin = normal_quantile(level) * standard_error
    return [
        forecast.alias("forecast"),
        (forecast - margin).alias("lower_bound"),
        (forecast + margin).alias("upper_bound"),
    ]
