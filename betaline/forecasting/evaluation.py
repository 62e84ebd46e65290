"""Forecast evaluation against actuals, and risk outlook classification."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_sub,
    datediff,
    lag,
    log,
    max_by,
    row_number,
    when,
)

from betaline.forecasting.damped import fit_damped_walk, predict_damped_walk
from betaline.forecasting.service import PREDICTED
from betaline.forecasting.training import latest_date, training_set
from betaline.functions.numeric import correlation, slope
from betaline.market import BETA_WINDOW, FORECAST_DAYS
from betaline.marts.forecast_cone import seams_of
from betaline.marts.volatility import drop_null_betas
from betaline.operators.series import symbol_window


def backtest_forecaster(
    betas: DataFrame, holdout_days: int = FORECAST_DAYS
) -> DataFrame:
    """Train the nightly model as of `holdout_days` days ago and join its forecasts to actuals."""
    models = fit_damped_walk(
        training_set(betas, date_sub(latest_date(betas), holdout_days))
    )
    return (
        predict_damped_walk(models)
        .join(_get_actual_betas(betas), ["symbol", "date"])
        .select("symbol", "date", "actual_beta", "last_beta", *PREDICTED)
    )


def run_accuracy(runs: DataFrame, betas: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and interval coverage per run and forecast horizon."""
    error = col("forecast") - col("actual_beta")
    lower = col("lower_bound")
    upper = col("upper_bound")
    has_bounds = lower.isNotNull() & upper.isNotNull()
    in_interval = when(
        has_bounds, col("actual_beta").between(lower, upper).cast("double")
    )
    return (
        runs.filter(col("forecast").isNotNull())
        .join(_get_actual_betas(betas), ["symbol", "date"])
        .groupBy("run_date", datediff("date", "run_date").alias("days_ahead"))
        .agg(
            count("*").alias("predictions"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            avg(in_interval).alias("coverage"),
        )
    )


def risk_outlook(
    betas: DataFrame, predictions: DataFrame, threshold: float = 1.5
) -> DataFrame:
    """Classify high-beta funds as 'sticky' or 'easing', and the rest as 'rising' or 'normal'."""
    forecast_summary = (
        predictions.join(seams_of(betas), "symbol")
        .filter(col("forecast").isNotNull() & (col("date") > col("last_date")))
        .groupBy("symbol", "last_date", "last_beta")
        .agg(
            count("*").alias("forecast_days"),
            F.min("forecast").alias("min_forecast"),
            max_by("forecast", "date").alias("final_forecast"),
        )
    )
    is_high = col("last_beta") > threshold
    outlook = (
        when(is_high & (col("min_forecast") > threshold), "sticky")
        .when(is_high, "easing")
        .when(col("final_forecast") > threshold, "rising")
        .otherwise("normal")
    )
    return forecast_summary.withColumn("outlook", outlook)


def window_persistence(
    betas: DataFrame, window_size: int = BETA_WINDOW, min_pairs: int = 20
) -> DataFrame:
    """Regress each full-window beta on the beta of the preceding non-overlapping window.

    A slope near 1 indicates persistence; `half_life_bars` measures the speed of mean reversion.
    """
    lagged = betas.withColumns(
        {
            "earlier_beta": lag("rolling_beta", window_size).over(symbol_window()),
            "both_full": row_number().over(symbol_window()) >= 2 * window_size,
        }
    )
    ar_coef = col("slope")
    half_life = when(
        (ar_coef > 0) & (ar_coef < 1), window_size * math.log(0.5) / log(ar_coef)
    )
    return (
        drop_null_betas(
            lagged.filter(col("both_full") & col("earlier_beta").isNotNull())
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("pairs"),
            slope("rolling_beta", "earlier_beta").alias("slope"),
            correlation("rolling_beta", "earlier_beta").alias("correlation"),
        )
        .filter(col("pairs") >= min_pairs)
        .withColumn("half_life_bars", half_life)
    )


def _get_actual_betas(betas: DataFrame) -> DataFrame:
    return drop_null_betas(betas).select(
        "symbol", "date", col("rolling_beta").alias("actual_beta")
    )
