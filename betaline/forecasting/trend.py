"""Interpretable baseline model that extrapolates each fund's linear beta trend."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    first,
    inline,
    last_day,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    zeroifnull,
)

from betaline.forecasting.training import (
    MIN_TRAINING_ROWS,
    has_enough_rows,
    interval_columns,
    with_horizon,
)
from betaline.market import FORECAST_DAYS, FORECAST_LEVEL, TRAINING_DAYS
from betaline.marts.volatility import drop_null_betas
from betaline.operators.series import symbol_window, cumulative_window


def fit_trend(training: DataFrame) -> DataFrame:
    """Fit an OLS regression of beta on row number per symbol, excluding short series."""
    return trend_fits(training).filter(has_enough_rows())


def trend_fits(training: DataFrame) -> DataFrame:
    """Fit a linear trend for every symbol, regardless of series length."""
    by_symbol = Window.partitionBy("symbol")
    beta = col("rolling_beta")
    row_num = col("row")
    fitted = training.withColumn("row", row_number().over(symbol_window())).withColumns(
        {
            "slope": regr_slope(beta, row_num).over(by_symbol),
            "intercept": regr_intercept(beta, row_num).over(by_symbol),
        }
    )
    residual = beta - col("intercept") - col("slope") * row_num
    return fitted.groupBy("symbol").agg(
        count("*").alias("training_rows"),
        F.max("date").alias("last_date"),
        first("intercept").alias("intercept"),
        first("slope").alias("slope"),
        try_divide(F.sum(residual * residual), count("*") - 2).alias(
            "residual_variance"
        ),
    )


def predict_trend(
    models: DataFrame, days: int = FORECAST_DAYS, level: float = FORECAST_LEVEL
) -> DataFrame:
    """Extrapolate each trend by one row per calendar day, with the OLS prediction interval."""
    n = col("training_rows")
    row_num = n + col("step")
    leverage = 1 / n + (row_num - (n + 1) / 2) ** 2 / _row_number_sum_of_squares(n)
    forecast = col("intercept") + col("slope") * row_num
    std_err = sqrt(col("residual_variance") * (1 + leverage))
    return with_horizon(models, days).select(
        "symbol",
        "step",
        "date",
        *interval_columns(forecast, std_err, level),
        "training_rows"
    )


def walk_forward_errors(
    betas: DataFrame,
    window_days: Sequence[int] = (90, 365, TRAINING_DAYS),
    horizon: int = 30,
) -> DataFrame:
    """Compare the MAE of the trend and naive (no-change) forecasts per fund and training window.

    A trend is fitted at each month's last beta and scored `horizon` rows later. Each fit uses the
    difference of cumulative sums at the window boundaries, which avoids duplicating rows across
    overlapping windows. Both boundaries share the same partitioning and ordering, so the series
    is scanned, shuffled and sorted once.
    """
    beta = col("rolling_beta")
    row_num = col("row")
    series_window = Window.partitionBy("symbol").orderBy("day")

    def compute_totals(frame: WindowSpec) -> dict[str, Column]:
        sums = {"row": count("*"), "total": F.sum(beta), "moment": F.sum("weighted")}
        return {name: value.over(frame) for name, value in sums.items()}

    def build_window_struct(days: int) -> Column:
        prefix = compute_totals(
            series_window.rangeBetween(Window.unboundedPreceding, -days - 1)
        )
        prefix_struct = struct(*(value.alias(name) for name, value in prefix.items()))
        return struct(lit(days).alias("window_days"), prefix_struct.alias("outside"))

    training_windows = (
        drop_null_betas(betas)
        .withColumn("day", unix_date("date"))
        .withColumn("weighted", beta * row_number().over(series_window))
        .withColumns(
            {
                **compute_totals(cumulative_window(series_window)),
                "windows": array(*map(build_window_struct, window_days)),
                "target": lead(beta, horizon).over(series_window),
                "ends_month": lead("date").over(series_window) > last_day("date"),
            }
        )
        .filter(col("ends_month") & col("target").isNotNull())
        .select("*", inline("windows"))
    )

    def window_sum(name: str) -> Column:
        return col(name) - zeroifnull(col("outside")[name])

    n = window_sum("row")
    midpoint = row_num - (n - 1) / 2
    slope = try_divide(
        window_sum("moment") - midpoint * window_sum("total"),
        _row_number_sum_of_squares(n),
    )
    predicted = try_divide(window_sum("total"), n) + slope * (
        row_num + horizon - midpoint
    )
    return (
        training_windows.filter(n >= MIN_TRAINING_ROWS)
        .groupBy("symbol", "window_days")
        .agg(
            count("*").alias("origins"),
            avg(F.abs(predicted - col("target"))).alias("trend_mae"),
            avg(F.abs(beta - col("target"))).alias("naive_mae"),
        )
    )


def _row_number_sum_of_squares(n: Column) -> Column:
    """Return the sum of squared deviations from the mean for `n` consecutive integers."""
    return (n**3 - n) / 12
