"""Forecasting and evaluation queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from betaline.forecasting import evaluation
from betaline.forecasting.training import training_set
from betaline.forecasting.trend import fit_trend, walk_forward_errors
from betaline.plans.inputs import InputTables
from betaline.session import materialize
from betaline.sources.inputs import read_input
from betaline.sources.warehouse import Warehouse, register_view


def beta_trend_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's baseline linear trend coefficients and residual variance."""
    return fit_trend(training_set(_materialize_betas(spark, data_dir)))


def beta_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the nightly forecaster against actual betas on a 30-day holdout."""
    return evaluation.backtest_forecaster(_materialize_betas(spark, data_dir))


def training_window_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute walk-forward trend forecast errors for training windows of 90, 365 and 730 days."""
    return walk_forward_errors(_materialize_betas(spark, data_dir))


def beta_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fund's beta persistence across consecutive non-overlapping windows."""
    return evaluation.window_persistence(InputTables(spark, data_dir).betas())


def _materialize_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(InputTables(spark, data_dir).betas())
