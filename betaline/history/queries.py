"""Point-in-time analytics queries over a directory of input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from betaline.history.actions import (
    adjust_for_splits,
    adjusted_log_returns,
    returns_with_dividends,
)
from betaline.history.macro import INDICATORS, factor_betas, get_point_in_time_readings
from betaline.marts.returns import join_benchmark_returns
from betaline.operators.series import join_calendar
from betaline.plans import tables
from betaline.plans.inputs import InputTables
from betaline.risk.betas import compute_partial_window_betas
from betaline.sources.inputs import read_input
from betaline.sources.warehouse import Warehouse


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bars adjusted for all subsequent stock splits."""
    inputs = InputTables(spark, data_dir)
    return adjust_for_splits(inputs.bars(), inputs.table("corporate_actions"))


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and compounded returns adjusted for splits and dividends."""
    inputs = InputTables(spark, data_dir)
    return returns_with_dividends(inputs.closes(), inputs.table("corporate_actions"))


def adjusted_log_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling beta from split-adjusted log returns."""
    inputs = InputTables(spark, data_dir)
    returns = adjusted_log_returns(inputs.closes(), inputs.table("corporate_actions"))
    return compute_partial_window_betas(join_benchmark_returns(returns), "log_beta")


def macro_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each beta to the macroeconomic readings available as of its date."""
    inputs = InputTables(spark, data_dir)
    readings = get_point_in_time_readings(
        inputs.table("macro_releases"), inputs.closes()
    )
    betas = inputs.betas()
    return join_calendar(betas, readings, "left").select(*betas.columns, *INDICATORS)


def macro_factor_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fund's multi-factor betas to the market, interest rates and fuel prices."""
    inputs = InputTables(spark, data_dir)
    return factor_betas(inputs.closes(), inputs.table("macro_releases"))
