"""Risk metric queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from betaline.plans.inputs import InputTables
from betaline.risk.betas import (
    compute_betas_by_direction,
    compute_betas_by_window,
    compute_ewma_betas,
    decompose_risk,
)
from betaline.risk.reliance import (
    run_kupiec_test,
    compute_hedge_effectiveness,
    compute_stress_returns,
)
from betaline.risk.robust import compute_huber_betas
from betaline.risk.tails import compute_max_drawdowns, compute_historical_value_at_risk
from betaline.sources.warehouse import Warehouse


def multi_window_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling betas for 30-, 90- and 250-day lookbacks, one column each."""
    return compute_betas_by_window(InputTables(spark, data_dir).pairs())


def up_down_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up-market and down-market betas per fund and year."""
    return compute_betas_by_direction(InputTables(spark, data_dir).pairs())


def ewma_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponentially weighted beta and volatility."""
    return compute_ewma_betas(InputTables(spark, data_dir).pairs())


def robust_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's long-run OLS beta and outlier-robust Huber beta."""
    return compute_huber_betas(InputTables(spark, data_dir).pairs())


def rolling_risk_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling volatility decomposed into market and idiosyncratic risk, with alpha."""
    return decompose_risk(InputTables(spark, data_dir).pairs())


def rolling_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily 95% VaR and expected shortfall from the prior 100 returns, with breach flags."""
    return compute_historical_value_at_risk(InputTables(spark, data_dir).returns())


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each fund's value-at-risk breach rate matches the expected rate."""
    return run_kupiec_test(InputTables(spark, data_dir).returns())


def hedge_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance reduction from hedging with the prior day's beta, per fund and year."""
    return compute_hedge_effectiveness(InputTables(spark, data_dir).returns())


def stress_day_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fund's actual and beta-implied returns on the market's worst days."""
    return compute_stress_returns(InputTables(spark, data_dir).returns())


def max_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's maximum drawdown with its peak, trough and recovery dates."""
    return compute_max_drawdowns(InputTables(spark, data_dir).closes())
