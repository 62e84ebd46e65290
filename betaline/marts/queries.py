"""Queries that run the core models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from betaline.marts.bars import roll_up_bars, stage_bars
from betaline.marts.returns import compute_log_returns, join_benchmark_returns
from betaline.marts.risk_reward import build_risk_reward_mart
from betaline.marts.volatility import with_rolling_beta
from betaline.plans import tables
from betaline.plans.inputs import InputTables
from betaline.session import materialize
from betaline.sources.inputs import read_input
from betaline.sources.warehouse import Warehouse, register_view


def staged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the staging view: distinct rows with a date, an uppercase symbol and a string key."""
    return register_view(
        "staged_bars", stage_bars(read_input(spark, data_dir, "market_data"))
    )


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned bar per symbol and date."""
    return InputTables(spark, data_dir).bars()


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly and monthly bars."""
    return roll_up_bars(InputTables(spark, data_dir).bars())


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the view of each bar's simple return since the previous close."""
    return register_view("daily_returns", InputTables(spark, data_dir).returns())


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative log returns for each symbol."""
    return compute_log_returns(InputTables(spark, data_dir).closes())


def benchmark_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join fund and benchmark returns on date, producing the input to all beta calculations."""
    return join_benchmark_returns(InputTables(spark, data_dir).returns())


def risk_reward_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of beta against 90-bar return, labelled by quadrant."""
    inputs = InputTables(spark, data_dir)
    mart = build_risk_reward_mart(
        with_rolling_beta(inputs.closes()), inputs.table("sector_metadata")
    )
    return Warehouse.scratch(spark).publish(tables.RISK_REWARD, materialize(mart))
