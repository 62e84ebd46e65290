"""Entry points that run the trade analytics on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from betaline.intraday.bars import realised_risk, resample_to_bars
from betaline.intraday.trades import (
    reconcile_with_bars,
    deduplicate_valid_trades,
    with_benchmark_price,
)
from betaline.plans.inputs import InputTables
from betaline.sources.inputs import read_input
from betaline.sources.warehouse import Warehouse


def intraday_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's daily realised volatility and beta from five-minute returns."""
    return realised_risk(
        resample_to_bars(
            deduplicate_valid_trades(read_input(spark, data_dir, "intraday_trades"))
        )
    )


def trade_benchmark_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund trade with the latest benchmark price as of its timestamp."""
    return with_benchmark_price(read_input(spark, data_dir, "intraday_trades"))


def intraday_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's trades with the stored daily bar's close and range."""
    inputs = InputTables(spark, data_dir)
    return reconcile_with_bars(
        deduplicate_valid_trades(inputs.table("intraday_trades")), inputs.bars()
    )
