"""Queries that run each streaming job over all available data in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from betaline.sources.inputs import read_input, stream_input
from betaline.sources.warehouse import Warehouse
from betaline.streaming import bars, trades


def stream_bar_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a bar table, upserting the latest delivery of each bar."""
    feed = stream_input(spark, data_dir, "bar_feed")
    return bars.bar_flow(Warehouse.scratch(spark), feed).catch_up().drop("fetched_at")


def stream_rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's latest beta and risk contribution from the streaming feed."""
    feed = stream_input(spark, data_dir, "bar_feed")
    sectors = read_input(spark, data_dir, "sector_metadata")
    return (
        bars.beta_flow(Warehouse.scratch(spark), feed, sectors)
        .catch_up()
        .drop("needs_from")
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's rejects, null closes, duplicates and corrections per fetch date."""
    feed = stream_input(spark, data_dir, "bar_feed")
    return bars.feed_quality_flow(Warehouse.scratch(spark), feed).catch_up()


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into one-minute bars, quarantining late and invalid trades."""
    trade_stream = stream_input(spark, data_dir, "intraday_trades")
    return trades.minute_bar_flow(Warehouse.scratch(spark), trade_stream).catch_up()


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect price swings of more than 3% within 15-minute windows of the trade stream."""
    trade_stream = stream_input(spark, data_dir, "intraday_trades")
    return trades.swing_alert_flow(Warehouse.scratch(spark), trade_stream).catch_up()


def stream_sector_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the trade stream into trading activity per sector and 30-minute window."""
    trade_stream = stream_input(spark, data_dir, "intraday_trades")
    sectors = read_input(spark, data_dir, "sector_metadata")
    return trades.turnover_flow(
        Warehouse.scratch(spark), trade_stream, sectors
    ).catch_up()


def stream_benchmark_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's 30-minute growth relative to the benchmark from the trade stream."""
    trade_stream = stream_input(spark, data_dir, "intraday_trades")
    return trades.relative_growth_flow(
        Warehouse.scratch(spark), trade_stream
    ).catch_up()
