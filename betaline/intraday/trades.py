"""Trade validation, benchmark as-of joins and reconciliation with daily bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    try_sum,
    upper,
    when,
)

from betaline.functions.numeric import finite, relative_change
from betaline.market import BENCHMARK
from betaline.marts.bars import BAR_KEY
from betaline.operators.as_of import join_as_of_timestamp


def is_valid_trade() -> Column:
    """Check that a row has a symbol, a timestamp, and a positive price and size. Never null."""
    has_keys = col("symbol").isNotNull() & col("traded_at").isNotNull()
    return (has_keys & (finite("price") > 0) & (col("shares") > 0)).eqNullSafe(True)


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return valid trades with upper-cased symbols, without removing duplicates."""
    return trades.filter(is_valid_trade()).select(
        "trade_id", upper("symbol").alias("symbol"), "traded_at", "price", "shares"
    )


def deduplicate_valid_trades(trades: DataFrame) -> DataFrame:
    """Return distinct valid trades, including late arrivals."""
    return filter_valid_trades(trades).distinct()


def trade_order() -> Column:
    """Return the sort key for trades: timestamp, then trade ID."""
    return struct("traded_at", "trade_id")


def bar_aggregates() -> list[Column]:
    """The open, high, low, close, volume and number of a group of trades."""
    return [
        min_by("price", trade_order()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", trade_order()).alias("close"),
        try_sum("shares").alias("volume"),
        count("*").alias("trades"),
    ]


def with_benchmark_price(trades: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """As-of join each valid fund trade to the latest same-day benchmark trade at or before it."""
    benchmark_prices = (
        filter_valid_trades(trades)
        .filter(col("symbol") == benchmark)
        .groupBy(col("traded_at").alias("benchmark_at"))
        .agg(max_by("price", "trade_id").alias("benchmark_price"))
    )
    fund_trades = (
        filter_valid_trades(trades)
        .filter(col("symbol") != benchmark)
        .drop("shares")
        .distinct()
    )
    return join_as_of_timestamp(
        fund_trades, benchmark_prices, at="traded_at", since="benchmark_at"
    )


def reconcile_with_bars(valid_trades: DataFrame, bars: DataFrame) -> DataFrame:
    """Reconcile each symbol's trades with the close and range of the matching daily bar.

    Trades are pre-aggregated to one row per price. The join key is a struct so that neither the
    upstream nor the downstream aggregation relies on the join's partitioning. Adaptive query
    execution can only split a skewed day across tasks under that condition.
    """
    price = col("price")
    prices = valid_trades.groupBy(
        "symbol", col("traded_at").cast("date").alias("date"), price
    ).agg(count("*").alias("trades"), F.max(trade_order()).alias("last_trade"))
    join_key = struct(*BAR_KEY).alias("day")
    bar_ranges = bars.select(
        join_key, "low", "high", "close", lit(True).alias("has_bar")
    )
    is_out_of_range = (price < col("low")) | (price > col("high"))
    last_price = max_by(price, "last_trade")
    close = F.max("close")
    return (
        prices.select("*", join_key)
        .join(bar_ranges, "day", "left")
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("trades").alias("trades"),
            last_price.alias("last_price"),
            (count("has_bar") > 0).alias("has_bar"),
            close.alias("bar_close"),
            (relative_change(last_price, close) * 100).alias("close_gap_pct"),
            F.sum(when(is_out_of_range, col("trades")).otherwise(0)).alias(
                "outside_range"
            ),
        )
    )
