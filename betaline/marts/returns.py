"""Compute close-to-close returns and join them to benchmark returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, lag, log, try_divide, when

from betaline.functions.numeric import relative_change
from betaline.market import BENCHMARK
from betaline.operators.series import symbol_window, join_calendar, cumulative_window


def with_simple_return(closes: DataFrame) -> DataFrame:
    """Add `previous_close` and `daily_return` from the preceding bar, regardless of date gaps."""
    lagged = closes.withColumn("previous_close", lag("close").over(symbol_window()))
    daily_return = relative_change(col("close"), col("previous_close"))
    return lagged.withColumn("daily_return", daily_return)


def compute_simple_returns(closes: DataFrame) -> DataFrame:
    """Compute the simple return of each bar with a previous close; null if that close is 0."""
    returns = with_simple_return(closes).filter(col("previous_close").isNotNull())
    return returns.drop("previous_close")


def drop_null_returns(returns: DataFrame) -> DataFrame:
    """Select `symbol`, `date` and `daily_return` from rows with a non-null return."""
    return returns.filter(col("daily_return").isNotNull()).select(
        "symbol", "date", "daily_return"
    )


def compute_log_returns(closes: DataFrame) -> DataFrame:
    """Compute log returns since the previous close and since the symbol's first positive close."""
    close = col("close")
    first_close = first(when(close > 0, close), ignorenulls=True).over(
        cumulative_window(symbol_window())
    )
    return (
        with_simple_return(closes.withColumn("first_close", first_close))
        .filter(col("previous_close").isNotNull())
        .select(
            "symbol",
            "date",
            _log_ratio(close, col("previous_close")).alias("log_return"),
            _log_ratio(close, col("first_close")).alias("cumulative_log_return"),
        )
    )


def get_benchmark_returns(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Select the benchmark's return for each date as `market_return`."""
    market_returns = returns.filter(col("symbol") == benchmark)
    return market_returns.select("date", col("daily_return").alias("market_return"))


def join_benchmark_returns(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Join each `fund_return` to the same date's `market_return`, dropping unmatched dates.

    The funds stay partitioned by symbol, so windows over the pairs need no further shuffle.
    """
    fund_returns = returns.filter(col("symbol") != benchmark).drop("close")
    fund_returns = fund_returns.withColumnRenamed("daily_return", "fund_return")
    pairs = join_calendar(fund_returns, get_benchmark_returns(returns, benchmark))
    return pairs.select(*fund_returns.columns, "market_return")


def get_complete_pairs(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return the fund/benchmark pairs where both returns are non-null."""
    return join_benchmark_returns(drop_null_returns(returns), benchmark)


def _log_ratio(numerator: Column, denominator: Column) -> Column:
    return when(
        (numerator > 0) & (denominator > 0), log(try_divide(numerator, denominator))
    )
