"""Price and return adjustments for stock splits and dividends."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lit,
    log,
    lower,
    max_by,
    product,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from betaline.functions.numeric import finite
from betaline.marts.bars import BAR_KEY, PRICE_COLUMNS
from betaline.operators.series import symbol_window, cumulative_window


def get_latest_actions(actions: DataFrame) -> DataFrame:
    """Return the latest reported `split` and `dividend` per symbol and ex-date (`date`)."""
    valid_actions = actions.filter(finite("amount") > 0).dropna(
        subset=["symbol", "ex_date"]
    )
    latest_amounts = (
        max_by("amount", when(lower("kind") == kind, col("action_id"))).alias(kind)
        for kind in ("split", "dividend")
    )
    grouped = valid_actions.groupBy(
        upper("symbol").alias("symbol"), col("ex_date").alias("date")
    )
    return grouped.agg(*latest_amounts)


def with_later_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add `split_factor` and split-adjusted `later_dividends` from the actions after each bar."""
    dividends = F.sum(try_divide("dividend", "split_factor")).over(
        _reverse_chronological_window()
    )
    events = _build_action_timeline(bars, actions).withColumn(
        "later_dividends", zeroifnull(dividends)
    )
    return events.filter("is_bar").select(
        *bars.columns, "split_factor", "later_dividends"
    )


def adjust_for_splits(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Adjust any price and volume columns to the current share basis using `split_factor`."""
    factor = col("split_factor")
    adjusted = {price: try_divide(price, factor) for price in PRICE_COLUMNS}
    adjusted["volume"] = col("volume") * factor
    value_columns = (
        value.alias(name) for name, value in adjusted.items() if name in bars.columns
    )
    return with_later_actions(bars, actions).select(*BAR_KEY, factor, *value_columns)


def adjusted_log_returns(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute the log `daily_return` between consecutive positive, split-adjusted closes."""
    positive_closes = adjust_for_splits(closes, actions).filter(col("close") > 0)
    gross_return = col("close") / lag("close").over(symbol_window())
    returns = positive_closes.select(*BAR_KEY, log(gross_return).alias("daily_return"))
    return returns.filter(col("daily_return").isNotNull())


def returns_with_dividends(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute gross total returns and compounded `growth` from positive, split-adjusted closes.

    Each dividend is credited to the first bar with a positive close on or after its ex-date.
    """
    close = try_divide("close", "split_factor")
    valid_close = when(close > 0, close)
    credit_date = F.min(when(close > 0, col("date"))).over(
        _reverse_chronological_window()
    )
    bars = (
        _build_action_timeline(closes, actions)
        .withColumn("date", credit_date)
        .filter(col("date").isNotNull())
        .groupBy(*BAR_KEY)
        .agg(
            F.max(valid_close).alias("close"),
            zeroifnull(F.sum(try_divide("dividend", "split_factor"))).alias(
                "dividends"
            ),
        )
    )
    gross_return = (col("close") + col("dividends")) / lag("close").over(
        symbol_window()
    )
    return (
        bars.select(*BAR_KEY, "dividends", gross_return.alias("gross_return"))
        .filter(col("gross_return").isNotNull())
        .withColumn(
            "growth", product("gross_return").over(cumulative_window(symbol_window()))
        )
    )


def _build_action_timeline(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Union bars and actions, adding `split_factor`: the product of the symbol's later splits."""
    events = bars.withColumn("is_bar", lit(True)).unionByName(
        get_latest_actions(actions).withColumn("is_bar", lit(False)),
        allowMissingColumns=True,
    )
    future_window = _reverse_chronological_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    return events.withColumn(
        "split_factor", coalesce(product("split").over(future_window), lit(1.0))
    )


def _reverse_chronological_window() -> WindowSpec:
    """Return a cumulative window per symbol, ordered newest first.

    An action takes effect before the same day's bar, so the bar sorts first in descending order.
    """
    return cumulative_window(
        Window.partitionBy("symbol").orderBy(desc("date"), desc("is_bar"))
    )
