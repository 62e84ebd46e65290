"""Tail risk metrics: return spikes, value at risk and drawdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lag, lit, struct, try_divide, when

from betaline.functions.numeric import safe_sqrt
from betaline.market import BENCHMARK
from betaline.marts.returns import drop_null_returns
from betaline.marts.volatility import co_moment
from betaline.operators.rolling import with_rolling_sums, with_smallest_preceding
from betaline.operators.series import (
    symbol_window,
    join_calendar,
    cumulative_window,
    with_streak,
)


def find_return_spikes(
    returns: DataFrame,
    baseline: int = 90,
    z_threshold: float = 4.0,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Find returns whose absolute z-score against the prior `baseline` returns exceeds `z_threshold`.

    `market_wide` indicates whether the benchmark spiked on the same date.
    """
    prev_return = col("previous")
    sums = col("sums")
    lagged_df = drop_null_returns(returns).withColumn(
        "previous", lag("daily_return").over(symbol_window())
    )
    streaks_df = with_streak(
        lagged_df.filter(prev_return.isNotNull()),
        symbol_window(),
        prev_return,
        "streak",
    )
    terms = {"r": prev_return, "rr": prev_return * prev_return}
    deviation = col("daily_return") - sums["r"] / baseline
    spikes_df = (
        with_rolling_sums(
            streaks_df, symbol_window(), terms, {"sums": baseline}, block=10
        )
        .filter((sums["rows"] == baseline) & (col("streak") < baseline))
        .withColumn(
            "baseline_volatility", safe_sqrt(co_moment(sums, "r", "r") / (baseline - 1))
        )
        .withColumn("z_score", try_divide(deviation, "baseline_volatility"))
        .filter(F.abs("z_score") > z_threshold)
        .select("symbol", "date", "daily_return", "baseline_volatility", "z_score")
    )
    market_spikes_df = spikes_df.filter(col("symbol") == benchmark)
    flags_df = market_spikes_df.select("date", lit(True).alias("market_wide"))
    flagged_df = join_calendar(spikes_df, flags_df, "left").fillna(
        {"market_wide": False}
    )
    return flagged_df.select(*spikes_df.columns, "market_wide")


def compute_historical_value_at_risk(
    returns: DataFrame, history: int = 100, tail: int = 5
) -> DataFrame:
    """Compute VaR and expected shortfall from the `tail` lowest of the prior `history` returns."""
    ranked_df = with_smallest_preceding(
        drop_null_returns(returns),
        symbol_window(),
        "daily_return",
        history,
        tail,
        "worst",
    )
    tail_returns = [get("worst", i) for i in range(tail)]
    return ranked_df.select(
        "symbol",
        "date",
        "daily_return",
        (0 - tail_returns[-1]).alias("value_at_risk"),
        (0 - sum(tail_returns) / tail).alias("expected_shortfall"),
        (col("daily_return") < tail_returns[-1]).alias("breached"),
    )


def compute_max_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each fund's maximum drawdown with its peak, trough and (if any) recovery dates."""
    close = col("close")
    date = col("date")
    trough = col("worst")
    # Structs compare field by field, so ties resolve to the latest peak and the earliest trough.
    running_peak = F.max(struct(close, date)).over(cumulative_window(symbol_window()))
    drawdown = struct((close / col("peak.close") - 1).alias("change"), date, "peak")
    drawdowns_df = (
        closes.filter(close > 0)
        .withColumn("peak", running_peak)
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("symbol")))
    )
    has_drawdown = trough["change"] < 0
    is_recovered = (
        has_drawdown & (date > trough["date"]) & (close >= trough["peak"]["close"])
    )
    return drawdowns_df.groupBy("symbol").agg(
        F.max(0 - trough["change"]).alias("max_drawdown"),
        F.min(when(has_drawdown, trough["peak"]["date"])).alias("peak_date"),
        F.min(when(has_drawdown, trough["date"])).alias("trough_date"),
        F.min(when(is_recovered, date)).alias("recovery_date"),
    )
