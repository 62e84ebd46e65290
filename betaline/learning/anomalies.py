"""Anomaly scoring that distinguishes bad prices from real price moves.

A real move either persists or is shared with the market or peer funds. A bad price affects a
single fund, reverts on the next bar, and often falls outside its own bar's range.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    row_number,
    signum,
    try_divide,
    when,
    zeroifnull,
)

from betaline.functions.numeric import clamp, ratio_or_zero
from betaline.history.actions import with_later_actions
from betaline.learning.peers import PEER_GROUPS, assign_peer_groups
from betaline.market import BENCHMARK
from betaline.marts.bars import BAR_KEY, PRICE_COLUMNS
from betaline.operators.series import join_calendar
from betaline.quality.bars import match_split_ratio
from betaline.session import materialize

# Absolute log returns above _MAX_MOVE are excluded when estimating a fund's beta and deviation.
# The prior is the daily deviation assumed for a fund without history, weighted as five bars.
_MAX_MOVE = 0.2
_PRIOR_DEVIATION, _PRIOR_BARS = 0.02, 5

# The surprise, in deviations, at which a reverted spike is equally likely to be bad or real.
_SPIKE_SCORE_MIDPOINT = 8.0

# An unreversed jump reaches half its score cap at _LARGE_JUMP deviations. An absolute log return
# above _EVEN_ODDS_MOVE is more likely a bad price than a reaction to news.
_LARGE_JUMP, _EVEN_ODDS_MOVE = 25.0, 0.5

# Score caps for a jump that news or an unreported split could explain, and for an apparent split
# on the latest bar, which no later bar confirms yet.
_PLAUSIBLE_JUMP_SCORE = 0.4
_UNCONFIRMED_SPLIT_SCORE = 0.75

# An invalid high, low or open makes a bar suspect, although its close may still be correct.
_BAD_RANGE_SCORE = 0.7


def score_bars(
    bars: DataFrame,
    actions: DataFrame,
    benchmark: str = BENCHMARK,
    num_groups: int = PEER_GROUPS,
) -> DataFrame:
    """Assign each bar an anomaly `score` from 0 (normal) to 1 (bad) and its main `reason`.

    `surprise` is the bar's return in units of the fund's typical deviation, adjusted for splits,
    dividends and that day's market and peer returns. The score is a rule-based heuristic that
    ranks bars for review, not a fitted probability.
    """
    residuals = materialize(
        _compute_market_residuals(_with_log_returns(bars, actions), benchmark)
    )
    surprise = col("surprise")
    features = (
        _with_peer_surprise(residuals, num_groups)
        .withColumn("surprise", coalesce(surprise, _first_bar_surprise(surprise)))
        .withColumn(
            "undone",
            _reversed_amount(surprise, lead(surprise).over(_priced_bars_window())),
        )
        .withColumn("rebound", zeroifnull(lag("undone").over(_priced_bars_window())))
    )
    # The rebound from a bad price is also a large move, but is attributed to the previous bar.
    unexplained = zeroifnull(F.abs(surprise)) - col("rebound")
    rules = {
        "unusable_close": when(col("close") > 0, 0.0).otherwise(1.0),
        "reverted_spike": _saturating_score(
            least("undone", unexplained), _SPIKE_SCORE_MIDPOINT
        ),
        "unexplained_jump": _unreversed_jump_score_cap()
        * _saturating_score(unexplained, _LARGE_JUMP),
        "close_outside_range": _saturating_score(col("overshoot"), 1.0),
        "impossible_range": when(col("is_impossible"), _BAD_RANGE_SCORE).otherwise(0.0),
    }
    validity_score = lit(1.0)
    for name in rules:
        validity_score = validity_score * (1 - col(name))
    max_score = greatest(*rules)
    reasons = (
        when((max_score >= 0.1) & (col(name) == max_score), name) for name in rules
    )
    return features.withColumns(rules).select(
        *BAR_KEY,
        "close",
        "surprise",
        (1 - validity_score).alias("score"),
        coalesce(*reasons).alias("reason"),
    )


def _priced_bars_window() -> WindowSpec:
    """Return a date-ordered window partitioned by symbol and by whether the close is positive."""
    return Window.partitionBy("symbol", "is_priced").orderBy("date")


def _with_log_returns(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Add `move`, the log return since the last positive close.

    Corporate action data can also be wrong, so the adjusted return is used only when it is
    smaller in magnitude than the raw return.
    """

    def previous(column: str) -> Column:
        return lag(column).over(_priced_bars_window())

    dividends = previous("later_dividends") - col("later_dividends")
    adjusted_close = (try_divide("close", "split_factor") + dividends) * previous(
        "split_factor"
    )
    prev_log_close = log(previous("close"))
    raw, adjusted = col("plain"), col("restated")
    return (
        with_later_actions(bars, actions)
        .withColumn("is_priced", col("close") > 0)
        .withColumns(
            {
                "plain": log("close") - prev_log_close,
                "restated": log(adjusted_close) - prev_log_close,
            }
        )
        .withColumn("move", when(F.abs(adjusted) < F.abs(raw), adjusted).otherwise(raw))
    )


def _compute_market_residuals(returns: DataFrame, benchmark: str) -> DataFrame:
    """Compute each bar's market residual and how far its close is out of range, in deviations."""
    log_close = log("close")
    low = col("low")
    high = col("high")
    is_benchmark = col("symbol") == benchmark
    log_return = col("move")
    inlier_return = when(F.abs(log_return) <= _MAX_MOVE, log_return)
    market = returns.filter(is_benchmark).select("date", inlier_return.alias("market"))

    fund_window = Window.partitionBy("symbol")
    market_return = zeroifnull(when(~is_benchmark, col("market")))
    beta = ratio_or_zero(
        F.sum(inlier_return * market_return).over(fund_window),
        F.sum(market_return * market_return).over(fund_window),
    )
    scaled_abs_residual = 1.25 * F.abs(inlier_return - col("beta") * market_return)
    deviation = (
        zeroifnull(F.sum(scaled_abs_residual).over(fund_window))
        + _PRIOR_DEVIATION * _PRIOR_BARS
    ) / (count(scaled_abs_residual).over(fund_window) + _PRIOR_BARS)
    overshoot = when(low <= high, greatest(log_close - log(high), log(low) - log_close))
    return (
        join_calendar(returns, market, "left")
        .withColumn("beta", clamp(zeroifnull(beta), -1.0, 3.0))
        .withColumn("deviation", deviation)
        .select(
            *BAR_KEY,
            "close",
            "is_priced",
            "move",
            ((log_return - col("beta") * market_return) / col("deviation")).alias(
                "own_move"
            ),
            (greatest(overshoot, lit(0.0)) / col("deviation")).alias("overshoot"),
            ((high < low) | (least(*PRICE_COLUMNS) <= 0)).alias("is_impossible"),
        )
    )


def _with_peer_surprise(residuals: DataFrame, num_groups: int) -> DataFrame:
    """Add `surprise`: the residual minus the peer mean, scaled down when peers are volatile.

    The mean of all other funds counts as an extra peer, so every fund has at least one.
    """
    clipped = clamp(col("own_move"), -5.0, 5.0)
    grouped = residuals.join(
        assign_peer_groups(residuals, clipped, num_groups), "symbol"
    )
    keys = ["date", "peer_group"]
    totals = {
        "funds": count(clipped),
        "drift": F.sum(clipped),
        "unrest": F.sum(F.abs(clipped)),
    }
    # Safe to broadcast: with a fixed number of groups per date, size is bounded by the calendar.
    peer_totals = grouped.groupBy(*keys).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    daily_totals = {
        f"all_{name}": F.sum(name).over(Window.partitionBy("date")) for name in totals
    }

    def leave_one_out_mean(name: str, own_value: Column) -> Column:
        universe_mean = try_divide(col(f"all_{name}") - own_value, col("all_funds") - 1)
        return try_divide(col(name) - own_value + zeroifnull(universe_mean), "funds")

    peer_mean = leave_one_out_mean("drift", clipped)
    peer_mean_abs = leave_one_out_mean("unrest", F.abs(clipped))
    surprise = (col("own_move") - peer_mean) / greatest(peer_mean_abs, lit(1.0))
    joined = grouped.join(broadcast(peer_totals.withColumns(daily_totals)), keys)
    return joined.withColumn("surprise", surprise)


def _first_bar_surprise(surprise: Column) -> Column:
    """Infer surprise for a first bar, which has no return, from the next move's unreversed part."""
    second, third = (
        lead(surprise, offset).over(_priced_bars_window()) for offset in (1, 2)
    )
    is_first = row_number().over(_priced_bars_window()) == 1
    unreversed = second - signum(second) * _reversed_amount(second, third)
    return when(is_first & third.isNotNull(), -unreversed)


def _unreversed_jump_score_cap() -> Column:
    """Return the maximum score for a jump that no later bar has reversed."""
    log_return = col("move")
    has_next_bar = lead("date").over(_priced_bars_window()).isNotNull()
    split_cap = when(has_next_bar, _PLAUSIBLE_JUMP_SCORE).otherwise(
        _UNCONFIRMED_SPLIT_SCORE
    )
    news_cap = greatest(
        lit(_PLAUSIBLE_JUMP_SCORE),
        _saturating_score(F.abs(log_return), _EVEN_ODDS_MOVE),
    )
    return when(match_split_ratio(exp(-log_return)).isNotNull(), split_cap).otherwise(
        news_cap
    )


def _reversed_amount(move: Column, next_move: Column) -> Column:
    """Return how much of `move` is reversed by `next_move`."""
    return when(move * next_move < 0, least(F.abs(move), F.abs(next_move))).otherwise(
        0.0
    )


def _saturating_score(magnitude: Column, midpoint: float) -> Column:
    """Map `magnitude` to a score that rises from 0 towards 1 and equals 0.5 at `midpoint`."""
    return 1 - 1 / (1 + (magnitude / midpoint) ** 4)
