"""Point-in-time backfill of each fund's latest beta for past nights, from the full delivery log."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    every,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from betaline.functions.numeric import relative_change
from betaline.ingest.feed import DELIVERY_ORDER
from betaline.market import BENCHMARK, BETA_WINDOW
from betaline.marts.bars import BAR_KEY
from betaline.marts.returns import compute_simple_returns
from betaline.marts.volatility import aggregate_latest_window, compute_rolling_betas
from betaline.operators.series import symbol_window, join_calendar
from betaline.session import materialize


def compute_nightly_betas(
    deliveries: DataFrame,
    nights: Sequence[datetime.date],
    benchmark: str = BENCHMARK,
    window: int = BETA_WINDOW,
) -> DataFrame:
    """Return the latest `date`, its `rolling_beta` and its `final_beta` per `night` and fund.

    Each night uses the latest delivery of each bar fetched by then. The full history is not
    rebuilt for each night: about one window of closes per fund and night is enough.
    """
    versions = materialize(_build_close_versions(deliveries))
    exploded_nights = explode(lit(list(nights)).cast("array<date>")).alias("night")
    is_benchmark = col("symbol") == benchmark
    market_closes = (
        versions.filter(is_benchmark)
        .select("*", exploded_nights)
        .filter(_is_valid_as_of_night(struct("*")))
    )

    version = struct("date", "close", "known_from", "known_until")
    stable_pairs = F.filter(
        "sure_pairs", lambda pair: pair["known_from"] <= col("night")
    )

    def is_valid_in_lookback(close: Column) -> Column:
        return _is_valid_as_of_night(close) & (
            close["date"] >= coalesce("needs_from", close["date"])
        )

    fund_closes = (
        versions.filter(~is_benchmark)
        .groupBy("symbol")
        .agg(collect_list(version).alias("versions"))
        .join(_find_stable_pair_dates(versions, benchmark), "symbol", "left")
        .select("*", exploded_nights)
        .withColumn(
            "needs_from", explode(array(get(stable_pairs, window - 1)["previous_date"]))
        )
        .select("symbol", "night", inline(F.filter("versions", is_valid_in_lookback)))
    )
    market_returns = _compute_nightly_returns(market_closes, "market_return").drop(
        "symbol"
    )
    pairs = _compute_nightly_returns(fund_closes, "fund_return").join(
        market_returns, ["night", "date"]
    )
    current_closes = versions.filter(col("known_until").isNull()).select(
        *BAR_KEY, "close"
    )
    final_betas = compute_rolling_betas(
        compute_simple_returns(current_closes), benchmark, window
    )
    return (
        aggregate_latest_window(pairs, ["night", "symbol"], window)
        .join(
            final_betas.selectExpr(*BAR_KEY, "rolling_beta AS final_beta"),
            list(BAR_KEY),
            "left",
        )
        .select("night", *BAR_KEY, "rolling_beta", "final_beta")
    )


def _build_close_versions(deliveries: DataFrame) -> DataFrame:
    """Build a nightly SCD Type 2 history of each close. Unchanged values create no new version."""
    fetch_date = col("fetched_at").cast("date").alias("known_from")
    version_window = Window.partitionBy(*BAR_KEY).orderBy("known_from")
    close_struct = struct("close")
    return (
        deliveries.groupBy(*BAR_KEY, fetch_date)
        .agg(max_by("close", struct(*DELIVERY_ORDER)).alias("close"))
        .withColumn(
            "is_new", ~close_struct.eqNullSafe(lag(close_struct).over(version_window))
        )
        .filter("is_new")
        .withColumn("known_until", lead("known_from").over(version_window))
        .drop("is_new")
    )


def _is_valid_as_of_night(version: Column) -> Column:
    night = col("night")
    known_until = version["known_until"]
    return (version["known_from"] <= night) & (
        known_until.isNull() | (night < known_until)
    )


def _find_stable_pair_dates(versions: DataFrame, benchmark: str) -> DataFrame:
    """Collect the dates of each fund's stable fund/benchmark return pairs, latest first.

    A pair is stable if it exists on every night from `known_from` onward. A return is stable once
    its bar and the preceding bar have arrived, unless the preceding close is null in any version.
    """

    def lag_by_symbol(column: str) -> Column:
        return lag(column).over(symbol_window())

    known_from = when(
        lag_by_symbol("priced"), greatest("arrived", lag_by_symbol("arrived"))
    )
    returns = (
        versions.groupBy(*BAR_KEY)
        .agg(
            F.min("known_from").alias("arrived"),
            every(isnotnull("close")).alias("priced"),
        )
        .select(
            *BAR_KEY,
            lag_by_symbol("date").alias("previous_date"),
            known_from.alias("known_from")
        )
        .dropna()
    )
    market_dates = returns.filter(col("symbol") == benchmark).selectExpr(
        "date", "known_from AS market"
    )
    pair = struct("previous_date", greatest("known_from", "market").alias("known_from"))
    stable_pairs = sort_array(collect_list(pair), asc=False).alias("sure_pairs")
    return join_calendar(returns, market_dates).groupBy("symbol").agg(stable_pairs)


def _compute_nightly_returns(closes: DataFrame, output_col: str) -> DataFrame:
    previous_close = lag("close").over(
        Window.partitionBy("symbol", "night").orderBy("date")
    )
    lagged = closes.withColumn("previous", previous_close).dropna(subset="previous")
    daily_return = relative_change(col("close"), col("previous"))
    return lagged.select("night", *BAR_KEY, daily_return.alias(output_col))
