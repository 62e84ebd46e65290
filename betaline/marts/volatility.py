"""The volatility mart: each fund's rolling beta against the benchmark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lit, struct, try_divide, when

from betaline.functions.numeric import finite, ratio_or_zero
from betaline.market import BENCHMARK, BETA_WINDOW
from betaline.marts.returns import (
    get_benchmark_returns,
    join_benchmark_returns,
    compute_simple_returns,
    with_simple_return,
)
from betaline.marts.sectors import with_sector
from betaline.operators.ranking import top_n_per_key
from betaline.operators.rolling import with_rolling_sums
from betaline.operators.series import symbol_window, join_calendar

ROLLING_METRIC_COLUMNS = (
    "rolling_covariance",
    "rolling_market_variance",
    "rolling_beta",
)
BETA_TERMS = ("m", "s", "mm", "ms")


def build_return_terms(*names: str) -> dict[str, Column]:
    """Build terms to sum over a frame: market return `m`, fund return `s` and their products."""
    m = col("market_return")
    s = col("fund_return")
    terms = {"m": m, "s": s, "mm": m * m, "ms": m * s, "ss": s * s}
    return {name: terms[name] for name in names}


def co_moment(sums: Column, x: str, y: str) -> Column:
    """Compute the centered sum of cross products of `x` and `y` from a window frame's sums."""
    return sums[x + y] - sums[x] * sums[y] / sums["rows"]


def compute_rolling_betas(
    returns: DataFrame, benchmark: str = BENCHMARK, window: int = BETA_WINDOW
) -> DataFrame:
    """Compute covariance, market variance and beta over each fund's trailing `window` return pairs.

    Partial windows are included, and rows with a null return count toward the window. Beta is 0
    where the market has no variance, as in a fund's first row.
    """
    metrics = with_rolling_metrics(
        join_benchmark_returns(returns, benchmark), symbol_window(), window
    )
    return metrics.select("symbol", "date", *ROLLING_METRIC_COLUMNS)


def with_rolling_metrics(
    pairs: DataFrame, window_spec: WindowSpec, window: int
) -> DataFrame:
    """Add `ROLLING_METRIC_COLUMNS`, computed over the `window` return pairs ending at each row."""
    sums_df = with_rolling_sums(
        pairs, window_spec, build_return_terms(*BETA_TERMS), {"sums": window}
    )
    return _with_metrics_from_sums(sums_df).drop("sums")


def latest_betas(
    closes: DataFrame, benchmark: str = BENCHMARK, window: int = BETA_WINDOW
) -> DataFrame:
    """Return each fund's latest row of `compute_rolling_betas` without computing earlier rows.

    `needs_from` is the date of the fund's earliest close used by the window; null if it is partial.
    """
    lagged = closes.withColumn("previous_date", lag("date").over(symbol_window()))
    pairs = join_benchmark_returns(compute_simple_returns(lagged), benchmark)
    lookback_start = when(count("*") == window, F.min("previous_date")).alias(
        "needs_from"
    )
    return aggregate_latest_window(pairs, ["symbol"], window, lookback_start)


def aggregate_latest_window(
    pairs: DataFrame, group_keys: Sequence[str], window: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate each group's last `window` pairs into the latest `date`, metrics and `extra_aggs`."""
    latest_pairs = top_n_per_key(pairs, group_keys, [desc("date")], window)
    sums = (
        F.sum(term).alias(name)
        for name, term in build_return_terms(*BETA_TERMS).items()
    )
    sums_df = latest_pairs.groupBy(*group_keys).agg(
        F.max("date").alias("date"),
        struct(count("*").alias("rows"), *sums).alias("sums"),
        *extra_aggs,
    )
    return _with_metrics_from_sums(sums_df).drop("sums")


def with_rolling_beta(
    closes: DataFrame, benchmark: str = BENCHMARK, window: int = BETA_WINDOW
) -> DataFrame:
    """Add `rolling_beta` to every close; null for bars that `compute_rolling_betas` omits.

    Those bars go into a separate window partition, which avoids joining the betas back.
    """
    market_returns = get_benchmark_returns(
        compute_simple_returns(closes), benchmark
    ).withColumn("traded", lit(True))
    is_paired = (
        col("traded").isNotNull()
        & col("previous_close").isNotNull()
        & (col("symbol") != benchmark)
    )
    bars = join_calendar(
        with_simple_return(closes), market_returns, "left"
    ).withColumns(
        {"is_paired": is_paired, "fund_return": when(is_paired, col("daily_return"))}
    )
    window_spec = Window.partitionBy("symbol", "is_paired").orderBy("date")
    return with_rolling_metrics(bars, window_spec, window).select(
        *closes.columns, "rolling_beta"
    )


def with_weighted_impact(betas: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add each fund's sector, index weight and contribution to the index beta."""
    return with_sector(betas, sectors).withColumn("weighted_impact", weighted_impact())


def weighted_impact() -> Column:
    """Return beta multiplied by the index weight; null if the weight is missing or non-finite."""
    return col("rolling_beta") * finite("approx_weight_pct") / 100


def build_volatility_mart(
    returns: DataFrame,
    sectors: DataFrame,
    benchmark: str = BENCHMARK,
    window: int = BETA_WINDOW,
) -> DataFrame:
    """Build the mart of each fund's rolling metrics, sector and weighted risk contribution."""
    weighted_betas = with_weighted_impact(
        compute_rolling_betas(returns, benchmark, window), sectors
    )
    return weighted_betas.select(
        "symbol", "sector_name", "date", *ROLLING_METRIC_COLUMNS, "weighted_impact"
    )


def drop_null_betas(betas: DataFrame) -> DataFrame:
    """Drop rows with a null `rolling_beta`."""
    return betas.filter(col("rolling_beta").isNotNull())


def _with_metrics_from_sums(sums_df: DataFrame) -> DataFrame:
    sums = col("sums")
    cross_moment = co_moment(sums, "m", "s")
    market_moment = co_moment(sums, "m", "m")
    return sums_df.withColumns(
        {
            "rolling_covariance": try_divide(cross_moment, sums["rows"] - 1),
            "rolling_market_variance": try_divide(market_moment, sums["rows"] - 1),
            "rolling_beta": ratio_or_zero(cross_moment, market_moment),
        }
    )
