"""The risk-reward mart: each fund's beta against its recent return, by quadrant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from betaline import market
from betaline.functions.numeric import relative_change
from betaline.marts.sectors import display_name, with_sector
from betaline.operators.series import symbol_window


def with_stored_beta(closes: DataFrame, volatility_mart: DataFrame) -> DataFrame:
    """Add the mart's `rolling_beta` to each close by symbol and date; null if unmatched.

    The inputs are unioned and partitioned by symbol, so downstream windows reuse the one shuffle.
    """
    bars = closes.select("symbol", "date", "close", lit(True).alias("is_bar"))
    betas = volatility_mart.select("symbol", "date", "rolling_beta")
    return (
        bars.unionByName(betas, allowMissingColumns=True)
        .repartition("symbol")
        .groupBy("symbol", "date")
        .agg(*(F.max(name).alias(name) for name in ("close", "rolling_beta", "is_bar")))
        .filter("is_bar")
        .drop("is_bar")
    )


def compute_risk_reward_points(
    closes_with_beta: DataFrame,
    benchmark: str = market.BENCHMARK,
    lag: int = market.REWARD_LAG,
) -> DataFrame:
    """Compute risk, reward and quadrant for each bar that has a close `lag` bars earlier.

    `closes_with_beta` contains all closes, each with a nullable `rolling_beta`. A missing beta
    defaults to 0, and the benchmark's beta is 1. Other columns pass through.
    """
    is_benchmark = col("symbol") == benchmark
    risk = when(is_benchmark, 1.0).otherwise(coalesce("rolling_beta", lit(0.0)))
    reward = relative_change(col("close"), col("base_close")) * 100
    label = when(is_benchmark, market.BENCHMARK_LABEL).otherwise(_classify_quadrant())
    return (
        closes_with_beta.withColumn(
            "base_close", F.lag("close", lag).over(symbol_window())
        )
        .filter(col("base_close").isNotNull())
        .withColumns({"avg_risk_beta": risk, "total_return_pct": reward})
        .withColumn("investment_type", label)
        .drop("base_close", "rolling_beta")
    )


def build_risk_reward_mart(
    closes_with_beta: DataFrame,
    sectors: DataFrame,
    benchmark: str = market.BENCHMARK,
    lag: int = market.REWARD_LAG,
) -> DataFrame:
    """Build the chart's points, with a name for the tooltip and a weight for the bubble size."""
    return with_sector(
        compute_risk_reward_points(closes_with_beta, benchmark, lag), sectors
    ).select(
        "symbol",
        "date",
        display_name(col("symbol"), benchmark).alias("sector_name"),
        "approx_weight_pct",
        "avg_risk_beta",
        "total_return_pct",
        "investment_type",
    )


def _classify_quadrant() -> Column:
    has_gain = col("total_return_pct") > 0
    is_high_beta = col("avg_risk_beta") >= 1
    return (
        when(has_gain, when(is_high_beta, market.MOMENTUM).otherwise(market.SAFETY))
        .when(~has_gain & is_high_beta, market.TOXIC)
        .otherwise(market.STAGNANT)
    )
