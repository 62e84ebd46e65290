"""Sector-level betas and returns.

Funds are aggregated first, so windows and self-joins operate only on sector-level rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    covar_samp,
    desc,
    get,
    lag,
    lit,
    lpad,
    percentile_approx,
    product,
    rank,
    trunc,
    when,
    year,
)

from betaline.functions.numeric import correlation, finite
from betaline.market import BENCHMARK
from betaline.marts.returns import drop_null_returns
from betaline.marts.sectors import sector_or_unclassified
from betaline.marts.volatility import drop_null_betas
from betaline.operators.series import cumulative_window

_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def monthly_sector_betas(volatility: DataFrame) -> DataFrame:
    """Compute each sector's monthly mean beta, rank and change from the previous calendar month."""
    month = trunc("date", "month").alias("month_start")
    fund_months = (
        drop_null_betas(volatility)
        .groupBy("symbol", sector_or_unclassified(), month)
        .agg(F.sum("rolling_beta").alias("total"), count("*").alias("rows"))
    )
    sector_months = fund_months.groupBy("sector_name", "month_start").agg(
        count("*").alias("symbols"), (F.sum("total") / F.sum("rows")).alias("mean_beta")
    )
    sector_window = Window.partitionBy("sector_name").orderBy("month_start")
    rank_window = Window.partitionBy("month_start").orderBy(desc("mean_beta"))
    is_consecutive = lag("month_start").over(sector_window) == add_months(
        "month_start", -1
    )
    change = when(
        is_consecutive, col("mean_beta") - lag("mean_beta").over(sector_window)
    )
    return sector_months.withColumns(
        {"beta_rank": rank().over(rank_window), "beta_change": change}
    )


def sector_beta_bands(volatility: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate each sector's 5%, 50% and 95% beta quantiles, per year and for 'all' years."""
    betas = drop_null_betas(volatility).select(
        sector_or_unclassified(), year("date").alias("year"), "rolling_beta"
    )
    quantiles = percentile_approx(
        "rolling_beta", list(_QUANTILES.values()), int(1 / rank_error)
    )
    groups = betas.groupingSets(
        [("sector_name", "year"), ("sector_name",)], "sector_name", "year"
    )
    return groups.agg(
        count("*").alias("observations"), quantiles.alias("bands")
    ).select(
        "sector_name",
        coalesce(lpad(col("year").cast("string"), 4, "0"), lit("all")).alias("period"),
        "observations",
        *(get("bands", index).alias(name) for index, name in enumerate(_QUANTILES)),
    )


def sector_returns(
    returns: DataFrame, sectors: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each named sector's daily weighted mean return over funds with a non-null return."""
    weight = col("approx_weight_pct")
    constituents = sectors.filter(
        col("sector_name").isNotNull()
        & (finite(weight) > 0)
        & (col("symbol") != benchmark)
    )
    return (
        drop_null_returns(returns)
        .join(constituents, "symbol")
        .groupBy("sector_name", "date")
        .agg(
            count("*").alias("members"),
            (F.sum(weight * col("daily_return")) / F.sum(weight)).alias(
                "sector_return"
            ),
        )
    )


def with_index_level(daily_returns: DataFrame, base: float = 100.0) -> DataFrame:
    """Compound `sector_returns` into an index per sector."""
    sector_window = cumulative_window(Window.partitionBy("sector_name").orderBy("date"))
    growth = product(1 + col("sector_return")).over(sector_window)
    return daily_returns.withColumn("index_level", base * growth)


def yearly_sector_covariances(daily_returns: DataFrame) -> DataFrame:
    """Compute the upper triangle of each year's covariance matrix of `sector_returns`.

    Each pair of sectors is compared over the dates present in both.
    """
    left, right = (
        daily_returns.select(
            "date",
            col("sector_name").alias(f"sector_{side}"),
            col("sector_return").alias(f"return_{side}"),
        )
        for side in "ab"
    )
    return (
        left.join(right, "date")
        .filter(col("sector_a") <= col("sector_b"))
        .groupBy(year("date").alias("year"), "sector_a", "sector_b")
        .agg(
            count("*").alias("sessions"),
            covar_samp("return_a", "return_b").alias("covariance"),
            correlation("return_a", "return_b").alias("correlation"),
        )
        .filter(col("sessions") >= 2)
    )
