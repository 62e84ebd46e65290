"""Concentration of index risk across funds and sectors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, lead, try_divide

from betaline.marts.sectors import sector_or_unclassified
from betaline.marts.volatility import drop_null_betas
from betaline.operators.ranking import top_n_per_key
from betaline.operators.series import symbol_window, join_calendar, cumulative_window


def top_contributors(impacts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top funds by `weighted_impact` per date, with their share of the daily total."""
    valid_impacts = impacts.filter(col("weighted_impact").isNotNull())
    totals = valid_impacts.groupBy("date").agg(F.sum("weighted_impact").alias("total"))
    top_funds = top_n_per_key(
        valid_impacts, ["date"], [desc("weighted_impact"), "symbol"], top_n
    )
    return join_calendar(top_funds, totals).select(
        "date",
        "place",
        "symbol",
        "sector_name",
        "rolling_beta",
        "weighted_impact",
        try_divide("weighted_impact", "total").alias("impact_share"),
    )


def sector_influence(impacts: DataFrame) -> DataFrame:
    """Compute each sector's share of index weight and index risk per date."""
    sector_totals = (
        impacts.filter(col("weighted_impact").isNotNull())
        .groupBy("date", sector_or_unclassified())
        .agg(
            F.sum("approx_weight_pct").alias("weight_pct"),
            F.sum("weighted_impact").alias("impact"),
        )
    )
    date_window = Window.partitionBy("date")
    return sector_totals.withColumns(
        {
            "sector_beta": try_divide(col("impact") * 100, "weight_pct"),
            "weight_share": try_divide(
                "weight_pct", F.sum("weight_pct").over(date_window)
            ),
            "impact_share": try_divide("impact", F.sum("impact").over(date_window)),
        }
    )


def effective_fund_counts(impacts: DataFrame) -> DataFrame:
    """Compute the daily effective number of funds (inverse Herfindahl index) by risk and weight.

    Only funds with a positive impact and weight are included.
    """

    def inverse_herfindahl(value: Column) -> Column:
        return try_divide(F.sum(value) ** 2, F.sum(value * value))

    impact = col("weighted_impact")
    weight = col("approx_weight_pct")
    valid_impacts = impacts.filter((impact > 0) & (weight > 0))
    top_funds = top_n_per_key(valid_impacts, ["date"], [impact.desc()], 3)
    daily_stats = valid_impacts.groupBy("date").agg(
        count("*").alias("symbols"),
        inverse_herfindahl(impact).alias("effective_by_impact"),
        inverse_herfindahl(weight).alias("effective_by_weight"),
        F.sum(impact).alias("total"),
    )
    return (
        join_calendar(
            daily_stats, top_funds.groupBy("date").agg(F.sum(impact).alias("top3"))
        )
        .withColumn("top3_impact_share", col("top3") / col("total"))
        .drop("top3", "total")
    )


def find_high_beta_episodes(betas: DataFrame, threshold: float = 1.2) -> DataFrame:
    """Find consecutive rows where a fund's beta exceeds `threshold` times a positive daily mean."""
    valid_betas = drop_null_betas(betas).select("symbol", "date", "rolling_beta")
    daily_means = valid_betas.groupBy("date").agg(
        avg("rolling_beta").alias("mean_beta")
    )
    ratio = try_divide("rolling_beta", "mean_beta")
    is_high_beta = (col("mean_beta") > 0) & (ratio > threshold)
    with_episodes = join_calendar(valid_betas, daily_means).withColumns(
        {
            "episode": count_if(~is_high_beta).over(cumulative_window(symbol_window())),
            "is_last": lead("date").over(symbol_window()).isNull(),
        }
    )
    return (
        with_episodes.filter(is_high_beta)
        .groupBy("symbol", "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("sessions"),
            F.max(ratio).alias("peak_ratio"),
            F.max("is_last").alias("is_open"),
        )
        .drop("episode")
    )
