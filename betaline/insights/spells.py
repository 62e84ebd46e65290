"""Regime indicator that segments history into offensive and defensive episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first, lead, when

from betaline.operators.series import calendar_window, with_run_start


def find_regime_episodes(regime: DataFrame) -> DataFrame:
    """Group consecutive regime-mart days into episodes by whether sentiment spread is positive."""
    spread = col("sentiment_spread")
    daily_regimes = regime.filter(spread.isNotNull()).withColumns(
        {
            "regime": when(spread > 0, "offensive").otherwise("defensive"),
            "is_last": lead("date").over(calendar_window()).isNull(),
        }
    )
    return (
        with_run_start(daily_regimes, calendar_window(), col("regime"), "spell")
        .groupBy("spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            first("regime").alias("regime"),
            count("*").alias("sessions"),
            avg(spread).alias("mean_spread"),
            F.max("tech_bubble_ratio").alias("max_bubble_ratio"),
            F.max("is_last").alias("is_current"),
        )
        .drop("spell")
    )
