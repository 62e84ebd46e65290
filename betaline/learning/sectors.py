"""Predict a fund's sector from its market-adjusted (residual) returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    mode,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from betaline.functions.numeric import clamp, ratio_or_zero
from betaline.market import BENCHMARK, BETA_WINDOW
from betaline.marts.returns import get_benchmark_returns, drop_null_returns
from betaline.marts.sectors import with_sector
from betaline.operators.ranking import first_per_key, with_row_number
from betaline.operators.series import join_calendar

# Ignore daily returns above this magnitude: they are more likely price errors or splits than news.
_MAX_MOVE = 0.2


def compute_residual_returns(
    returns: DataFrame, min_observations: int = BETA_WINDOW, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return daily residual returns as `move`, standardised per fund and clipped to [-3, 3]."""
    valid_df = drop_null_returns(returns)
    window = Window.partitionBy("symbol")
    y = col("daily_return")
    x = zeroifnull("market_return")
    is_plausible = greatest(F.abs(y), F.abs(x)) <= _MAX_MOVE
    y = when(is_plausible, y)
    x = when(is_plausible, x)
    residual = col("residual")
    return (
        join_calendar(
            valid_df.filter(col("symbol") != benchmark),
            get_benchmark_returns(valid_df, benchmark),
            "left",
        )
        .withColumns(
            {
                "observations": count("*").over(window),
                "residual": y
                - x
                * ratio_or_zero(F.sum(y * x).over(window), F.sum(x * x).over(window)),
            }
        )
        .filter(col("observations") >= min_observations)
        .withColumn(
            "move", try_divide(residual, sqrt(avg(residual * residual).over(window)))
        )
        .select("symbol", "date", clamp(zeroifnull("move"), -3.0, 3.0).alias("move"))
    )


def assign_roles(
    residuals: DataFrame, sectors: DataFrame, test_every: int = 5
) -> DataFrame:
    """Assign each fund its `known_sector` and a `role`: 'train', 'test' or 'unlabelled'.

    One in every `test_every` labelled funds, ordered by symbol, is held out for testing.
    """
    funds = with_sector(residuals.select("symbol").distinct(), sectors)
    funds = funds.withColumn("is_labelled", col("sector_name").isNotNull())
    role = (
        when(~col("is_labelled"), "unlabelled")
        .when(col("position") % test_every == 0, "test")
        .otherwise("train")
    )
    return with_row_number(funds, ["is_labelled"], ["symbol"], "position").select(
        "symbol", role.alias("role"), col("sector_name").alias("known_sector")
    )


def predict_sectors(residuals: DataFrame, roles: DataFrame) -> DataFrame:
    """Add `predicted_sector`, the sector whose centroid is most similar to the fund's residuals.

    A centroid is the daily mean residual of a sector's training funds. Similarity is correlation
    times the square root of the number of overlapping days, which penalises spurious matches over
    short periods. Funds with no overlap fall back to the most common sector. Both inputs should be
    materialized.
    """
    train_labels = roles.filter(col("role") == "train").select(
        "symbol", col("known_sector").alias("predicted_sector")
    )
    centroids = (
        residuals.join(train_labels, "symbol")
        .groupBy("date", "predicted_sector")
        .agg(avg("move").alias("sector_move"))
    )
    residual = col("move")
    centroid = col("sector_move")
    similarity = try_divide(
        F.sum(residual * centroid), sqrt(F.sum(centroid * centroid))
    )
    candidates = residuals.join(centroids, "date").groupBy("symbol", "predicted_sector")
    best_matches = first_per_key(
        candidates.agg(similarity.alias("clarity")),
        ["symbol"],
        [desc("clarity"), "predicted_sector"],
    )
    most_common = train_labels.select(
        mode("predicted_sector", deterministic=True)
    ).scalar()
    return roles.join(best_matches, "symbol", "left").select(
        *roles.columns,
        coalesce("predicted_sector", most_common).alias("predicted_sector")
    )
