"""Data quality check that predictions start after the historical data ends."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from betaline.marts.forecast_cone import seams_of


def find_overlapping_predictions(predictions: DataFrame, betas: DataFrame) -> DataFrame:
    """Return predictions dated on or before their symbol's latest historical beta."""
    return (
        predictions.join(seams_of(betas), "symbol")
        .filter(col("date") <= col("last_date"))
        .select("symbol", "date", "forecast", col("last_date").alias("max_hist_date"))
    )
