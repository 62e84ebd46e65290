"""Sector metadata lookups for funds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from betaline.market import BENCHMARK, BENCHMARK_NAME, UNCLASSIFIED


def with_sector(df: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add `sector_name` and `approx_weight_pct` by exact match on symbol; null if unmatched.

    The sector table grows with the universe, so there is no broadcast hint: Spark broadcasts it
    automatically while it is small, and otherwise reuses the input's partitioning by symbol.
    """
    return df.join(
        sectors.select("symbol", "sector_name", "approx_weight_pct"), "symbol", "left"
    )


def display_name(fallback: Column, benchmark: str = BENCHMARK) -> Column:
    """Return the chart label: the benchmark name if applicable, else the sector name or `fallback`."""
    is_benchmark = col("symbol") == benchmark
    return when(is_benchmark, BENCHMARK_NAME).otherwise(
        coalesce("sector_name", fallback)
    )


def sector_or_unclassified() -> Column:
    """Return the sector name to group by, defaulting to `UNCLASSIFIED`."""
    return coalesce("sector_name", lit(UNCLASSIFIED)).alias("sector_name")
