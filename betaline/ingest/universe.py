"""Definition of the symbol universe to ingest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, explode, lit, split

from betaline.functions.parsing import parse_symbol
from betaline.market import STANDARD_SECTORS, STANDARD_SYMBOLS
from betaline.sources.inputs import SCHEMAS


def create_watchlist(spark: SparkSession, symbols: str = STANDARD_SYMBOLS) -> DataFrame:
    """Create a single-row watchlist table from a comma-separated string of symbols."""
    return spark.range(1).select(
        col("id").alias("list_id"), lit(symbols).alias("symbols")
    )


def standard_sectors(spark: SparkSession) -> DataFrame:
    """Return default metadata for the standard sector funds, for use when no file is provided."""
    return spark.createDataFrame(STANDARD_SECTORS, SCHEMAS["sector_metadata"])


def build_universe(watchlists: DataFrame) -> DataFrame:
    """Return distinct symbols with their occurrence (`mentions`) and watchlist (`lists`) counts."""
    entries = watchlists.select(
        "list_id", explode(split("symbols", ",")).alias("entry")
    )
    return (
        entries.select("list_id", parse_symbol(col("entry")).alias("symbol"))
        .filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(count("*").alias("mentions"), count_distinct("list_id").alias("lists"))
    )
