"""Stage, deduplicate and roll up the unconstrained raw table into the bars used by all analytics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    trunc,
    try_sum,
    upper,
    when,
)

from betaline.functions.numeric import finite
from betaline.operators.ranking import first_per_key

BAR_KEY = ("symbol", "date")
PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")


def stage_bars(raw_bars: DataFrame) -> DataFrame:
    """Stage distinct rows with a non-null date, uppercase symbol and string key for data tests.

    Conflicting rows for a symbol and date are all kept so that the uniqueness test reports them.
    """
    typed_bars = raw_bars.filter(col("date").isNotNull()).select(
        upper("symbol").alias("symbol"),
        "date",
        *PRICE_COLUMNS,
        col("volume").cast("double")
    )
    primary_key = concat("symbol", lit("|"), col("date").cast("string"))
    return typed_bars.distinct().withColumn("pk_symbol_date", primary_key)


def deduplicate_bars(raw_bars: DataFrame) -> DataFrame:
    """Return one bar per uppercased symbol and date, with NaN and infinite prices set to null.

    Among duplicates, keep the entire row that ranks highest by close, volume, open, high and low.
    """
    sort_order = [desc(column) for column in ("close", "volume", "open", "high", "low")]
    prices = (finite(price).alias(price) for price in PRICE_COLUMNS)
    return first_per_key(
        _normalize_bar_keys(raw_bars, *prices, "volume"), BAR_KEY, sort_order
    )


def deduplicate_closes(raw_bars: DataFrame) -> DataFrame:
    """Return the same closes as `deduplicate_bars`, using only a three-column scan and no sort."""
    max_close = F.max("close").alias("close")
    return (
        _normalize_bar_keys(raw_bars, finite("close").alias("close"))
        .groupBy(*BAR_KEY)
        .agg(max_close)
    )


def roll_up_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample daily bars to longer periods. Aggregates ignore nulls; weeks start on Monday."""
    period_starts = (
        struct(lit(period).alias("period"), trunc("date", period).alias("period_start"))
        for period in periods
    )
    date = col("date")
    return (
        bars.repartition("symbol")
        .select("*", inline(array(*period_starts)))
        .groupBy("symbol", "period", "period_start")
        .agg(
            min_by("open", when(col("open").isNotNull(), date)).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", when(col("close").isNotNull(), date)).alias("close"),
            try_sum("volume").alias("volume"),
            count("*").alias("bars"),
        )
    )


def _normalize_bar_keys(raw_bars: DataFrame, *value_columns: Column | str) -> DataFrame:
    valid_bars = raw_bars.filter(col("symbol").isNotNull() & col("date").isNotNull())
    return valid_bars.select(upper("symbol").alias("symbol"), "date", *value_columns)
