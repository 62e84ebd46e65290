"""Fixed-interval intraday bars and realised risk metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    sequence,
    sqrt,
    when,
)

from betaline.functions.clock import slot_number, slot_start
from betaline.functions.numeric import ratio_or_zero, relative_change
from betaline.intraday.trades import bar_aggregates
from betaline.market import BENCHMARK
from betaline.marts.bars import BAR_KEY, PRICE_COLUMNS


def resample_to_bars(valid_trades: DataFrame, minutes: int = 5) -> DataFrame:
    """Resample trades into bars, from each symbol's first to last traded interval per `date`.

    Intervals without trades are forward-filled with the last close and zero volume. Each traded
    bar generates the empty bars that follow it, which avoids joining to a grid of intervals.
    """
    if minutes < 1 or 24 * 60 % minutes:
        raise ValueError(f"A day cannot be cut into intervals of {minutes} minutes.")
    slot_seconds, slot = minutes * 60, col("slot")
    shares = col("shares").cast("double")
    traded_bars = (
        valid_trades.groupBy(
            "symbol", slot_number(col("traded_at"), slot_seconds).alias("slot")
        )
        .agg(
            *bar_aggregates(),
            (F.sum(col("price") * shares) / F.sum(shares)).alias("vwap"),
        )
        .withColumn("date", slot_start(slot, slot_seconds).cast("date"))
    )
    next_traded_slot = lead(slot).over(Window.partitionBy(*BAR_KEY).orderBy(slot))
    filled = traded_bars.withColumn(
        "until", coalesce(next_traded_slot - 1, slot)
    ).withColumn("filled_slot", explode(sequence(slot, "until")))
    is_gap = col("filled_slot") > slot
    fill_values = dict.fromkeys(PRICE_COLUMNS, col("close")) | {
        "volume": 0,
        "trades": 0,
        "vwap": None,
    }
    return filled.select(
        "symbol",
        slot_start(col("filled_slot"), slot_seconds).alias("bar_start"),
        *(
            when(is_gap, v).otherwise(col(name)).alias(name)
            for name, v in fill_values.items()
        ),
        "date",
    )


def realised_risk(bars: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute each fund's daily volatility and beta over intervals shared with the benchmark."""
    prev_close = lag("close").over(Window.partitionBy(*BAR_KEY).orderBy("bar_start"))
    returns = bars.select(
        *BAR_KEY,
        "bar_start",
        relative_change(col("close"), prev_close).alias("fund_return"),
    ).filter(col("fund_return").isNotNull())
    market_return = col("market_return")
    fund_return = col("fund_return")
    is_benchmark = col("symbol") == benchmark
    market = returns.filter(is_benchmark).select(
        "bar_start", fund_return.alias("market_return")
    )
    return (
        returns.filter(~is_benchmark)
        .join(market, "bar_start")
        .groupBy(*BAR_KEY)
        .agg(
            count("*").alias("intervals"),
            sqrt(F.sum(fund_return * fund_return)).alias("realised_volatility"),
            ratio_or_zero(
                F.sum(market_return * fund_return), F.sum(market_return * market_return)
            ).alias("realised_beta"),
        )
    )
