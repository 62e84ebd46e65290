"""Streaming jobs that consume intraday trades."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from betaline.functions.numeric import relative_change
from betaline.intraday.trades import bar_aggregates, is_valid_trade, filter_valid_trades
from betaline.market import BENCHMARK, UNCLASSIFIED
from betaline.marts.sectors import display_name, with_sector
from betaline.session import run_writes_concurrently
from betaline.sources.warehouse import Load, Table, Warehouse
from betaline.streaming import tables
from betaline.streaming.runner import StreamingJob
from betaline.streaming.tables import FUND_WINDOW_KEY


def minute_bar_flow(
    warehouse: Warehouse,
    trades: DataFrame,
    max_delay: datetime.timedelta = datetime.timedelta(minutes=10),
) -> StreamingJob:
    """Build a job that aggregates one-minute bars and quarantines invalid or late trades.

    A trade is late if `received_at - traded_at` exceeds `max_delay`, regardless of batching.
    """
    is_late = col("received_at") - col("traded_at") > lit(max_delay)
    reason = when(~is_valid_trade(), "invalid").when(is_late, "late")

    def write_batch(batch: DataFrame, load: Load) -> None:
        quarantined = batch.filter(reason.isNotNull()).withColumn("reason", reason)
        accepted = batch.filter(reason.isNull())
        window_trades, _ = run_writes_concurrently(
            warehouse.spark,
            lambda: _append_and_get_window_trades(
                warehouse, tables.MINUTE_LEDGER, accepted, "1 minute"
            ),
            lambda: warehouse.append(tables.QUARANTINED_TRADES, quarantined, load),
        )
        bars = window_trades.groupBy("symbol", col("window_start").alias("bar_start"))
        warehouse.merge(tables.MINUTE_BARS, bars.agg(*bar_aggregates()))

    return StreamingJob(warehouse, tables.MINUTE_BARS, trades, write_batch)


def swing_alert_flow(
    warehouse: Warehouse, trades: DataFrame, threshold_pct: float = 3.0
) -> StreamingJob:
    """Build a job that alerts on price ranges above `threshold_pct` in 15-minute sliding windows.

    Additional trades can only widen a range, so alerts are updated but never retracted.
    """
    low, high = F.min("price"), F.max("price")

    def write_batch(batch: DataFrame, _: Load) -> None:
        window_trades = _append_and_get_window_trades(
            warehouse, tables.SWING_LEDGER, batch, "15 minutes", "5 minutes"
        )
        price_ranges = window_trades.groupBy(*FUND_WINDOW_KEY).agg(
            low.alias("low"),
            high.alias("high"),
            count("*").alias("trades"),
            (relative_change(high, low) * 100).alias("range_pct"),
        )
        warehouse.merge(
            tables.SWING_ALERTS, price_ranges.filter(col("range_pct") > threshold_pct)
        )

    return StreamingJob(warehouse, tables.SWING_ALERTS, trades, write_batch)


def turnover_flow(
    warehouse: Warehouse, trades: DataFrame, sectors: DataFrame
) -> StreamingJob:
    """Build a job that aggregates trading activity per sector and 30-minute window.

    Pre-aggregating by fund avoids skew from a dominant sector and gives an exact distinct symbol
    count. Sector totals are recomputed for the windows that a batch affects.
    """

    def write_batch(batch: DataFrame, _: Load) -> None:
        window_trades = _append_and_get_window_trades(
            warehouse, tables.TURNOVER_LEDGER, batch, "30 minutes"
        )
        activity = window_trades.groupBy(*FUND_WINDOW_KEY).agg(
            count("*").alias("trades"),
            F.sum("shares").alias("shares"),
            F.sum(col("price") * col("shares")).alias("turnover"),
        )
        changed = warehouse.merge(tables.FUND_TURNOVER, activity)
        fund_totals = with_sector(
            _read_affected_windows(warehouse, tables.FUND_TURNOVER, changed), sectors
        )
        sector = display_name(lit(UNCLASSIFIED)).alias("sector_name")
        sector_totals = fund_totals.groupBy(sector, "window_start").agg(
            count("*").alias("symbols"),
            *(F.sum(name).alias(name) for name in ("trades", "shares", "turnover")),
        )
        warehouse.merge(tables.SECTOR_TURNOVER, sector_totals)

    return StreamingJob(warehouse, tables.SECTOR_TURNOVER, trades, write_batch)


def relative_growth_flow(
    warehouse: Warehouse, trades: DataFrame, benchmark: str = BENCHMARK
) -> StreamingJob:
    """Build a job that compares 30-minute fund and benchmark growth, regardless of arrival order.

    Duplicate trades cannot change a window's opening or closing price, so those two prices are
    the only state required, and replaying a batch is idempotent.
    """
    trade_price = struct("traded_at", "trade_id", "price")
    window_start = F.window("traded_at", "30 minutes")["start"]

    def aggregate_open_close(df: DataFrame) -> DataFrame:
        opening = F.min("opening").alias("opening")
        closing = F.max("closing").alias("closing")
        return df.groupBy(*FUND_WINDOW_KEY).agg(opening, closing)

    def write_batch(batch: DataFrame, _: Load) -> None:
        state_columns = {
            "window_start": window_start,
            "opening": trade_price,
            "closing": trade_price,
        }
        incoming = filter_valid_trades(batch).withColumns(state_columns)
        changed = warehouse.accumulate(tables.GROWTH, incoming, aggregate_open_close)
        growth = _read_affected_windows(warehouse, tables.GROWTH, changed).select(
            *FUND_WINDOW_KEY,
            (col("closing.price") / col("opening.price")).alias("growth"),
        )
        is_benchmark = col("symbol") == benchmark
        fund_growth = growth.filter(~is_benchmark).withColumnRenamed(
            "growth", "fund_growth"
        )
        market_growth = growth.filter(is_benchmark).withColumnRenamed(
            "growth", "market_growth"
        )
        joined = fund_growth.join(market_growth.drop("symbol"), "window_start")
        relative_growth = try_divide("fund_growth", "market_growth")
        warehouse.merge(
            tables.RELATIVE_GROWTH,
            joined.withColumn("relative_growth", relative_growth),
        )

    return StreamingJob(warehouse, tables.RELATIVE_GROWTH, trades, write_batch)


def _append_and_get_window_trades(
    warehouse: Warehouse,
    ledger: Table,
    batch: DataFrame,
    window_duration: str,
    slide_duration: str | None = None,
) -> DataFrame:
    """Append a batch's new trades to the ledger and return all trades in the affected windows.

    Returns one row per trade and `window_start`. A duplicate falls in the same windows as its
    original, so deduplicating against those windows is enough and a replayed batch appends nothing.
    """
    window = F.window("traded_at", window_duration, slide_duration)

    def with_window_start(trades: DataFrame) -> DataFrame:
        return trades.withColumn("window_start", window["start"])

    valid_trades = filter_valid_trades(batch)
    affected_keys = with_window_start(valid_trades).select(*FUND_WINDOW_KEY).distinct()
    window_bounds = explode(array("window.start", "window.end")).alias("traded_at")
    candidate_trades = warehouse.read(
        ledger, periods_of=valid_trades.select(window).select(window_bounds)
    )
    existing_trades = with_window_start(candidate_trades).join(
        affected_keys, list(FUND_WINDOW_KEY), "left_semi"
    )
    new_trades = warehouse.append(
        ledger, valid_trades.distinct().join(existing_trades, "trade_id", "left_anti")
    )
    return existing_trades.unionByName(with_window_start(new_trades))


def _read_affected_windows(
    warehouse: Warehouse, table: Table, changed: DataFrame
) -> DataFrame:
    """Read the rows of all funds for the windows present in `changed`."""
    windows = changed.select("window_start").distinct()
    return warehouse.read(table, periods_of=changed).join(
        windows, "window_start", "left_semi"
    )
