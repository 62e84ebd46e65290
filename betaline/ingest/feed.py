"""Parsing, validation and deduplication of downloaded bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, when

from betaline.functions.parsing import (
    parse_date,
    parse_price,
    parse_symbol,
    parse_volume,
)
from betaline.market import HISTORY_BARS
from betaline.marts.bars import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS
from betaline.operators.changes import compare_rows
from betaline.operators.columns import with_columns_once
from betaline.operators.ranking import first_per_key, top_n_per_key
from betaline.operators.series import semi_join_on_date

DELIVERY_ORDER = ("fetched_at", "row_id")


def parse_values(raw_bars: DataFrame) -> DataFrame:
    """Parse the price and volume columns, adding any missing ones as null."""
    missing_columns = {
        name: lit(None).cast("string")
        for name in BAR_VALUE_COLUMNS
        if name not in raw_bars.columns
    }
    prices = {price: parse_price(col(price)) for price in PRICE_COLUMNS}
    return raw_bars.withColumns(missing_columns).withColumns(
        prices | {"volume": parse_volume(col("volume"))}
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse all rows and set `reject_reason` on invalid ones. Other columns pass through."""
    with_keys = feed.withColumns(_parse_key_columns())
    reason = _reject_reason(col("symbol"), col("date"))
    return parse_values(with_keys).withColumn("reject_reason", reason)


def accepted_rows(feed: DataFrame) -> DataFrame:
    """Return parsed rows with a symbol and a valid date, including duplicates."""
    return parse_values(
        with_columns_once(feed, _parse_key_columns()).dropna(subset=BAR_KEY)
    )


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Return raw rows with a missing symbol or invalid date, along with their `reject_reason`."""
    flagged = feed.withColumn("reject_reason", _reject_reason(**_parse_key_columns()))
    return flagged.filter(col("reject_reason").isNotNull())


def filter_to_universe(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the accepted rows whose symbol is in the universe."""
    return accepted_rows(feed).join(universe, "symbol", "left_semi")


def select_full_refresh_bars(
    deliveries: DataFrame, max_bars: int = HISTORY_BARS
) -> DataFrame:
    """Select each symbol's latest `max_bars` dates, keeping the first record per bar."""
    if max_bars < 1:
        raise ValueError(f"The history must hold at least one bar, not {max_bars}.")
    deduplicated = first_per_key(deliveries, BAR_KEY, ["row_id"]).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS
    )
    return top_n_per_key(deduplicated, ["symbol"], [desc("date")], max_bars).drop(
        "place"
    )


def get_latest_bars(deliveries: DataFrame) -> DataFrame:
    """Deduplicate bars, keeping the most recently fetched record per key."""
    return first_per_key(
        deliveries, BAR_KEY, [desc(column) for column in DELIVERY_ORDER]
    )


def compare_bars(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Label each incoming bar with the `action` an upsert into `existing` would perform.

    Only the columns of `existing` are compared, and only its rows on incoming dates are shuffled.
    """
    return compare_rows(
        incoming.select(*existing.columns),
        semi_join_on_date(existing, incoming),
        BAR_KEY,
        "left",
    )


def summarize_bar_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged bars per symbol, with the first change date."""
    action = col("action")
    diff = compare_rows(incoming, existing, BAR_KEY)
    return diff.groupBy("symbol").agg(
        count_if(action == "inserted").alias("added"),
        count_if(action == "deleted").alias("removed"),
        count_if(action == "updated").alias("changed"),
        count_if(action == "unchanged").alias("unchanged"),
        F.min(when(action != "unchanged", col("date"))).alias("first_difference"),
    )


def _parse_key_columns() -> dict[str, Column]:
    return {"symbol": parse_symbol(col("symbol")), "date": parse_date(col("date"))}


def _reject_reason(symbol: Column, date: Column) -> Column:
    return when(symbol.isNull(), "no_symbol").when(date.isNull(), "bad_date")
