"""Ingestion jobs over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from betaline.ingest.feed import (
    summarize_bar_changes,
    parse_feed,
    select_full_refresh_bars,
)
from betaline.ingest.frames import audit_downloads, find_malformed_downloads
from betaline.ingest.universe import build_universe
from betaline.plans import ingest, tables
from betaline.plans.inputs import InputTables
from betaline.sources.inputs import read_input
from betaline.sources.warehouse import Warehouse


def symbol_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct watchlist symbols, raising an error if there are none."""
    return ingest.load_universe(
        Warehouse.scratch(spark), read_input(spark, data_dir, "watchlists")
    )


def parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the feed, quarantine invalid rows and return all parsed rows with any reject reason."""
    feed = read_input(spark, data_dir, "bar_feed")
    staged, quarantined = ingest.stage_feed(
        Warehouse.scratch(spark), feed, load_id="bar_feed"
    )
    return staged.unionByName(parse_feed(quarantined), allowMissingColumns=True)


def ingest_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the raw table from the feed, keeping the latest 2,200 dates per watchlist symbol."""
    inputs = InputTables(spark, data_dir)
    feed = inputs.table("bar_feed")
    watchlists = inputs.table("watchlists")
    return ingest.full_refresh(Warehouse.scratch(spark), feed, watchlists)


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the full refresh and summarize its inserts, deletes and updates per symbol."""
    inputs = InputTables(spark, data_dir)
    universe = build_universe(inputs.table("watchlists")).select("symbol")
    refreshed = select_full_refresh_bars(inputs.deliveries()).join(universe, "symbol")
    return summarize_bar_changes(refreshed, inputs.bars())


def frames_to_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage bars parsed from the price service's wide JSON frames."""
    downloads = read_input(spark, data_dir, "download_frames")
    return ingest.stage_frames(Warehouse.scratch(spark), downloads)


def unreadable_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloads with a missing or malformed payload, and the reason for each."""
    return find_malformed_downloads(read_input(spark, data_dir, "download_frames"))


def download_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of up to three attempts first returned bars, if any, per symbol and run date."""
    return audit_downloads(read_input(spark, data_dir, "download_frames"))
