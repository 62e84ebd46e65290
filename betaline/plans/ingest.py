"""The nightly ingest stage and other jobs that load bars and sectors into the warehouse."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from betaline.ingest.feed import (
    accepted_rows,
    select_full_refresh_bars,
    rejected_rows,
    filter_to_universe,
)
from betaline.ingest.frames import frame_bars, find_malformed_downloads
from betaline.ingest.universe import build_universe
from betaline.market import HISTORY_BARS
from betaline.marts.bars import BAR_KEY
from betaline.operators.checks import require_no_rows, require_rows
from betaline.plans import tables
from betaline.session import run_writes_concurrently
from betaline.sources.files import CORRUPT_RECORD_COL, stream_landed_files
from betaline.sources.warehouse import Load, Warehouse
from betaline.streaming.runner import StreamingJob

log = logging.getLogger(__name__)


def load_universe(warehouse: Warehouse, watchlists: DataFrame) -> DataFrame:
    """Overwrite the symbol universe from the watchlists. Raises if they contain no symbols."""
    universe_df = warehouse.replace(tables.UNIVERSE, build_universe(watchlists))
    require_rows(universe_df, "The watchlists name no symbol.")
    return universe_df


def full_refresh(
    warehouse: Warehouse,
    feed_df: DataFrame,
    watchlists: DataFrame,
    history: int = HISTORY_BARS,
) -> DataFrame:
    """Reload the staging table with the universe's bars, then rebuild and return the raw table.

    Symbols without bars are recorded in an audit table and skipped. If no bars are loaded, the job
    raises and leaves the raw table unchanged.
    """
    universe_df = load_universe(warehouse, watchlists)
    warehouse.create(tables.STAGE, tables.RAW)
    staged_df = warehouse.replace(
        tables.STAGE, filter_to_universe(feed_df, universe_df)
    )
    require_rows(staged_df, "The feed holds no bar for any symbol of the universe.")

    raw_df = warehouse.replace(tables.RAW, select_full_refresh_bars(staged_df, history))
    duplicates_df = raw_df.groupBy(*BAR_KEY).count().filter(col("count") > 1)
    require_no_rows(duplicates_df, "The raw table repeats a symbol and date.")

    missing_symbols_df = universe_df.join(
        raw_df.select("symbol").distinct(), "symbol", "left_anti"
    )
    if skipped_count := warehouse.replace(
        tables.SKIPPED_SYMBOLS, missing_symbols_df
    ).count():
        log.warning(
            "Skipped %d symbols; see %s.", skipped_count, tables.SKIPPED_SYMBOLS.name
        )
    return raw_df


def stage_feed(
    warehouse: Warehouse, feed_df: DataFrame, load_id: str
) -> tuple[DataFrame, DataFrame]:
    """Append accepted rows to the staging table, quarantine rejected rows, and return both.

    Writes are idempotent for a given `load_id`.
    """
    staged_df, quarantined_df = run_writes_concurrently(
        warehouse.spark,
        lambda: warehouse.append(tables.STAGE, accepted_rows(feed_df), Load(load_id)),
        lambda: warehouse.append(
            tables.REJECTED_ROWS, rejected_rows(feed_df), Load(load_id)
        ),
    )
    return staged_df, quarantined_df


def stage_frames(warehouse: Warehouse, downloads_df: DataFrame) -> DataFrame:
    """Stage the bars parsed from raw JSON frames and record malformed downloads."""
    staged_df, _ = run_writes_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(tables.FRAME_STAGE, frame_bars(downloads_df)),
        lambda: warehouse.replace(
            tables.UNREADABLE_FRAMES, find_malformed_downloads(downloads_df)
        ),
    )
    return staged_df


def stage_landed_files(warehouse: Warehouse, landing_dir: str) -> DataFrame:
    """Incrementally load new files from `landing_dir` and return their staging table.

    Corrupt records and rejected rows are quarantined. The streaming checkpoint tracks which
    files have been loaded.
    """

    def stage_batch(batch_df: DataFrame, load: Load) -> None:
        parsed_df = batch_df.filter(col(CORRUPT_RECORD_COL).isNull())
        corrupt_df = batch_df.filter(col(CORRUPT_RECORD_COL).isNotNull())
        rejected_df = rejected_rows(parsed_df).unionByName(
            corrupt_df.withColumn("reject_reason", lit("unreadable"))
        )
        run_writes_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                tables.LANDED_STAGE, accepted_rows(parsed_df), load
            ),
            lambda: warehouse.append(tables.REJECTED_LINES, rejected_df, load),
        )

    stream_df = stream_landed_files(warehouse.spark, landing_dir)
    return StreamingJob(
        warehouse, tables.LANDED_STAGE, stream_df, stage_batch
    ).catch_up()
