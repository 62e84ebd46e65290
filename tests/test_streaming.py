"""Streaming output is independent of arrival order, batch size and restarts."""

import shutil
import uuid

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from betaline.ingest.feed import accepted_rows
from betaline.quality.feed import count_redeliveries
from betaline.sources.inputs import read_input, stream_input
from betaline.sources.warehouse import Warehouse
from betaline.streaming import bars, tables, trades
from betaline.streaming.queries import stream_rolling_beta
from tests.support import (
    LARGE_DATA_CONF,
    make_arrow_table,
    assert_same_rows,
    configured,
    day,
    run_reference_sql,
    make_df,
    moment,
    collect_sorted_rows,
    stopped_at,
)


class LandingTable:
    """A streaming source table that receives one Parquet file at a time."""

    def __init__(self, spark, base_dir, name):
        self.name = name
        self.folder = base_dir / f"{name}.parquet"
        self.folder.mkdir()
        self.stream = stream_input(spark, str(base_dir), name)

    def add(self, rows):
        pq.write_table(rows, self.folder / f"{uuid.uuid4().hex}.parquet")

    def replay(self, data_dir, flow, first_written_table):
        """Replay the input in random order as three batches and return the flow's output.

        The second batch is interrupted after its first write and the third after its last.
        The flow is restarted after each interruption.
        """
        rows = pq.read_table(f"{data_dir}/{self.name}.parquet")
        first_batch, *later_batches = np.array_split(
            np.random.default_rng(0).permutation(len(rows)), 3
        )
        self.add(rows.take(first_batch))
        flow.catch_up()
        for batch, table in zip(later_batches, (first_written_table, flow.table)):
            self.add(rows.take(batch))
            with stopped_at(table, committed=True):
                flow.catch_up()
            flow.catch_up()
        return flow.catch_up()


@pytest.fixture
def feed(spark, tmp_path):
    return LandingTable(spark, tmp_path, "bar_feed")


@pytest.fixture
def tape(spark, tmp_path):
    return LandingTable(spark, tmp_path, "intraday_trades")


@pytest.fixture
def sectors(spark, awkward_market):
    return read_input(spark, awkward_market, "sector_metadata")


def build_feed_rows(closes, first_id=0):
    return [
        (
            row_id,
            moment("02:30"),
            symbol,
            str(day(day_offset)),
            "1",
            "1",
            "1",
            str(close),
            "1",
        )
        for row_id, (symbol, day_offset, close) in enumerate(closes, first_id)
    ]


def test_bar_flow_upserts_valid_rows_and_quarantines_rejects(
    warehouse, feed, awkward_market
):
    flow = bars.bar_flow(warehouse, feed.stream)
    result_df = feed.replay(awkward_market, flow, tables.REJECTED_BARS)
    assert_same_rows(
        result_df.drop("fetched_at"),
        run_reference_sql("stream_bar_upsert", awkward_market),
    )
    expected_reasons = run_reference_sql("parsed_feed", awkward_market).select(
        ["row_id", "reject_reason"]
    )
    quarantined_df = warehouse.read(tables.REJECTED_BARS).select(
        *expected_reasons.column_names
    )
    assert_same_rows(quarantined_df, expected_reasons.drop_null())


def test_restart_without_checkpoint_raises(spark, warehouse, feed, tmp_path):
    feed.add(make_arrow_table("bar_feed", build_feed_rows([("A", 0, 1)])))
    bars.bar_flow(warehouse, feed.stream).catch_up()
    ignore_checkpoints = shutil.ignore_patterns("_streams")
    copy_dir = shutil.copytree(
        tmp_path / "warehouse", tmp_path / "copy", ignore=ignore_checkpoints
    )
    feed.add(make_arrow_table("bar_feed", build_feed_rows([("A", 1, 2)], first_id=1)))
    with pytest.raises(
        StreamingQueryException, match="Restore that stream's checkpoint"
    ):
        bars.bar_flow(Warehouse(spark, str(copy_dir)), feed.stream).catch_up()


def test_feed_quality_flow_matches_reference(warehouse, feed, awkward_market):
    flow = bars.feed_quality_flow(warehouse, feed.stream)
    result_df = feed.replay(awkward_market, flow, tables.DELIVERIES)
    assert_same_rows(
        result_df, run_reference_sql("stream_feed_quality", awkward_market)
    )


def test_hot_key_corrections_are_counted_once_across_fetch_dates_and_tasks():
    closes = ["1", "2", "2", None, "n/a", "1"] * 20
    deliveries = [
        (
            row_id,
            moment("02:30", row_id // 39),
            "A",
            "2024-01-01",
            "1",
            "1",
            "1",
            close,
            "1",
        )
        for row_id, close in enumerate(closes)
    ]
    with configured(LARGE_DATA_CONF):
        counts = collect_sorted_rows(
            count_redeliveries(accepted_rows(make_df("bar_feed", deliveries)))
        )
    assert counts == [
        (day(0), 38, 19),
        (day(1), 39, 20),
        (day(2), 39, 19),
        (day(3), 3, 2),
    ]


def test_minute_bar_flow_matches_reference_and_quarantines_excluded_trades(
    spark, warehouse, tape, awkward_market
):
    flow = trades.minute_bar_flow(warehouse, tape.stream)
    result_df = tape.replay(awkward_market, flow, tables.MINUTE_LEDGER)
    assert_same_rows(result_df, run_reference_sql("stream_minute_bars", awkward_market))
    trades_df = read_input(spark, awkward_market, "intraday_trades")
    excluded_df = trades_df.join(
        warehouse.read(tables.MINUTE_LEDGER), "trade_id", "left_anti"
    )
    quarantined_df = warehouse.read(tables.QUARANTINED_TRADES)
    assert_same_rows(quarantined_df.drop("reason"), excluded_df)
    assert collect_sorted_rows(quarantined_df.select("reason").distinct()) == [
        ("invalid",),
        ("late",),
    ]


def test_swing_alert_flow_matches_reference(warehouse, tape, awkward_market):
    flow = trades.swing_alert_flow(warehouse, tape.stream)
    result_df = tape.replay(awkward_market, flow, tables.SWING_LEDGER)
    assert_same_rows(
        result_df, run_reference_sql("stream_spike_alerts", awkward_market)
    )


def test_turnover_flow_matches_reference(warehouse, tape, sectors, awkward_market):
    flow = trades.turnover_flow(warehouse, tape.stream, sectors)
    result_df = tape.replay(awkward_market, flow, tables.TURNOVER_LEDGER)
    assert_same_rows(
        result_df, run_reference_sql("stream_sector_turnover", awkward_market)
    )


def test_relative_growth_flow_matches_reference_without_state_store(
    warehouse, tape, awkward_market
):
    flow = trades.relative_growth_flow(warehouse, tape.stream)
    result_df = tape.replay(awkward_market, flow, tables.GROWTH)
    assert_same_rows(
        result_df, run_reference_sql("stream_benchmark_relative", awkward_market)
    )
    assert "state" not in (warehouse.root / "_streams" / flow.table.name).names()
