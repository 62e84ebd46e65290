"""Tests for warehouse ingestion. Bars, error pages and malformed lines are synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from betaline.ingest.feed import accepted_rows
from betaline.ingest.frames import audit_downloads, frame_bars, find_malformed_downloads
from betaline.ingest.universe import create_watchlist, build_universe
from betaline.operators.checks import DataQualityError
from betaline.plans import ingest, tables
from tests.support import (
    configured,
    day,
    make_df,
    moment,
    collect_sorted_rows,
    stopped_at,
)

BAR_COLUMNS = ("symbol", "date", "close")


def feed(*bars):
    return make_df(
        "bar_feed",
        [
            (row_id, moment("02:30"), symbol, str(date), "1", "1", "1", close, "1")
            for row_id, (symbol, date, close) in enumerate(bars)
        ],
    )


def test_standard_universe_has_twelve_funds(spark):
    assert build_universe(create_watchlist(spark)).count() == 12


def test_missing_feed_column_defaults_to_null():
    accepted_df = accepted_rows(feed(("A", day(0), "5")).drop("volume"))
    assert collect_sorted_rows(accepted_df, "close", "volume") == [(5.0, None)]


def test_full_refresh_keeps_first_record_per_key_for_latest_dates(spark, warehouse):
    ingest.full_refresh(
        warehouse, feed(("OLD", day(0), "1")), create_watchlist(spark, "OLD")
    )
    feed_df = feed(
        (" a", day(0), "1"),
        ("A", day(1), "n/a"),
        ("a ", day(1), "2"),
        ("A", day(2), "3"),
        ("A", "NaT", "4"),
        ("UNWATCHED", day(2), "5"),
    )
    raw_df = ingest.full_refresh(
        warehouse, feed_df, create_watchlist(spark, "a,, OLD"), history=2
    )
    assert collect_sorted_rows(raw_df, *BAR_COLUMNS) == [
        ("A", day(1), None),
        ("A", day(2), 3.0),
    ]
    assert collect_sorted_rows(
        spark.table(warehouse.catalog_name(tables.RAW))
    ) == collect_sorted_rows(raw_df)
    assert spark.table(warehouse.catalog_name(tables.STAGE)).count() == 4
    assert collect_sorted_rows(warehouse.read(tables.SKIPPED_SYMBOLS)) == [("OLD",)]


@pytest.mark.parametrize("symbols, problem", [(" , ", "no symbol"), ("B", "no bar")])
def test_empty_full_refresh_raises_and_preserves_raw_table(
    spark, warehouse, symbols, problem
):
    feed_df = feed(("A", day(0), "1"))
    warehouse.replace(tables.RAW, accepted_rows(feed_df))
    with pytest.raises(DataQualityError, match=problem):
        ingest.full_refresh(warehouse, feed_df, create_watchlist(spark, symbols))
    assert collect_sorted_rows(warehouse.read(tables.RAW), *BAR_COLUMNS) == [
        ("A", day(0), 1.0)
    ]


def test_rejected_rows_are_quarantined_once_with_raw_values(warehouse):
    feed_df = feed(("A", day(0), "1"), ("  ", "soon", "2"), (" b", "2023-02-29", "1,0"))
    for _ in range(2):
        ingest.stage_feed(warehouse, feed_df, "monday")
    assert collect_sorted_rows(warehouse.read(tables.STAGE), *BAR_COLUMNS) == [
        ("A", day(0), 1.0)
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.REJECTED_ROWS), *BAR_COLUMNS, "reject_reason"
    ) == [
        ("  ", "soon", "2", "no_symbol"),
        (" b", "2023-02-29", "1,0", "bad_date"),
    ]


def test_stage_frames_selects_requested_ticker_and_reports_malformed_payloads(
    warehouse,
):
    wide_payload = (
        '{"columns": [["Close", "SPY"], ["Close", "XLK"], ["Volume", "SPY"]],'
        ' "index": ["2024-01-01", "2024-01-01T09:30", "NaT", "2024-01-02"],'
        ' "data": [[1, "2.5", 3], [4, 5, 6]]}'
    )
    responses = [
        ("xlk", wide_payload),
        ("ALIAS", wide_payload),
        ("A", wide_payload[:-2]),
        ("A", "{}"),
        ("A", None),
    ]
    downloads = [
        (n, symbol, day(0), 1, payload, None)
        for n, (symbol, payload) in enumerate(responses)
    ]
    bars_df = ingest.stage_frames(warehouse, make_df("download_frames", downloads))
    assert collect_sorted_rows(bars_df, *BAR_COLUMNS, "volume") == [
        ("ALIAS", day(0), 1.0, 3),
        ("ALIAS", day(1), None, None),
        ("XLK", day(0), 2.5, None),
        ("XLK", day(1), None, None),
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.UNREADABLE_FRAMES), "download_id", "problem"
    ) == [
        (2, "not_a_json_object"),
        (3, "wrong_shape"),
        (4, "no_payload"),
    ]


def test_payload_must_be_a_single_well_formed_frame():
    valid_payload = '{"columns": [["Close"]], "index": ["2024-01-01"], "data": [[1]]}'
    expected_errors = {
        f" {valid_payload}\n": None,
        f"{valid_payload}<html>502": "not_a_json_object",
        valid_payload + valid_payload: "not_a_json_object",
        f"{valid_payload}, {valid_payload}": "not_a_json_object",
        valid_payload + ', {"seal": 1}]}': "not_a_json_object",
        f"[{valid_payload}]": "not_a_json_object",
        valid_payload.replace('"Close"', '{"a": 1}'): "wrong_shape",
        valid_payload.replace('"Close"', '"Close", 7'): "wrong_shape",
    }
    rows = [
        (n, "A", day(n), 1, payload, None) for n, payload in enumerate(expected_errors)
    ]
    downloads_df = make_df("download_frames", rows)
    assert collect_sorted_rows(frame_bars(downloads_df), "download_id", "close") == [
        (0, 1.0)
    ]
    actual_errors = collect_sorted_rows(
        find_malformed_downloads(downloads_df), "download_id", "problem"
    )
    assert actual_errors == list(enumerate(expected_errors.values()))[1:]
    assert collect_sorted_rows(
        audit_downloads(downloads_df).filter("status = 'loaded'"), "run_date"
    ) == [(day(0),)]


def test_unclosed_quote_rejects_only_its_line_and_large_csv_is_split(
    warehouse, tmp_path
):
    partition_dir = tmp_path / "landing" / f"fetch_date={day(0)}"
    partition_dir.mkdir(parents=True)
    truncated_lines = ['1000,"A","2024-01-0', '1001,A,2024-01-01,1,1,1,1,"12']
    valid_lines = [f"{n},A,{day(n)},1,1,1,5,1" for n in range(100)]
    escaped_line = r'100,"x\\n\ny",2024-01-01,1,1,1,"5\r\n",1'
    lines = [
        "row_id,symbol,date,open,high,low,close,volume",
        valid_lines[0],
        *truncated_lines,
        *valid_lines[1:],
        escaped_line,
    ]
    (partition_dir / "a.csv").write_text("\n".join(lines))
    partition_ids = set()

    def accepted_rows_spy(df):
        partition_ids.update(df.select(spark_partition_id()).collect())
        return accepted_rows(df)

    with (
        configured({"spark.sql.files.maxPartitionBytes": "1000"}),
        patch.object(ingest, "accepted_rows", accepted_rows_spy),
    ):
        staged_df = ingest.stage_landed_files(warehouse, str(partition_dir.parent))
    assert collect_sorted_rows(staged_df, "symbol", "close") == [("A", 5.0)] * 100 + [
        ("X\\N\nY", 5.0)
    ]
    assert len(partition_ids) > 1
    rejected_lines = collect_sorted_rows(
        warehouse.read(tables.REJECTED_LINES), "unreadable_line"
    )
    assert rejected_lines == [(line,) for line in truncated_lines]


def test_landed_files_load_exactly_once_across_restarts_and_new_arrivals(
    warehouse, tmp_path
):
    def write_landing_file(day_offset, filename, *lines):
        partition_dir = tmp_path / "landing" / f"fetch_date={day(day_offset)}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / filename).write_text("\n".join(lines))

    def load():
        return ingest.stage_landed_files(warehouse, str(tmp_path / "landing"))

    header = "row_id,symbol,date,open,high,low,close,volume"
    write_landing_file(
        0,
        "a.csv",
        header,
        '1,a,2024-01-01,"1,0","x""y""",1,5,1',
        "<html>",
        "2,,,1,1,1,1,1",
    )
    with stopped_at(tables.LANDED_STAGE, committed=True):
        load()
    write_landing_file(
        1,
        "b.json",
        '{"row_id": 3, "symbol": "B", "date": "2024-01-02", "close": 6}',
        '{"row',
    )
    load()
    assert collect_sorted_rows(load(), "source_format", "fetch_date", *BAR_COLUMNS) == [
        ("csv", day(0), "A", day(0), 5.0),
        ("json", day(1), "B", day(1), 6.0),
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.REJECTED_LINES), "reject_reason", "unreadable_line"
    ) == [
        ("no_symbol", None),
        ("unreadable", "<html>"),
        ("unreadable", '{"row'),
    ]


def test_incremental_load_does_not_rewrite_earlier_partitions(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("betaline.sources.warehouse.MAX_FOLDERS_PER_PARTITION", 1)
    target_tables = (tables.LANDED_STAGE, tables.REJECTED_LINES)
    files_by_run = []
    for day_offset in range(2):
        partition_dir = tmp_path / "landing" / f"fetch_date={day(day_offset)}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "bars.csv").write_text(
            f"{day_offset},A,{day(day_offset)},1,1,1,1,1\n<html>"
        )
        ingest.stage_landed_files(warehouse, str(partition_dir.parent))
        files_by_run.append(
            {
                file
                for table in target_tables
                for file in warehouse.read(table).inputFiles()
            }
        )
    assert len(files_by_run[0]) == 2 and files_by_run[0] < files_by_run[1]
