"""In-process tests for the CLI commands."""

from pathlib import Path

import pytest

from betaline.cli import main
from betaline.market import STANDARD_SYMBOLS
from betaline.plans import tables
from betaline.plans.inputs import InputTables
from betaline.queries import get_all_queries
from betaline.streaming import tables as live_tables
from tests.support import assert_same_rows, run_reference_sql


@pytest.fixture
def run(warehouse):
    def run_command(*args):
        return main(
            [
                "--catalog-prefix",
                warehouse.name,
                *args,
                "--warehouse",
                warehouse.root.path,
            ]
        )

    return run_command


def test_list_prints_query_names_and_descriptions(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.__doc__ in stdout
        for name, query in get_all_queries().items()
    )


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name for name in get_all_queries() if f"| `{name}` |" not in documentation
    ] == []


def test_query_writes_results_to_parquet(spark, awkward_market, tmp_path):
    output_path = str(tmp_path / "rows")
    assert (
        main(["query", "daily_bars", "--data", awkward_market, "--output", output_path])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path), run_reference_sql("daily_bars", awkward_market)
    )


def test_out_of_order_stage_exits_with_error(run, awkward_market):
    assert run("nightly", "--data", awkward_market, "--stage", "forecast") == 1


@pytest.mark.parametrize(
    "job, table, definition",
    [
        ("frames", tables.FRAME_STAGE, "frames_to_bars"),
    ],
)
def test_update_is_idempotent(run, warehouse, awkward_market, job, table, definition):
    warehouse.replace(tables.RAW, InputTables(warehouse.spark, awkward_market).bars())
    for _ in range(2):
        assert run("update", job, "--data", awkward_market) == 0
    assert_same_rows(
        warehouse.read(table), run_reference_sql(definition, awkward_market)
    )


def test_stream_processes_backlog(run, warehouse, awkward_market):
    assert (
        run("stream", "turnover", "--data", awkward_market, "--files-per-batch", "1")
        == 0
    )
    turnover_df = warehouse.read(live_tables.SECTOR_TURNOVER)
    assert_same_rows(
        turnover_df, run_reference_sql("stream_sector_turnover", awkward_market)
    )
