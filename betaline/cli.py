"""Run betaline jobs. Exits with 1 on a data quality failure or an incomplete upstream stage."""

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from betaline import market
from betaline.ingest.universe import create_watchlist, standard_sectors
from betaline.operators.checks import DataQualityError, require_no_rows
from betaline.plans import gates, ingest, published, refresh, updates
from betaline.plans.inputs import InputTables
from betaline.plans.nightly import STAGES, NightlyRun, StageNotReadyError
from betaline.queries import QUERY_PACKAGES, get_all_queries, get_package_queries
from betaline.session import build_session
from betaline.sources.files import read_sector_file
from betaline.sources.inputs import read_input, stream_input
from betaline.sources.run_log import RunLog
from betaline.sources.warehouse import Warehouse
from betaline.streaming import bars, trades

log = logging.getLogger(__name__)

_UPDATE_HANDLERS: dict[str, Callable[[RunLog, InputTables], object]] = {
    "bars": lambda run_log, inputs: refresh.update_bars(run_log, inputs.deliveries()),
    "sectors": lambda run_log, inputs: refresh.update_sectors(
        run_log, inputs.table("metadata_changes"), _today()
    ),
    "predictions": lambda run_log, inputs: refresh.update_predictions(
        run_log, inputs.table("forecast_feed")
    ),
    "sector-history": lambda run_log, inputs: updates.update_sector_history(
        run_log.warehouse, inputs.table("metadata_changes")
    ),
    "frames": lambda run_log, inputs: ingest.stage_frames(
        run_log.warehouse, inputs.table("download_frames")
    ),
    "intraday-bars": lambda run_log, inputs: updates.update_intraday_bars(
        run_log.warehouse, inputs.table("intraday_trades")
    ),
    "spike-alerts": lambda run_log, _: updates.update_spike_alerts(
        run_log.warehouse, updates.stored_closes(run_log.warehouse)
    ),
}

# Stream name -> (flow builder, streaming source table, *static lookup tables).
_STREAMS = {
    "bars": (bars.bar_flow, "bar_feed"),
    "betas": (bars.beta_flow, "bar_feed", "sector_metadata"),
    "feed-quality": (bars.feed_quality_flow, "bar_feed"),
    "minute-bars": (trades.minute_bar_flow, "intraday_trades"),
    "swing-alerts": (trades.swing_alert_flow, "intraday_trades"),
    "turnover": (trades.turnover_flow, "intraday_trades", "sector_metadata"),
    "relative-growth": (trades.relative_growth_flow, "intraday_trades"),
}

_DIRECTORY_HELP = {
    "data": "the folder of input tables",
    "warehouse": "the folder of stored tables",
    "landing": "the folder that holds fetch_date=<day> folders of CSV and JSON files",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("betaline").setLevel(logging.INFO)
    try:
        args.run(args)
    except (DataQualityError, StageNotReadyError) as error:
        log.error("%s", error)
        return 1
    return 0


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for package in QUERY_PACKAGES:
        print(f"{package}:")
        for name, query in get_package_queries(package).items():
            print(f"  {name:26} {query.__doc__}")


def _run_query(args: argparse.Namespace) -> None:
    """Run a named query and show the first rows, or write the full result to Parquet."""
    result_df = get_all_queries()[args.name](_get_spark(args), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _run_nightly(args: argparse.Namespace) -> None:
    """Run the pending stages of the nightly pipeline, or a single stage."""
    spark = _get_spark(args)
    if args.symbols is None:
        watchlists = read_input(spark, args.data, "watchlists")
    else:
        watchlists = create_watchlist(spark, args.symbols)
    if args.sector_file:
        sectors = read_sector_file(spark, args.sector_file)
    elif args.standard_sectors:
        sectors = standard_sectors(spark)
    else:
        sectors = read_input(spark, args.data, "sector_metadata")
    nightly_run = NightlyRun(
        RunLog(_get_warehouse(args), args.run_id),
        read_input(spark, args.data, "bar_feed"),
        watchlists,
        sectors,
        history=args.history,
        as_of=args.as_of,
        strict=args.strict,
    )
    if args.stage:
        nightly_run.run_stage(args.stage)
    else:
        nightly_run.run()


def _run_update(args: argparse.Namespace) -> None:
    """Incrementally update warehouse tables."""
    _UPDATE_HANDLERS[args.name](
        _create_update_run_log(args), InputTables(_get_spark(args), args.data)
    )


def _run_backfill(args: argparse.Namespace) -> None:
    """Backfill each fund's latest beta as of each night from --first to --last."""
    inputs = InputTables(_get_spark(args), args.data)
    feed = inputs.table("bar_feed")
    sectors = inputs.table("sector_metadata")
    updates.backfill_nights(_get_warehouse(args), feed, sectors, args.first, args.last)


def _run_checks(args: argparse.Namespace) -> None:
    """Run model tests on warehouse tables, and quality gates on keys and past predictions."""
    run_log = _create_update_run_log(args)
    report = published.check_models(run_log, args.models)
    gates.check_gates(run_log)
    require_no_rows(report.filter("NOT passed"), "Model tests failed.")


def _run_sql(args: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables and views, and show the first rows."""
    spark = _get_spark(args)
    published.open_warehouse(spark, args.warehouse, args.catalog_prefix)
    spark.sql(args.statement).show(truncate=False)


def _stage_landed_files(args: argparse.Namespace) -> None:
    """Stage the CSV and JSON bar files that have landed since the last run."""
    ingest.stage_landed_files(_get_warehouse(args), args.landing)


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming query that updates a live table."""
    spark = _get_spark(args)
    build_flow, source_table, *lookup_tables = _STREAMS[args.name]
    stream_df = stream_input(spark, args.data, source_table, args.files_per_batch)
    lookups = (read_input(spark, args.data, name) for name in lookup_tables)
    build_flow(_get_warehouse(args), stream_df, *lookups).start(
        args.every
    ).awaitTermination()


def _list_superseded_dirs(args: argparse.Namespace) -> None:
    """List superseded directories that no table uses."""
    warehouse = _get_warehouse(args)
    for table in published.ALL_TABLES:
        for directory in warehouse.superseded(table):
            print(directory)


def _today() -> datetime.date:
    return datetime.datetime.now(datetime.UTC).date()


def _create_update_run_log(args: argparse.Namespace) -> RunLog:
    """Create a run log with a separate run ID so updates don't mark nightly stages complete."""
    return RunLog(_get_warehouse(args), f"{_today()}-daytime")


def _get_spark(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _get_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark(args), args.warehouse, args.catalog_prefix)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("betaline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--catalog-prefix", default="market", help="SQL sees <prefix>_<layer>"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in dir_options:
            subparser.add_argument(
                f"--{option}",
                required=True,
                metavar="DIR",
                help=_DIRECTORY_HELP[option],
            )
        return subparser

    add_command("list", _list_queries)

    query = add_command("query", _run_query, "data")
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument(
        "--output", metavar="DIR", help="a new folder for the rows, as Parquet"
    )

    _add_nightly_options(add_command("nightly", _run_nightly, "data", "warehouse"))
    add_command("update", _run_update, "data", "warehouse").add_argument(
        "name", choices=_UPDATE_HANDLERS
    )

    backfill = add_command("backfill", _run_backfill, "data", "warehouse")
    backfill.add_argument(
        "--first", type=datetime.date.fromisoformat, default=datetime.date.min
    )
    backfill.add_argument(
        "--last", type=datetime.date.fromisoformat, default=datetime.date.max
    )

    models = list(published.MODEL_CHECKS)
    check = add_command("check", _run_checks, "warehouse")
    check.add_argument(
        "--models", nargs="+", choices=models, default=models, metavar="MODEL"
    )

    add_command("sql", _run_sql, "warehouse").add_argument("statement")
    add_command("land", _stage_landed_files, "landing", "warehouse")

    stream = add_command("stream", _run_stream, "data", "warehouse")
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--every", help='keep running, say every "5 minutes", once caught up'
    )
    stream.add_argument("--files-per-batch", type=int)

    add_command("superseded", _list_superseded_dirs, "warehouse")
    return parser


def _add_nightly_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-id", default=str(_today()), help="the same id resumes a run"
    )
    parser.add_argument(
        "--stage", choices=STAGES, help="run this stage, finished or not"
    )
    parser.add_argument(
        "--strict", action="store_true", help="stop when a data test fails"
    )
    parser.add_argument(
        "--history", type=int, default=market.HISTORY_BARS, help="bars per symbol"
    )
    parser.add_argument(
        "--as-of",
        type=datetime.date.fromisoformat,
        help="train up to this day, not the last beta",
    )
    parser.add_argument(
        "--symbols",
        nargs="?",
        const=market.STANDARD_SYMBOLS,
        help="comma-separated, instead of the watchlists; by itself, the twelve standard funds",
    )
    sector_group = parser.add_mutually_exclusive_group()
    sector_group.add_argument(
        "--sector-file", metavar="CSV", help="instead of the sector table"
    )
    sector_group.add_argument(
        "--standard-sectors", action="store_true", help="use the built-in weights"
    )
