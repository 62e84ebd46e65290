"""Streaming jobs that consume the bar feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    struct,
    trunc,
    when,
    zeroifnull,
)

from betaline.ingest.feed import (
    DELIVERY_ORDER,
    accepted_rows,
    parse_feed,
    rejected_rows,
)
from betaline.market import BENCHMARK
from betaline.marts.bars import BAR_KEY, BAR_VALUE_COLUMNS
from betaline.marts.volatility import latest_betas, with_weighted_impact
from betaline.operators.changes import DELETED_COL
from betaline.operators.series import semi_join_on_date
from betaline.quality.feed import count_received_rows, count_redeliveries
from betaline.session import run_writes_concurrently
from betaline.sources.warehouse import Load, Warehouse
from betaline.streaming import tables
from betaline.streaming.runner import StreamingJob


def bar_flow(warehouse: Warehouse, feed: DataFrame) -> StreamingJob:
    """Build a job that upserts the latest delivery of each bar and quarantines rejected rows."""

    def write_batch(batch: DataFrame, load: Load) -> None:
        deliveries = _parse_deliveries(batch, *BAR_VALUE_COLUMNS)
        run_writes_concurrently(
            warehouse.spark,
            lambda: warehouse.accumulate(
                tables.BARS, deliveries, _get_latest_deliveries, load
            ),
            lambda: warehouse.append(tables.REJECTED_BARS, rejected_rows(batch), load),
        )

    return StreamingJob(warehouse, tables.BARS, feed, write_batch)


def beta_flow(
    warehouse: Warehouse,
    feed: DataFrame,
    sectors: DataFrame,
    benchmark: str = BENCHMARK,
) -> StreamingJob:
    """Build a job that incrementally updates each fund's latest beta.

    Only funds that a batch can affect are recomputed, reading just the months their windows span.
    """

    def write_batch(batch: DataFrame, load: Load) -> None:
        changed_closes = warehouse.accumulate(
            tables.CLOSES,
            _parse_deliveries(batch, "close"),
            _get_latest_deliveries,
            load,
        )
        benchmark_changes = changed_closes.filter(col("symbol") == benchmark)
        _, affected_funds = run_writes_concurrently(
            warehouse.spark,
            lambda: warehouse.accumulate(
                tables.BENCHMARK_CLOSES, benchmark_changes, _get_latest_deliveries, load
            ),
            lambda: _get_funds_to_recompute(warehouse, changed_closes, benchmark),
        )
        months = sequence(
            trunc("needs_from", "month"), "last_date", expr("INTERVAL 1 MONTH")
        )
        closes = warehouse.read(
            tables.CLOSES, affected_funds.select(explode(months).alias("date"))
        )
        fund_closes = closes.join(affected_funds, "symbol").filter(
            col("date") >= col("needs_from")
        )
        benchmark_closes = warehouse.read(tables.BENCHMARK_CLOSES)
        betas = latest_betas(
            fund_closes.select(*benchmark_closes.columns).union(benchmark_closes),
            benchmark,
        )
        # Correcting a close to null can remove a fund's only return pair, which deletes its row.
        changes = with_weighted_impact(
            affected_funds.select("symbol").join(betas, "symbol", "left"), sectors
        )
        warehouse.merge(
            tables.LATEST_BETAS, changes.withColumn(DELETED_COL, isnull("date"))
        )

    return StreamingJob(warehouse, tables.LATEST_BETAS, feed, write_batch)


def feed_quality_flow(warehouse: Warehouse, feed: DataFrame) -> StreamingJob:
    """Build a job that counts rejects, null closes, duplicates and corrections per fetch date.

    An out-of-order delivery changes how adjacent deliveries are classified, so the full history
    is stored. Counts for the bars in a batch are computed with and without that batch, and the
    delta is added to the stored counts.
    """

    def write_batch(batch: DataFrame, load: Load) -> None:
        parsed = parse_feed(batch).withColumn("batch", lit(load.batch))
        appended = warehouse.append(tables.DELIVERIES, parsed, load)
        accepted = appended.dropna(subset=BAR_KEY)
        history = warehouse.read(tables.DELIVERIES, accepted).filter(
            col("batch") < load.batch
        )
        matching_history = _get_matching_bars(history, accepted)

        counts = stored_counts = warehouse.read(tables.FEED_QUALITY)
        negated_counts = {name: -col(name) for name in ("repeats", "corrections")}
        for delta in (
            count_received_rows(appended),
            count_redeliveries(matching_history.unionByName(accepted)),
            count_redeliveries(matching_history).withColumns(negated_counts),
        ):
            counts = counts.unionByName(delta, allowMissingColumns=True)
        totals = (
            zeroifnull(F.sum(name)).alias(name) for name in stored_counts.columns[1:]
        )
        warehouse.replace(
            tables.FEED_QUALITY, counts.groupBy("fetch_date").agg(*totals), load
        )

    return StreamingJob(warehouse, tables.FEED_QUALITY, feed, write_batch)


def _parse_deliveries(batch: DataFrame, *value_columns: str) -> DataFrame:
    accepted = accepted_rows(batch).select(*BAR_KEY, *DELIVERY_ORDER, *value_columns)
    return accepted.withColumn("deliveries", lit(1))


def _get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery and the total delivery count for each bar."""
    value_columns = deliveries.drop(*BAR_KEY, *DELIVERY_ORDER, "deliveries").columns
    latest = deliveries.groupBy(*BAR_KEY).agg(
        F.max(struct(*DELIVERY_ORDER, *value_columns)).alias("newest"),
        F.sum("deliveries").alias("deliveries"),
    )
    return latest.select(*BAR_KEY, "newest.*", "deliveries")


def _get_matching_bars(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    keys = accepted.select(*BAR_KEY).distinct()
    return semi_join_on_date(stored, accepted).join(keys, list(BAR_KEY), "left_semi")


def _get_funds_to_recompute(
    warehouse: Warehouse, changed_closes: DataFrame, benchmark: str
) -> DataFrame:
    """Extend each fund's stored date range and return the funds affected by `changed_closes`.

    A changed benchmark close affects every fund whose `last_date` is on or after that date.
    Closes before a fund's `needs_from` cannot be part of its new window.
    """
    is_benchmark = col("symbol") == benchmark
    date = col("date")
    earliest_benchmark_change = (
        changed_closes.filter(is_benchmark).select(F.min(date)).scalar()
    )
    incoming_spans = changed_closes.filter(~is_benchmark).select(
        "symbol",
        date.alias("first_date"),
        date.alias("last_date"),
        lit(True).alias("moved"),
    )
    is_affected = col("moved") | (col("last_date") >= earliest_benchmark_change)
    spans = (
        warehouse.read(tables.FUND_SPANS)
        .unionByName(incoming_spans, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.max("moved").alias("moved"),
        )
        .join(
            _get_reusable_window_starts(warehouse, changed_closes, benchmark),
            "symbol",
            "left",
        )
        .withColumn(
            "needs_from", when(is_affected, coalesce("needs_from", "first_date"))
        )
    )
    return warehouse.replace(tables.FUND_SPANS, spans).dropna(subset="needs_from")


def _get_reusable_window_starts(
    warehouse: Warehouse, changed_closes: DataFrame, benchmark: str
) -> DataFrame:
    """Return the stored window start for each fund whose new window cannot start earlier.

    Only a null close for the fund or the benchmark can remove a return pair from a window.
    """
    null_close_symbols = (
        changed_closes.filter(col("close").isNull()).select("symbol").distinct()
    )
    benchmark_null_count = (
        null_close_symbols.filter(col("symbol") == benchmark)
        .select(count("*"))
        .scalar()
    )
    stored_betas = warehouse.read(tables.LATEST_BETAS).filter(benchmark_null_count == 0)
    return stored_betas.join(null_close_symbols, "symbol", "left_anti").select(
        "symbol", "needs_from"
    )
