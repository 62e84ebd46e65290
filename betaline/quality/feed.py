"""Profiling and data quality checks for the bar feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    max_by,
    min_by,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from betaline.ingest.feed import DELIVERY_ORDER
from betaline.market import BENCHMARK
from betaline.marts.bars import BAR_KEY
from betaline.operators.ranking import SLICE_COL, with_range_slices
from betaline.operators.series import calendar_window, join_calendar, cumulative_window
from betaline.quality.bars import build_session_calendar


def profile_deliveries(accepted_df: DataFrame) -> DataFrame:
    """Return row, distinct bar and null counts and the date range per symbol, plus a total row."""
    bar_counts_df = accepted_df.groupBy(*BAR_KEY).agg(
        count("*").alias("rows"),
        count("close").alias("closes"),
        count("volume").alias("volumes"),
    )
    row_count = col("rows")
    metrics = [
        zeroifnull(F.sum(row_count)).alias("total_rows"),
        count("symbol").alias("distinct_pairs"),
        zeroifnull(F.sum(row_count - col("closes"))).alias("null_closes"),
        zeroifnull(F.sum(row_count - col("volumes"))).alias("null_volumes"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ]
    # A rollup would omit the total row for an empty feed. Both branches reuse the BAR_KEY shuffle.
    profile_df = bar_counts_df.groupBy("symbol").agg(*metrics)
    profile_df = profile_df.unionByName(
        bar_counts_df.agg(*metrics), allowMissingColumns=True
    )
    return profile_df.select(col("symbol").isNull().alias("is_total"), "*")


def compute_delivery_coverage(
    universe_df: DataFrame, accepted_df: DataFrame, benchmark: str = BENCHMARK
) -> DataFrame:
    """Classify each universe symbol as 'missing', 'stale' or 'current' relative to the benchmark."""
    bar_keys_df = accepted_df.select(*BAR_KEY).distinct()
    symbol_stats_df = bar_keys_df.groupBy("symbol").agg(
        count("*").alias("bars"), F.max("date").alias("date")
    )
    coverage_df = join_calendar(
        symbol_stats_df, build_session_calendar(bar_keys_df, benchmark)
    )
    session_lag = col("sessions_after")
    status = (
        when(session_lag.isNull(), "missing")
        .when(session_lag > 0, "stale")
        .otherwise("current")
    )
    return universe_df.join(coverage_df, "symbol", "left").select(
        "symbol",
        zeroifnull("bars").alias("bars"),
        col("date").alias("last_date"),
        session_lag.alias("sessions_behind"),
        status.alias("status"),
    )


def estimate_distinct_keys(accepted_df: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct symbols, bars and cumulative bars per fetch date using HyperLogLog.

    Only sketches of `2 ** precision` registers are shuffled. The default precision gives a
    relative error of about 0.8%.
    """
    sketches_df = accepted_df.groupBy(_fetch_date()).agg(
        count("*").alias("accepted_rows"),
        hll_sketch_agg(xxhash64("symbol"), precision).alias("symbols"),
        hll_sketch_agg(xxhash64(*BAR_KEY), precision).alias("bars"),
    )
    cumulative_sketch = hll_union_agg("bars").over(
        cumulative_window(calendar_window("fetch_date"))
    )
    return sketches_df.withColumn("bars_to_date", cumulative_sketch).withColumns(
        {
            name: _estimate_cardinality(name)
            for name in ("symbols", "bars", "bars_to_date")
        }
    )


def count_received_rows(parsed_df: DataFrame) -> DataFrame:
    """Count received rows, rejected rows and accepted rows with a null close per fetch date."""
    is_rejected = col("symbol").isNull() | col("date").isNull()
    return parsed_df.groupBy(_fetch_date()).agg(
        count("*").alias("received"),
        count_if(is_rejected).alias("rejected"),
        count_if(~is_rejected & col("close").isNull()).alias("null_closes"),
    )


def count_redeliveries(accepted_df: DataFrame) -> DataFrame:
    """Count redeliveries (`repeats`) and those that changed the close (`corrections`) per fetch date.

    A bar can be redelivered any number of times, so rows are compared within range slices to
    handle skew. Only the first and last close per slice and fetch date are compared across slices.
    """
    close = col("close")
    segment_keys = [*BAR_KEY, SLICE_COL, "fetch_date"]
    segment_window = Window.partitionBy(*segment_keys).orderBy(*DELIVERY_ORDER)
    sliced_df = with_range_slices(accepted_df, BAR_KEY, DELIVERY_ORDER).select(
        "*", _fetch_date()
    )
    numbered_df = sliced_df.withColumns(
        {
            "at": row_number().over(segment_window),
            "differs": ~close.eqNullSafe(lag(close).over(segment_window)),
        }
    )
    segments_df = numbered_df.groupBy(*segment_keys).agg(
        count("*").alias("rows"),
        count_if((col("at") > 1) & col("differs")).alias("changes"),
        min_by(close, "at").alias("first_close"),
        max_by(close, "at").alias("last_close"),
    )
    bar_window = Window.partitionBy(*BAR_KEY).orderBy(SLICE_COL, "fetch_date")
    has_prior_segment = row_number().over(bar_window) > 1
    close_changed = ~col("first_close").eqNullSafe(lag("last_close").over(bar_window))
    counts = {
        "repeats": col("rows") - 1 + has_prior_segment.cast("int"),
        "corrections": col("changes") + (has_prior_segment & close_changed).cast("int"),
    }
    by_fetch_date = segments_df.withColumns(counts).groupBy("fetch_date")
    return by_fetch_date.agg(*(F.sum(name).alias(name) for name in counts))


def _estimate_cardinality(sketch_col: str) -> Column:
    """Estimate cardinality after a self-union, as unmerged estimates depend on insertion order."""
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))


def _fetch_date() -> Column:
    return col("fetched_at").cast("date").alias("fetch_date")
