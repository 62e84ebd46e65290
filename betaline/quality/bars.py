"""Data quality checks for stored bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    lead,
    least,
    lower,
    upper,
    when,
)

from betaline.market import BENCHMARK
from betaline.marts.bars import BAR_KEY, BAR_VALUE_COLUMNS, PRICE_COLUMNS
from betaline.operators.as_of import join_as_of_date
from betaline.operators.series import (
    preceding_window,
    calendar_window,
    symbol_window,
    join_calendar,
    cumulative_window,
    with_run_start,
)

# New shares per old share in common splits. Their reciprocals are the common reverse splits.
COMMON_SPLIT_RATIOS = (1.5, 2.0, 3.0, 4.0, 5.0, 10.0)
SPLIT_MATCH_BOUNDS = (0.92, 1.08)


def find_duplicate_keys(raw_df: DataFrame) -> DataFrame:
    """Return duplicate (symbol, date) keys with total (`copies`) and distinct (`versions`) counts."""
    versions_df = raw_df.groupBy(*BAR_KEY, *BAR_VALUE_COLUMNS).count()
    key_counts_df = versions_df.groupBy(*BAR_KEY).agg(
        F.sum("count").alias("copies"), count("*").alias("versions")
    )
    return key_counts_df.filter(col("copies") > 1)


def find_rule_violations(bars_df: DataFrame) -> DataFrame:
    """Return one row per bar and violated validation `rule`."""
    low, high = col("low"), col("high")
    is_out_of_range = (least("open", "close") < low) | (
        greatest("open", "close") > high
    )
    rules = {
        "missing_price": sum(map(col, PRICE_COLUMNS)).isNull(),
        "non_positive_price": least(*PRICE_COLUMNS) <= 0,
        "high_below_low": high < low,
        "outside_range": (low <= high) & is_out_of_range,
        "negative_volume": col("volume") < 0,
    }
    results_df = bars_df.withColumns(rules).unpivot(
        list(BAR_KEY), list(rules), "rule", "is_broken"
    )
    return results_df.filter("is_broken").drop("is_broken")


def missing_sessions(closes_df: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return ranges of benchmark sessions that are missing between each fund's first and last bar.

    Gaps are detected as jumps in the session number between consecutive bars, which avoids
    generating a row for every missing date.
    """
    window = symbol_window()
    is_endpoint = lag("date").over(window).isNull() | lead("date").over(window).isNull()
    boundaries_df = (
        join_calendar(closes_df, build_session_calendar(closes_df, benchmark))
        .withColumn("is_post", col("is_session") | is_endpoint)
        .filter("is_post")
    )
    gaps_df = boundaries_df.select(
        "symbol",
        lag("next_session").over(window).alias("gap_start"),
        col("previous_session").alias("gap_end"),
        (col("sessions_before") - lag("sessions_so_far").over(window)).alias(
            "missing_sessions"
        ),
    )
    return gaps_df.filter(col("missing_sessions") > 0)


def build_session_calendar(bars_df: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Return session counts and the previous and next session for each date in `bars_df`.

    A trading session is a date on which the benchmark has a bar.
    """
    dates_df = bars_df.groupBy("date").agg(
        F.max(col("symbol") == benchmark).alias("is_session")
    )
    session_date = when(col("is_session"), col("date"))
    before_window = preceding_window(calendar_window())
    after_window = preceding_window(Window.orderBy(desc("date")))
    return dates_df.withColumns(
        {
            "sessions_before": count(session_date).over(before_window),
            "sessions_so_far": count(session_date).over(
                cumulative_window(calendar_window())
            ),
            "sessions_after": count(session_date).over(after_window),
            "previous_session": F.max(session_date).over(before_window),
            "next_session": F.min(session_date).over(after_window),
        }
    )


def find_stale_price_runs(closes_df: DataFrame, min_bars: int = 5) -> DataFrame:
    """Return runs of at least `min_bars` consecutive bars with an identical close."""
    return (
        with_run_start(closes_df, symbol_window(), col("close"), "run")
        .groupBy("symbol", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("close").alias("bars"),
            F.max("close").alias("close"),
        )
        .filter(col("bars") >= min_bars)
        .drop("run")
    )


def find_suspected_splits(
    closes_df: DataFrame, corporate_actions_df: DataFrame
) -> DataFrame:
    """Return price jumps near a common split ratio, flagging whether a split was `reported`."""
    jumps_df = (
        closes_df.filter(col("close") > 0)
        .select(
            *BAR_KEY,
            lag("date").over(symbol_window()).alias("previous_date"),
            (lag("close").over(symbol_window()) / col("close")).alias("price_ratio"),
        )
        .withColumn("split_ratio", match_split_ratio(col("price_ratio")))
        .filter(col("split_ratio").isNotNull())
    )
    splits_df = corporate_actions_df.filter(lower("kind") == "split")
    split_dates_df = (
        splits_df.select(upper("symbol").alias("symbol"), "ex_date").dropna().distinct()
    )
    is_reported = (col("ex_date") > col("previous_date")).eqNullSafe(True)
    return join_as_of_date(
        jumps_df, split_dates_df, ["symbol"], since="ex_date"
    ).select(*BAR_KEY, "price_ratio", "split_ratio", is_reported.alias("reported"))


def match_split_ratio(price_ratio: Column) -> Column:
    """Return the common split ratio within tolerance of `price_ratio` (old / new price), or null."""
    ratios = [*COMMON_SPLIT_RATIOS, *(1 / ratio for ratio in COMMON_SPLIT_RATIOS)]
    return coalesce(
        *(
            when((price_ratio / ratio).between(*SPLIT_MATCH_BOUNDS), ratio)
            for ratio in ratios
        )
    )
