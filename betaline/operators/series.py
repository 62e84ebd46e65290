"""Operators for daily time series, the only groups that are safe to process in a single task.

With one row per date, a series has at most a few thousand rows regardless of table size or skew.
All windows and packed arrays in this module rely on that bound, so callers must first reduce
their input to one row per key and date.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lag,
    sort_array,
    struct,
    when,
)


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def calendar_window(date_col: str = "date") -> WindowSpec:
    """Return an unpartitioned window ordered by date, safe for tables with one row per date."""
    return Window.orderBy(date_col)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame covering all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame covering all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def join_calendar(
    df: DataFrame, calendar_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a narrow table with one row per date, which is small enough to broadcast."""
    return df.join(broadcast(calendar_df), "date", how)


def semi_join_on_date(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the rows whose date appears in `other_df`, without shuffling `df`."""
    return join_calendar(df, other_df.select("date").distinct(), "left_semi").select(
        *df.columns
    )


def with_run_start(
    df: DataFrame, window: WindowSpec, value: Column, output_col: str
) -> DataFrame:
    """Add the 1-based row number at which the current run of equal values started."""
    row_number = F.row_number().over(window)
    is_run_start = (row_number == 1) | ~value.eqNullSafe(lag(value).over(window))
    run_starts_df = df.withColumn(output_col, when(is_run_start, row_number))
    return run_starts_df.withColumn(
        output_col, F.max(output_col).over(cumulative_window(window))
    )


def with_streak(
    df: DataFrame, window: WindowSpec, value: Column, output_col: str
) -> DataFrame:
    """Add the number of consecutive rows with the same value, ending at the current row."""
    run_starts_df = with_run_start(df, window, value, output_col)
    return run_starts_df.withColumn(
        output_col, F.row_number().over(window) - col(output_col) + 1
    )


def pack_series(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per symbol, with `date` and the given columns as arrays sorted by date.

    Recursive models need the full series at once. Packing lets many series share one Arrow batch
    and one NumPy call, avoiding the per-group Python overhead of a grouped map.
    """
    points = sort_array(collect_list(struct("date", *columns)))
    packed_df = df.groupBy("symbol").agg(points.alias("points"))
    return packed_df.select(
        "symbol", *(col(f"points.{c}").alias(c) for c in ("date", *columns))
    )
