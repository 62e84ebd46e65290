"""Ranking and running aggregates that scale to large or heavily skewed groups."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from betaline.operators.series import preceding_window, cumulative_window
from betaline.session import materialize

SLICE_COL = "_slice"

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based row number in `place`.

    Spark applies the limit both before and after the shuffle (`WindowGroupLimit`), so even a hot
    key shuffles at most `n` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key with all its columns, deduplicating map-side before the shuffle."""
    return top_n_per_key(df, keys, order_by, 1).drop("place")


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition groups into contiguous slices and add the partition ID as `SLICE_COL`.

    Range boundaries are sampled and vary between executions, so materialize the result before
    reading it more than once.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE_COL, spark_partition_id()
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group without forcing a group into a single task."""
    return with_running_sum(df, keys, order_by, lit(1), output_col)


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a running sum per group, distributed across tasks. `value` must not be null."""
    return _with_running_aggregate(
        df, keys, order_by, output_col, value, F.sum, lambda acc, x: zeroifnull(acc) + x
    )


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a running maximum per group without forcing a group into a single task."""
    return _with_running_aggregate(
        df, keys, order_by, output_col, value, F.max, greatest
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    output_col: str,
    value: Column,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate per slice and combine it with the aggregate of preceding slices."""
    group_key = struct(*keys) if keys else lit(0)
    sliced_df = materialize(
        with_range_slices(df, keys, order_by).withColumn("_group", group_key)
    )
    prior_slices_window = preceding_window(
        Window.partitionBy("_group").orderBy(SLICE_COL)
    )
    prefix_df = (
        sliced_df.groupBy("_group", SLICE_COL)
        .agg(agg_fn(value).alias("_carried"))
        .withColumn("_carried", agg_fn(col("_carried")).over(prior_slices_window))
    )
    slice_window = cumulative_window(
        Window.partitionBy("_group", SLICE_COL).orderBy(*order_by)
    )
    return (
        sliced_df.join(prefix_df, ["_group", SLICE_COL])
        .withColumn(
            output_col, combine_fn(col("_carried"), agg_fn(value).over(slice_window))
        )
        .drop("_group", SLICE_COL, "_carried")
    )
