"""Exact median for groups that are too large to sort or hold in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    get,
    lit,
    percentile,
    percentile_approx,
    try_divide,
    when,
)

from betaline.functions.numeric import clamp
from betaline.session import materialize

_NUM_QUANTILES = 1000
_QUANTILE_MARGIN = 2


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    max_candidates: int = 100_000,
) -> DataFrame:
    """Return the exact median of `value_col` for each group. Keys and values must not be null.

    Each pass computes approximate quantiles within the current bounds on the median and cuts the
    number of candidates by more than 100x. Once few candidates remain, all other values are
    clamped to the bounds, which preserves the median, and the result is computed from value
    counts. `df` is scanned once per pass but never shuffled, so it should be materialized.
    """
    keys = list(keys)
    values_df = df.select(*keys, col(value_col).alias("_value"))
    bounded_df = values_df.withColumns({"_low": lit(-math.inf), "_high": lit(math.inf)})
    while True:
        bounds_df = materialize(_narrow_bounds(bounded_df, keys))
        bounded_df = values_df.join(bounds_df, keys)
        if bounds_df.filter(col("_candidates") > max_candidates).isEmpty():
            break
    clamped_value = clamp(col("_value"), col("_low"), col("_high"))
    counts_df = bounded_df.groupBy(*keys, clamped_value.alias("_value")).count()
    return counts_df.groupBy(*keys).agg(
        percentile("_value", 0.5, col("count")).alias(output_col)
    )


def _narrow_bounds(bounded_df: DataFrame, keys: list[str]) -> DataFrame:
    """Narrow the bounds on each median, with a margin well above the quantile sketch's error bound."""
    value = col("_value")
    candidate = when((value > col("_low")) & (value < col("_high")), value)
    probabilities = expr(
        f"array({', '.join(f'{i / _NUM_QUANTILES}D' for i in range(_NUM_QUANTILES + 1))})"
    )
    quantiles_df = bounded_df.groupBy(*keys, "_low", "_high").agg(
        (count("*") / 2 - count_if(value <= col("_low"))).alias("_middle"),
        count(candidate).alias("_inside"),
        percentile_approx(candidate, probabilities, 4 * _NUM_QUANTILES).alias("_cuts"),
    )
    quantiles_per_value = try_divide(lit(_NUM_QUANTILES), "_inside")
    lower_index = floor((col("_middle") - 1) * quantiles_per_value) - _QUANTILE_MARGIN
    upper_index = ceil((col("_middle") + 1) * quantiles_per_value) + _QUANTILE_MARGIN
    # A lower index below the array or an upper index above it yields null, keeping the old bound.
    # An index out of range in the other direction is clamped to the nearest quantile.
    lower_bound = get("_cuts", clamp(lower_index, -1, _NUM_QUANTILES).cast("int"))
    upper_bound = get("_cuts", clamp(upper_index, 0, _NUM_QUANTILES + 1).cast("int"))
    return quantiles_df.select(
        *keys,
        coalesce(lower_bound, "_low").alias("_low"),
        coalesce(upper_bound, "_high").alias("_high"),
        (col("_inside") * (2 * _QUANTILE_MARGIN + 3) / _NUM_QUANTILES).alias(
            "_candidates"
        ),
    )
