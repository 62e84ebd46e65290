"""Rolling window aggregates that use block decomposition to reduce the work per row.

Spark recomputes a sliding frame for every row. Differencing cumulative sums would avoid that, but
a single outlier would then degrade the precision of every later window. Instead, each frame is
built from short rolling blocks: a 91-row sum adds the 13-row sums at lags 0, 13, ... 78.
This takes a fifth of the operations, needs no extra sort, and keeps each result bitwise
independent of rows outside its window.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from betaline.operators.columns import with_columns_once
from betaline.operators.series import preceding_window, symbol_window, cumulative_window


def with_rolling_sums(
    df: DataFrame,
    window: WindowSpec,
    terms: Mapping[str, Column],
    frame_lengths: Mapping[str, int],
    block: int = 13,
) -> DataFrame:
    """Add a struct column of rolling sums for each frame, ending at the current row.

    The struct holds the frame's row count in `rows` and the sum of each term. Sums ignore nulls
    and are null if every value is null. Shorter frames are reused as blocks of longer ones.
    """
    lengths = sorted(set(frame_lengths.values()))
    frame_blocks = {
        length: _split_frame_into_blocks(length, [block, *lengths[:i]])
        for i, length in enumerate(lengths)
    }
    widths = {width for blocks in frame_blocks.values() for width, _ in blocks}
    multi_block_lengths = [
        length for length in lengths if len(frame_blocks[length]) > 1
    ]
    block_sums = {
        _block_column_name(term, width): F.sum(value).over(
            window.rowsBetween(1 - width, 0)
        )
        for width in sorted(widths.difference(multi_block_lengths))
        for term, value in terms.items()
    }
    sums_df = df.withColumns({"_position": row_number().over(window), **block_sums})
    for length in multi_block_lengths:
        sums_df = _combine_block_sums(
            sums_df, window, list(terms), length, frame_blocks[length]
        )

    def build_struct(length: int) -> Column:
        sums = (col(_block_column_name(term, length)).alias(term) for term in terms)
        return struct(least("_position", lit(length)).alias("rows"), *sums)

    return sums_df.select(
        *df.columns, *(build_struct(n).alias(name) for name, n in frame_lengths.items())
    )


def with_smallest_preceding(
    df: DataFrame,
    window: WindowSpec,
    value_col: str,
    length: int,
    n: int,
    output_col: str,
) -> DataFrame:
    """Add an ascending array of the `n` smallest values in the preceding `length` rows.

    Rows with fewer than `length` preceding rows are dropped. Each block keeps only its `n`
    smallest values, since no others can appear in the result.
    """

    def take_smallest(values: Column) -> Column:
        return F.slice(sort_array(values), 1, n)

    blocks = _split_frame_into_blocks(length, [math.isqrt(length)])
    block_cols = {
        _block_column_name(value_col, width): take_smallest(
            collect_list(value_col).over(window.rowsBetween(1 - width, 0))
        )
        for width, _ in blocks
    }
    candidates = (
        F.lag(_block_column_name(value_col, width), lag + 1).over(window)
        for width, lag in blocks
    )
    return (
        df.withColumns(block_cols)
        .withColumns(
            {
                output_col: take_smallest(concat(*candidates)),
                "_position": row_number().over(window),
            }
        )
        .filter(col("_position") > length)
        .drop("_position", *block_cols)
    )


def with_exponential_sums(
    df: DataFrame, terms: Mapping[str, Column], decay: float
) -> DataFrame:
    """Add the exponentially weighted cumulative sum of each term per symbol.

    A row at lag k has weight `decay ** k`. A running sum with growing weights avoids recursion.
    To prevent overflow, the weights reset in each segment, and the totals of earlier segments
    are carried forward.
    """
    if not 0 < decay < 1:
        raise ValueError(f"The decay must lie between 0 and 1, not {decay}.")
    segment_length = math.ceil(math.log(1e-100, decay))
    row_index = row_number().over(symbol_window()) - 1
    offset = col("_offset")
    segment_window = cumulative_window(
        Window.partitionBy("symbol", "_stretch").orderBy("date")
    )
    history_window = preceding_window(
        Window.partitionBy("symbol").orderBy("_stretch", "date")
    )
    weight = col("_fade")

    def sum_prior_segments(term: str) -> Column:
        return aggregate(
            "_ends", lit(0.0), lambda acc, x: acc * decay**segment_length + x[term]
        )

    segment_totals = collect_list(
        when(offset == segment_length - 1, struct(*terms))
    ).over(history_window)
    return (
        df.withColumns(
            {
                "_stretch": floor(row_index / segment_length),
                "_offset": row_index % segment_length,
            }
        )
        .withColumn("_fade", F.pow(decay, offset))
        .withColumns(
            {
                name: F.sum(v / weight).over(segment_window) * weight
                for name, v in terms.items()
            }
        )
        .withColumn("_ends", segment_totals)
        .withColumns(
            {
                name: col(name) + sum_prior_segments(name) * weight * decay
                for name in terms
            }
        )
        .drop("_stretch", "_offset", "_fade", "_ends")
    )


def _split_frame_into_blocks(
    length: int, widths: Sequence[int]
) -> list[tuple[int, int]]:
    """Greedily split a frame into (width, lag) blocks, widest first, plus one for any remainder."""
    blocks, lag = [], 0
    while remaining := length - lag:
        width = max(
            (width for width in widths if width <= remaining), default=remaining
        )
        blocks.append((width, lag))
        lag += width
    return blocks


def _block_column_name(term: str, width: int, lag: int = 0) -> str:
    return f"_{term}_{width}_{lag}"


def _combine_block_sums(
    df: DataFrame,
    window: WindowSpec,
    terms: Sequence[str],
    length: int,
    blocks: Sequence[tuple[int, int]],
) -> DataFrame:
    """Add each term's rolling sum over `length` rows by combining its lagged block sums."""

    def sum_blocks(term: str) -> Column:
        block_cols = [_block_column_name(term, *block) for block in blocks]
        total = expr(
            " + ".join(f"coalesce(`{col_name}`, 0D)" for col_name in block_cols)
        )
        return when(coalesce(*block_cols).isNotNull(), total)

    lagged_sums = {
        _block_column_name(term, width, lag): F.lag(
            _block_column_name(term, width), lag
        ).over(window)
        for width, lag in blocks[1:]
        for term in terms
    }
    frame_sums = {_block_column_name(term, length): sum_blocks(term) for term in terms}
    return with_columns_once(df.withColumns(lagged_sums), frame_sums).drop(*lagged_sums)
