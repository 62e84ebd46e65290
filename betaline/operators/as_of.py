"""As-of joins: match each row to the latest state at or before its date or timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    last,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from betaline.functions.clock import slot_number
from betaline.operators.series import preceding_window, cumulative_window
from betaline.session import get_shuffle_partitions


def join_as_of_date(
    df: DataFrame, states: DataFrame, keys: Sequence[str], since: str
) -> DataFrame:
    """Join each row to the latest state with the same key and `since` on or before its `date`.

    Both sides must have at most one row per key and date. They are unioned and the states are
    forward-filled, so no row is ever paired with more than one state.
    """
    state = struct(*(column for column in states.columns if column not in keys))
    timeline = df.unionByName(
        states.select(*keys, col(since).alias("date"), state.alias("_state")),
        allowMissingColumns=True,
    )
    return _forward_fill(timeline, keys, "date", df.columns)


def join_as_of_timestamp(
    df: DataFrame, states: DataFrame, at: str, since: str
) -> DataFrame:
    """Join each row to the latest same-day state whose `since` is no later than the row's `at`.

    `states` must be unique per timestamp; `df` may be skewed on any timestamp. The window is
    partitioned by second, so timestamp resolution bounds the states per partition. Each partition
    is seeded with the latest state from earlier seconds. Skewed seconds are salted, with their
    states replicated to every salt bucket.
    """
    second = slot_number(col(at), 1)
    left = df.withColumn("_second", second)
    right = states.select(col(since).alias(at), struct(*states.columns).alias("_state"))
    right = right.withColumn("_second", second)
    row_counts = left.groupBy("_second").count()

    num_salts = coalesce("_parts", lit(1))
    row_salt = array(pmod(xxhash64(*df.columns), num_salts))
    salts = when(_is_left_row(), row_salt).otherwise(sequence(lit(0), num_salts - 1))
    timeline = (
        left.unionByName(right, allowMissingColumns=True)
        .unionByName(
            _get_initial_states(row_counts, right, at), allowMissingColumns=True
        )
        .join(broadcast(_find_skewed_seconds(row_counts)), "_second", "left")
        .withColumn("_part", explode(salts))
    )
    return _forward_fill(timeline, ["_second", "_part"], at, df.columns)


def _is_left_row() -> Column:
    return col("_state").isNull()


def _forward_fill(
    timeline: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill states onto left rows. Null times sort first, and states precede rows on ties."""
    fill_window = cumulative_window(
        Window.partitionBy(*keys).orderBy(asc_nulls_first(time_col), _is_left_row())
    )
    return (
        timeline.withColumn(
            "_known", last("_state", ignorenulls=True).over(fill_window)
        )
        .filter(_is_left_row())
        .select(*columns, "_known.*")
    )


def _get_initial_states(row_counts: DataFrame, states: DataFrame, at: str) -> DataFrame:
    """Return the initial state of each second in `row_counts`.

    Partitioning the window by day is safe because a day has only 86,400 seconds.
    """
    last_states = states.groupBy("_second").agg(max_by("_state", at).alias("_state"))
    prior_seconds = preceding_window(
        Window.partitionBy(floor(col("_second") / 86_400)).orderBy("_second")
    )
    return (
        row_counts.join(last_states, "_second", "full")
        .withColumn("_state", last("_state", ignorenulls=True).over(prior_seconds))
        .dropna()
        .drop("count")
    )


def _find_skewed_seconds(row_counts: DataFrame) -> DataFrame:
    """Return salt counts for seconds with more rows than the average shuffle partition.

    The result therefore has fewer rows than there are shuffle partitions.
    """
    rows_per_partition = row_counts.select(
        F.sum("count") / get_shuffle_partitions(row_counts.sparkSession)
    ).scalar()
    salt_counts = row_counts.select(
        "_second", ceil(col("count") / rows_per_partition).alias("_parts")
    )
    return salt_counts.filter(col("_parts") > 1)
