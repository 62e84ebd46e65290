"""Vectors of daily returns per fund and quarter."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    trunc,
)

from betaline.functions.numeric import finite, varies
from betaline.market import BENCHMARK
from betaline.marts.returns import get_benchmark_returns, drop_null_returns
from betaline.operators.columns import with_columns_once
from betaline.operators.series import join_calendar

QUARTER = "quarter_start"
MAX_SESSIONS = 92


def quarter_vectors(
    returns: DataFrame, min_sessions: int = 40, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute `daily_volatility` and a centred unit `vector` of returns per fund and quarter.

    Sessions are dates with a benchmark return. A fund must have non-constant returns covering every
    session, and a quarter must have at least `min_sessions`. Sums run in date order, so identical
    returns produce bitwise-identical vectors regardless of partitioning.
    """
    non_null_returns = drop_null_returns(returns)
    sessions = (
        get_benchmark_returns(non_null_returns, benchmark)
        .select("date", trunc("date", "quarter").alias(QUARTER))
        .withColumn("sessions", count("*").over(Window.partitionBy(QUARTER)))
        .filter(col("sessions") >= min_sessions)
    )
    fund_quarters = (
        join_calendar(non_null_returns.filter(col("symbol") != benchmark), sessions)
        .groupBy("symbol", QUARTER, "sessions")
        .agg(
            ((count("*") == col("sessions")) & varies("daily_return")).alias(
                "qualifies"
            ),
            sort_array(collect_list(struct("date", "daily_return"))).alias("days"),
        )
        .filter("qualifies")
    )
    daily_returns = col("days.daily_return")
    mean = col("mean")
    norm = col("length")

    def sum_over_returns(term: Callable[[Column], Column]) -> Column:
        return aggregate(daily_returns, lit(0.0), lambda acc, x: acc + term(x))

    sum_of_squares = sum_over_returns(lambda x: (x - mean) ** 2)
    fund_quarters = with_columns_once(
        fund_quarters, {"mean": sum_over_returns(lambda x: x) / col("sessions")}
    )
    fund_quarters = with_columns_once(fund_quarters, {"length": sqrt(sum_of_squares)})
    return fund_quarters.filter(finite("length") > 0).select(
        QUARTER,
        "symbol",
        (norm / sqrt(col("sessions") - 1)).alias("daily_volatility"),
        transform(daily_returns, lambda x: (x - mean) / norm).alias("vector"),
    )
