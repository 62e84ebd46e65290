"""Risk-reward quadrant transitions, forward returns and the efficient frontier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lead,
    pmod,
    struct,
    xxhash64,
    year,
)

from betaline.functions.numeric import relative_change
from betaline.market import BENCHMARK_LABEL
from betaline.marts.risk_reward import compute_risk_reward_points
from betaline.operators.median import exact_median
from betaline.operators.ranking import with_running_max
from betaline.operators.series import symbol_window, cumulative_window
from betaline.session import materialize, get_shuffle_partitions


def transition_matrix(points: DataFrame) -> DataFrame:
    """Compute yearly bar-to-bar quadrant transition probabilities, including self-transitions."""
    transitions = points.filter(col("investment_type") != BENCHMARK_LABEL).select(
        "symbol",
        year("date").alias("year"),
        lag("investment_type").over(symbol_window()).alias("from_type"),
        col("investment_type").alias("to_type"),
    )
    keys = ["year", "from_type", "to_type"]
    per_fund = (
        transitions.filter(col("from_type").isNotNull())
        .groupBy("symbol", *keys)
        .count()
    )
    transition_counts = per_fund.groupBy(*keys).agg(
        F.sum("count").alias("transitions"), count("*").alias("symbols")
    )
    from_type_total = F.sum("transitions").over(Window.partitionBy("year", "from_type"))
    return transition_counts.withColumn(
        "probability", col("transitions") / from_type_total
    )


def forward_returns_by_quadrant(
    priced_betas: DataFrame, bars_ahead: int = 30
) -> DataFrame:
    """Compute the mean, exact median and hit rate of forward returns per year and quadrant."""
    close = col("close")
    future_close = col("later_close")
    with_future_close = priced_betas.withColumn(
        "later_close", lead(close, bars_ahead).over(symbol_window())
    )
    forward_returns = materialize(
        compute_risk_reward_points(with_future_close)
        .filter((close > 0) & (future_close > 0))
        .select(
            year("date").alias("year"),
            "investment_type",
            (relative_change(future_close, close) * 100).alias("return_pct"),
        )
    )
    keys = ["year", "investment_type"]
    summary = forward_returns.groupBy(*keys).agg(
        count("*").alias("observations"),
        avg("return_pct").alias("mean_return_pct"),
        avg((col("return_pct") > 0).cast("double")).alias("hit_rate"),
    )
    medians = exact_median(forward_returns, keys, "return_pct", "median_return_pct")
    return summary.join(medians, keys).select(
        *keys, "observations", "mean_return_pct", "median_return_pct", "hit_rate"
    )


def efficient_points(points: DataFrame) -> DataFrame:
    """Return the funds on each date's risk-reward Pareto frontier.

    Sorted by ascending risk, a point is non-dominated if its score equals the running maximum.
    A point dominated within a hash bucket is also dominated overall, so each bucket is pruned
    first and only the remaining candidates are ranked across the whole date.
    """
    risk = col("avg_risk_beta")
    reward = col("total_return_pct")
    columns = ["date", "symbol", "avg_risk_beta", "total_return_pct", "investment_type"]
    order = [risk, reward.desc(), "symbol"]
    score = struct(reward.alias("reward"), (0 - risk).alias("safety"))
    bucket = pmod(xxhash64("symbol"), get_shuffle_partitions(points.sparkSession))
    bucket_window = cumulative_window(
        Window.partitionBy("date", bucket).orderBy(*order)
    )
    candidates = (
        points.filter(reward.isNotNull())
        .withColumn("best", F.max(score).over(bucket_window))
        .filter(score == col("best"))
        .select(*columns)
    )
    ranked = with_running_max(candidates, ["date"], order, score, "best")
    return ranked.filter(score == col("best")).select(*columns)
