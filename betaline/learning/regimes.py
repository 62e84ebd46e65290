"""Classify market days as offensive or defensive, using analyst calls as training labels."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    exp,
    lit,
    log1p,
    lower,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from betaline.functions.numeric import clamp
from betaline.market import BENCHMARK, DEFENSIVE, OFFENSIVE
from betaline.operators.series import calendar_window, join_calendar

_SPANS = (5, 10, 20, 40)

# Clip daily returns to this magnitude, as larger ones are more likely price errors than news.
_MAX_MOVE = 0.1


def market_features(returns: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute trailing-window `features` for each benchmark date.

    For each window size, the features are market drift, market volatility and the beta spread
    between offensive and defensive sectors.
    """

    def mean_return(symbols: Sequence[str]) -> Column:
        clipped_return = clamp(col("daily_return"), -_MAX_MOVE, _MAX_MOVE)
        return avg(when(col("symbol").isin(*symbols), clipped_return))

    daily_df = (
        returns.filter(col("symbol").isin(benchmark, *OFFENSIVE, *DEFENSIVE))
        .groupBy("date")
        .agg(
            F.max(col("symbol") == benchmark).alias("is_session"),
            mean_return([benchmark]).alias("market"),
            (mean_return(OFFENSIVE) - mean_return(DEFENSIVE)).alias("lead"),
        )
        .filter("is_session")
    )
    market = col("market")
    features = []
    for window_size in _SPANS:
        window = calendar_window().rowsBetween(1 - window_size, 0)
        beta_spread = try_divide(
            avg(col("lead") * market).over(window), avg(market * market).over(window)
        )
        features += [
            avg(market).over(window),
            log1p(1000 * avg(F.abs(market)).over(window)),
            clamp(beta_spread, -2.0, 2.0),
        ]
    return daily_df.select("date", array(*map(zeroifnull, features)).alias("features"))


def label_days(
    features: DataFrame, calls: DataFrame, training_percent: int = 70
) -> DataFrame:
    """Add a `label` where a date's calls agree, and a chronological `held_out` split flag."""
    regime = lower("regime")
    labels = (
        calls.filter(regime.isin("offensive", "defensive"))
        .groupBy("date")
        .agg(when(F.min(regime) == F.max(regime), F.min(regime)).alias("label"))
    )
    all_days = calendar_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank = count("label").over(calendar_window())
    total = count("label").over(all_days)
    held_out = col("label").isNotNull() & (rank * 100 > total * training_percent)
    return join_calendar(features, labels, "left").withColumn("held_out", held_out)


def fit_regime_model(days: DataFrame) -> DataFrame:
    """Fit a logistic regression and return its `intercept` and `weights` as a single row.

    `weights` is empty if there are no training labels.
    """
    train_df = days.filter(col("label").isNotNull() & ~col("held_out")).select(
        array_to_vector(col("features")).alias("features"),
        (col("label") == "offensive").cast("double").alias("label"),
    )
    intercept, weights = 0.0, []
    if not train_df.isEmpty():
        model = LogisticRegression(regParam=0.02, tol=1e-4, family="binomial").fit(
            train_df
        )
        intercept = model.intercept
        weights = model.coefficients.toArray().tolist()
    return days.sparkSession.range(1, numPartitions=1).select(
        lit(intercept).alias("intercept"),
        lit(weights).cast("array<double>").alias("weights"),
    )


def predict_regimes(days: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each day's regime and `p_offensive`, which is 0.5 if the model has no weights."""
    products = zip_with("features", "weights", lambda feature, weight: feature * weight)
    log_odds = aggregate(products, col("intercept"), lambda acc, x: acc + x)
    probability = 1 / (1 + exp(-zeroifnull(log_odds)))
    predicted = when(col("p_offensive") >= 0.5, "offensive").otherwise("defensive")
    return (
        days.withColumns(
            {name: model.select(name).scalar() for name in ("intercept", "weights")}
        )
        .select("date", "label", "held_out", probability.alias("p_offensive"))
        .withColumn("predicted", predicted)
    )
