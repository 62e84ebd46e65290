"""Diversification metrics for the index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode_outer, sqrt, try_divide

from betaline.comovement.vectors import QUARTER
from betaline.functions.numeric import finite


def index_diversification(vectors: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compare the funds' weighted mean daily volatility with portfolio volatility per quarter.

    The `diversification_ratio` (Choueifaty and Coignard, 2008) is 1 if all funds are perfectly
    correlated, and its square is the effective number of `independent_bets`. Portfolio returns are
    a weighted sum of the fund vectors, so no covariance matrix is computed.
    """
    weight = col("approx_weight_pct")
    risk = col("risk")
    constituents = vectors.join(sectors.filter(finite(weight) > 0), "symbol")
    sessions = (
        constituents.withColumn("risk", weight * col("daily_volatility"))
        .select("*", posexplode_outer("vector").alias("session", "move"))
        .groupBy(QUARTER, "session")
        .agg(
            count("*").alias("funds"),
            (F.sum(risk) / F.sum(weight)).alias("fund_volatility"),
            (F.sum(risk * col("move")) / F.sum(weight)).alias("move"),
        )
    )
    ratio = try_divide("fund_volatility", "index_volatility")
    return (
        sessions.groupBy(QUARTER, "funds")
        .agg(
            F.max("fund_volatility").alias("fund_volatility"),
            sqrt(F.sum(col("move") ** 2)).alias("index_volatility"),
        )
        .withColumns({"diversification_ratio": ratio, "independent_bets": ratio**2})
    )
