"""Long-run beta estimation that is robust to outliers such as bad prices or unadjusted splits."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, collect_list, count, struct

from betaline.functions.arrays import to_numpy_arrays
from betaline.functions.numeric import slope
from betaline.market import BETA_WINDOW

_MAX_ITERATIONS = 10_000
_TOLERANCE = 1e-12


def compute_huber_betas(
    pairs: DataFrame, threshold: float = 0.02, min_observations: int = BETA_WINDOW
) -> DataFrame:
    """Compute each fund's beta by ordinary least squares and by Huber regression.

    Huber loss is linear for residuals beyond `threshold`. The fit is iterative, so each fund's
    pairs are collected into an array and fitted in one task to avoid a shuffle per iteration.
    """

    @arrow_udf("double")
    def huber_slopes(market_returns: pa.Array, fund_returns: pa.Array) -> pa.Array:
        series = zip(to_numpy_arrays(market_returns), to_numpy_arrays(fund_returns))
        return pa.array(
            [fit_huber_regression(x, y, threshold)[1] for x, y in series], pa.float64()
        )

    funds_df = pairs.groupBy("symbol").agg(
        count("*").alias("observations"),
        slope("fund_return", "market_return").alias("ordinary_beta"),
        collect_list(struct("market_return", "fund_return")).alias("pairs"),
    )
    can_fit = (col("observations") >= min_observations) & col(
        "ordinary_beta"
    ).isNotNull()
    robust_beta = huber_slopes("pairs.market_return", "pairs.fund_return")
    return funds_df.filter(can_fit).withColumn("robust_beta", robust_beta).drop("pairs")


def fit_huber_regression(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Return the intercept and slope that minimise the Huber loss.

    Iteratively reweighted least squares (IRLS) always reduces the loss but converges slowly.
    A Newton step is exact once the outliers are identified but may overshoot before then.
    Each iteration takes the step with the lower loss.
    """
    design_matrix = np.column_stack([np.ones_like(x), x])
    if not np.isfinite(x @ x + y @ y):
        return np.full(2, np.nan)

    def huber_loss(coefs: np.ndarray) -> float:
        abs_residual = np.abs(y - design_matrix @ coefs)
        capped = np.minimum(abs_residual, threshold)
        return capped @ (abs_residual - capped / 2)

    def solve(weights: np.ndarray, target: np.ndarray) -> np.ndarray:
        return np.linalg.lstsq(
            (design_matrix.T * weights) @ design_matrix, target @ design_matrix
        )[0]

    coefs = solve(np.ones_like(x), y)
    for _ in range(_MAX_ITERATIONS):
        residual = y - design_matrix @ coefs
        clipped_residual = np.clip(residual, -threshold, threshold)
        irls_step = solve(
            threshold / np.maximum(np.abs(residual), threshold), clipped_residual
        )
        if np.abs(irls_step).max() <= _TOLERANCE * max(1, np.abs(coefs).max()):
            return coefs
        coefs = min(
            coefs + solve(clipped_residual == residual, clipped_residual),
            coefs + irls_step,
            key=huber_loss,
        )
    raise ArithmeticError("A robust beta did not converge.")
