"""GARCH(1,1) with variance targeting, modelling volatility clustering and mean reversion."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, exists, size, sqrt

from betaline.functions.arrays import to_numpy_arrays
from betaline.market import BETA_WINDOW
from betaline.marts.returns import drop_null_returns
from betaline.operators.series import pack_series

# a + b is capped at 0.999; the margin keeps floating-point rounding from exceeding the cap.
_MAX_PERSISTENCE = 0.999 - 1e-12
_COARSE_STEP = 0.05
_GRID_REFINEMENTS = 7
_FIELDS = ("a", "b", "log_likelihood", "mean_variance", "next_variance")


def garch_forecasts(
    returns: DataFrame, bars_ahead: int = 30, min_observations: int = BETA_WINDOW
) -> DataFrame:
    """Fit each fund by maximum likelihood and forecast volatility 1 and `bars_ahead` bars ahead.

    A bar's variance is `a` times the previous squared return, plus `b` times the previous
    variance, plus `1 - a - b` times the mean squared return. The recursion needs a fund's returns
    in order, so Spark parallelises across funds and fits each within a single task.
    """

    @arrow_udf(", ".join(f"{name} double" for name in _FIELDS))
    def fit(series: pa.Array) -> pa.Array:
        fits = np.array([fit_garch(returns) for returns in to_numpy_arrays(series)])
        return pa.StructArray.from_arrays(list(fits.T), _FIELDS)

    series = pack_series(drop_null_returns(returns), "daily_return")
    has_nonzero_return = exists("daily_return", lambda value: value != 0)
    fitted = (
        series.withColumn("observations", size("daily_return").cast("bigint"))
        .filter((col("observations") >= min_observations) & has_nonzero_return)
        .select("symbol", "observations", fit("daily_return").alias("fit"))
        .select("symbol", "observations", "fit.*")
    )
    mean_var = col("mean_variance")
    next_var = col("next_variance")
    decay = (col("a") + col("b")) ** (bars_ahead - 1)
    return fitted.withColumns(
        {
            "next_volatility": sqrt(next_var),
            f"volatility_{bars_ahead}": sqrt(mean_var + decay * (next_var - mean_var)),
        }
    ).drop("mean_variance", "next_variance")


def fit_garch(returns: np.ndarray) -> tuple[float, ...]:
    """Return the fitted `a` and `b`, log-likelihood, mean variance and next-bar variance.

    Outliers make the likelihood multimodal, so a coarse grid search over the full range locates
    the highest peak and successively finer grids refine it.
    """
    mean_var = np.mean(returns**2)
    scaled_squares = returns**2 / mean_var
    coarse_grid = np.arange(0, _MAX_PERSISTENCE, _COARSE_STEP)
    cost, a, b, next_var = _grid_search(scaled_squares, coarse_grid, coarse_grid)
    for refinement in range(1, _GRID_REFINEMENTS + 1):
        offsets = np.arange(-2, 3) * _COARSE_STEP / 2**refinement
        cost, a, b, next_var = _grid_search(scaled_squares, a + offsets, b + offsets)
    return (
        a,
        b,
        -(cost + len(returns) * np.log(mean_var)) / 2,
        mean_var,
        next_var * mean_var,
    )


def _grid_search(
    scaled_squares: np.ndarray, a_grid: np.ndarray, b_grid: np.ndarray
) -> tuple[float, ...]:
    """Return the cost, `a`, `b` and next-bar variance at the lowest-cost grid point.

    In units of the mean squared return, variance is `1 + a * decayed_sums`, where `decayed_sums`
    depends on `b` but not on `a`.
    """
    b_grid = np.clip(b_grid, 0, _MAX_PERSISTENCE)
    decayed_sums = np.tile(np.append(0, scaled_squares - 1), (len(b_grid), 1))
    for lag in 2 ** np.arange(len(scaled_squares).bit_length()):
        decayed_sums[:, lag:] += b_grid[:, None] ** lag * decayed_sums[:, :-lag]

    feasible_a = np.clip(a_grid, 0, _MAX_PERSISTENCE - b_grid[:, None])
    row, column = np.nonzero(np.diff(feasible_a, prepend=-1))
    a = feasible_a[row, column]
    variances = 1 + a[:, None] * decayed_sums[row]
    costs = (np.log(variances[:, :-1]) + scaled_squares / variances[:, :-1]).sum(axis=1)
    best = costs.argmin()
    return costs[best], a[best], b_grid[row[best]], variances[best, -1]
