"""Risk parity (equal risk contribution) weights.

Let u be a fund's weight times its volatility, z its unit vector and s the shrinkage. Up to scale,
parity means u (s u + (1 - s) dot(z, f)) = 1 for every fund, where f = sum(u z) is the portfolio
vector. Given f, that quadratic can be solved independently for each fund. The only unknown is
therefore f, with one value per session, and it minimises a convex function whose derivatives are
sums over funds. Each Newton iteration takes a single scan covering all quarters.
"""

import datetime
from collections.abc import Callable, Hashable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from betaline.comovement.vectors import QUARTER
from betaline.functions.arrays import as_matrix
from betaline.operators.ranking import top_n_per_key
from betaline.operators.tiles import ColumnArrays, map_group_batches, sum_group_batches

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-11
_WARM_START_FUNDS = 1000

Portfolios = dict[Hashable, np.ndarray]


def parity_weights(
    vectors: DataFrame, shrinkage: float = 0.1, guess_from: int = _WARM_START_FUNDS
) -> DataFrame:
    """Compute positive risk parity weights that sum to 1 in each quarter.

    Covariances between funds are shrunk by the fraction `shrinkage`, which makes the weights unique
    even with more funds than sessions. The solver is warm-started from a sample of `guess_from`
    funds, which only affects the number of iterations. `vectors` should be materialized.
    """

    def evaluate(trials: Portfolios) -> Portfolios:
        return sum_group_batches(
            vectors.filter(col(QUARTER).isin(*trials)).select(QUARTER, "vector"),
            QUARTER,
            lambda quarter, funds: _compute_objective_terms(
                as_matrix(funds["vector"]), trials[quarter], shrinkage
            ),
        )

    portfolios = _minimise(
        evaluate, _compute_initial_guesses(vectors, shrinkage, guess_from)
    )

    def compute_weights(quarter: datetime.date, funds: pa.RecordBatch) -> ColumnArrays:
        exposures = _solve_exposures(
            as_matrix(funds["vector"]) @ portfolios[quarter], shrinkage
        )
        passthrough_cols = {
            name: funds[name] for name in (QUARTER, "symbol", "daily_volatility")
        }
        return passthrough_cols | {
            "weight": exposures / funds["daily_volatility"].to_numpy()
        }

    schema = f"{QUARTER} date, symbol string, daily_volatility double, weight double"
    weights = map_group_batches(vectors, QUARTER, compute_weights, schema)
    quarter_totals = weights.groupBy(QUARTER).agg(F.sum("weight").alias("total"))
    return (
        weights.join(broadcast(quarter_totals), QUARTER)
        .withColumn("parity_weight", col("weight") / col("total"))
        .drop("weight", "total")
    )


def _compute_initial_guesses(
    vectors: DataFrame, shrinkage: float, guess_from: int
) -> Portfolios:
    def solve_sample(funds: pa.Table) -> pa.Table:
        unit_vectors = as_matrix(funds["vector"])
        solutions = _minimise(
            lambda trials: {
                0: _compute_objective_terms(unit_vectors, trials[0], shrinkage)
            },
            {0: unit_vectors.sum(axis=0) / np.sqrt(len(unit_vectors))},
        )
        guess = solutions[0] * np.sqrt(funds["count"][0].as_py() / len(unit_vectors))
        return pa.table({QUARTER: funds[QUARTER][:1], "guess": [guess]})

    guesses = (
        top_n_per_key(vectors, [QUARTER], [xxhash64("symbol")], guess_from)
        .join(broadcast(vectors.groupBy(QUARTER).count()), QUARTER)
        .groupBy(QUARTER)
        .applyInArrow(solve_sample, f"{QUARTER} date, guess array<double>")
    )
    return {quarter: np.array(guess) for quarter, guess in guesses.collect()}


def _solve_exposures(dot_products: np.ndarray, shrinkage: float) -> np.ndarray:
    """Return the positive root u for each dot(z, f), avoiding catastrophic cancellation."""
    linear_coef = (1 - shrinkage) * dot_products
    stable_sum = np.abs(linear_coef) + np.sqrt(linear_coef**2 + 4 * shrinkage)
    return np.where(linear_coef > 0, 2 / stable_sum, stable_sum / (2 * shrinkage))


def _compute_objective_terms(
    unit_vectors: np.ndarray, portfolio: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Return a batch's contribution to the objective, gradient and Hessian as one flat array."""
    u = _solve_exposures(unit_vectors @ portfolio, shrinkage)
    objective = (shrinkage * u**2 / 2 + np.log(u)).sum() / (1 - shrinkage)
    hessian = (unit_vectors.T * ((1 - shrinkage) / (shrinkage + u**-2))) @ unit_vectors
    return np.concatenate([[objective], -u @ unit_vectors, hessian.ravel()])


@dataclass
class _NewtonSolver:
    """Newton solver for one quarter that backtracks by halving the step when it overshoots."""

    best: np.ndarray
    step: np.ndarray
    objective: float = np.inf

    @property
    def trial(self) -> np.ndarray:
        return self.best + self.step

    def advance(self, sums: np.ndarray) -> bool:
        """Run one iteration using the sums at the trial point, and return whether it converged."""
        trial, size = self.trial, len(self.best)
        objective = sums[0] + trial @ trial / 2
        gradient = sums[1 : size + 1] + trial
        if objective > self.objective and gradient @ self.step > _TOLERANCE * (
            1 + abs(objective)
        ):
            self.step = self.step / 2
            return False
        hessian = sums[size + 1 :].reshape(size, size) + np.eye(size)
        self.best, self.objective, self.step = (
            trial,
            objective,
            -np.linalg.solve(hessian, gradient),
        )
        return np.linalg.norm(self.step) ** 2 <= _TOLERANCE


def _minimise(
    evaluate: Callable[[Portfolios], Portfolios], initial_guesses: Portfolios
) -> Portfolios:
    solvers = {
        key: _NewtonSolver(guess, np.zeros_like(guess))
        for key, guess in initial_guesses.items()
    }
    unconverged = list(solvers)
    for _ in range(_MAX_ITERATIONS):
        if not unconverged:
            return {key: solver.trial for key, solver in solvers.items()}
        sums = evaluate({key: solvers[key].trial for key in unconverged})
        unconverged = [
            key for key in unconverged if not solvers[key].advance(sums[key])
        ]
    raise ArithmeticError(f"Risk parity did not converge for {unconverged}.")
