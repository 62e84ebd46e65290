"""Detect calm and turbulent states in each fund's returns with a two-state hidden Markov model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, col, inline, when

from betaline.functions.arrays import as_lists, as_matrix
from betaline.functions.numeric import finite
from betaline.operators.series import pack_series

# Per-fund stopping criteria: tolerance on relative parameter change, and an iteration limit.
_TOLERANCE, _MAX_STEPS = 1e-3, 200

# Standard EM converges slowly. Any factor below 2 still converges (Salakhutdinov and Roweis, 2003).
_OVERRELAXATION_FACTOR = 1.8

_FUNDS_PER_FIT = 512

# Clip returns at this many robust standard deviations, so that a price error or an
# unadjusted split cannot dominate the turbulent state.
_OUTLIER_THRESHOLD = 6.0

# Transition prior: 20 pseudo-observations per state, including one transition out of it.
_PRIOR_DAYS = 20
_PRIOR_STAY_PROBABILITY = 0.95

# Initial state variances, in standardised units. Each also counts as one pseudo-observation.
_PRIOR_VARIANCE = np.array([[0.5], [2.5]])

# Pseudo-observation added to each fund's scale estimate, so that every series has a nonzero scale.
_PRIOR_MOVE = 0.007

_PROBABILITY_COLUMNS = ("p_turbulent", "p_turbulent_live")
_PARAMETER_COLUMNS = (
    "calm_volatility",
    "turbulent_volatility",
    "calm_stay",
    "turbulent_stay",
)


def volatility_states(returns: DataFrame) -> DataFrame:
    """Estimate the state probabilities and most likely `state` for each fund and day.

    `p_turbulent` and `p_calm` are smoothed over the full series. `p_turbulent_live` is filtered: it
    uses the fitted model but only the returns up to that day. Each row also includes the states'
    daily volatilities and self-transition probabilities, and whether the fit has `converged`. Every
    finite return produces a row. For short or flat series, the prior dominates the estimates.
    """
    fields = [f"{name} array<double>" for name in _PROBABILITY_COLUMNS]
    fields += [f"{name} double" for name in _PARAMETER_COLUMNS] + ["converged boolean"]

    @arrow_udf(", ".join(fields))
    def fit(series: pa.Array) -> pa.Array:
        # Batch series of similar length together to minimise padding.
        order = np.argsort(series.value_lengths().to_numpy())
        batches = np.split(order, range(_FUNDS_PER_FIT, len(order), _FUNDS_PER_FIT))
        results = [
            _fit_states(as_matrix(series.take(batch), np.nan)) for batch in batches
        ]
        return pa.concat_arrays(results).take(np.argsort(order))

    series = pack_series(
        returns.filter(finite("daily_return").isNotNull()), "daily_return"
    )
    daily_rows = arrays_zip("date", "daily_return", *_PROBABILITY_COLUMNS)
    p_turbulent = col("p_turbulent")
    return (
        series.withColumn("fit", fit("daily_return"))
        .select("symbol", "date", "daily_return", "fit.*")
        .select("symbol", inline(daily_rows), *_PARAMETER_COLUMNS, "converged")
        .select(
            "symbol",
            "date",
            "daily_return",
            when(p_turbulent > 0.5, "turbulent").otherwise("calm").alias("state"),
            (1 - p_turbulent).alias("p_calm"),
            p_turbulent,
            "p_turbulent_live",
            *_PARAMETER_COLUMNS,
            "converged",
        )
    )


def _fit_states(returns: np.ndarray) -> pa.StructArray:
    """Run Baum-Welch independently for each fund (row) of a NaN-padded matrix."""
    abs_dev = np.ascontiguousarray(np.abs(returns.T - np.nanmedian(returns, axis=1)))
    observed = ~np.isnan(abs_dev)
    scale_samples = np.insert(
        np.where(abs_dev > 0, abs_dev, np.nan), 0, _PRIOR_MOVE, axis=0
    )
    scale = 1.4826 * np.nanmedian(scale_samples, axis=0)
    sq_dev = np.nan_to_num(np.minimum(abs_dev / scale, _OUTLIER_THRESHOLD) ** 2)

    params = np.tile(
        [_PRIOR_VARIANCE, np.full((2, 1), _PRIOR_STAY_PROBABILITY)], len(returns)
    )
    active = np.arange(len(returns))
    for _ in range(_MAX_STEPS):
        previous = params[..., active]
        updated = _run_em_step(
            sq_dev.take(active, axis=1), observed.take(active, axis=1), *previous
        )
        params[..., active] = _overrelax(previous, updated)
        active = active[np.abs(updated / previous - 1).max(axis=(0, 1)) > _TOLERANCE]
        if not len(active):
            break

    variance, p_stay = params
    filtered, smoothed, _ = _state_probabilities(sq_dev, observed, variance, p_stay)
    daily_probs = (
        as_lists(np.clip(probs.T, 0, 1), observed.T) for probs in (smoothed, filtered)
    )
    converged = ~np.isin(np.arange(len(returns)), active)
    columns = [*daily_probs, *(np.sqrt(variance) * scale), *p_stay, converged]
    return pa.StructArray.from_arrays(
        columns, [*_PROBABILITY_COLUMNS, *_PARAMETER_COLUMNS, "converged"]
    )


def _run_em_step(
    sq_dev: np.ndarray, observed: np.ndarray, variance: np.ndarray, p_stay: np.ndarray
) -> np.ndarray:
    """Run one EM iteration and return each state's new variance and self-transition probability."""
    _, smoothed, p_joint = _state_probabilities(sq_dev, observed, variance, p_stay)
    variance = (_sum_by_state(sq_dev, smoothed) + _PRIOR_VARIANCE) / (
        _sum_by_state(observed, smoothed) + 1
    )

    has_next = observed[1:]
    from_counts = _sum_by_state(has_next, smoothed[:-1])
    to_counts = _sum_by_state(has_next, smoothed[1:])
    turbulent_to_turbulent = _sum_by_state(has_next, p_joint)[1]
    calm_to_calm = from_counts[0] - (to_counts[1] - turbulent_to_turbulent)
    stay_counts = (
        np.stack([calm_to_calm, turbulent_to_turbulent])
        + _PRIOR_DAYS * _PRIOR_STAY_PROBABILITY
    )
    return np.stack(
        [np.sort(variance, axis=0), stay_counts / (from_counts + _PRIOR_DAYS)]
    )


def _overrelax(previous: np.ndarray, updated: np.ndarray) -> np.ndarray:
    """Over-relax an EM update, scaling variances and odds multiplicatively so both remain valid."""
    variance = previous[0] * (updated[0] / previous[0]) ** _OVERRELAXATION_FACTOR
    old_odds, new_odds = (p_stay / (1 - p_stay) for p_stay in (previous[1], updated[1]))
    odds = old_odds * (new_odds / old_odds) ** _OVERRELAXATION_FACTOR
    return np.stack([np.sort(variance, axis=0), odds / (1 + odds)])


def _sum_by_state(values: np.ndarray, p_turbulent: np.ndarray) -> np.ndarray:
    """Sum each fund's daily values per state (calm, turbulent), weighted by state probability."""
    turbulent_sum = np.einsum("df,df->f", values, p_turbulent)
    return np.stack([values.sum(axis=0) - turbulent_sum, turbulent_sum])


def _state_probabilities(
    sq_dev: np.ndarray, observed: np.ndarray, variance: np.ndarray, p_stay: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the filtered, smoothed and joint turbulent-state probabilities per day and fund.

    The joint probability is that of being turbulent on both a given day and the next.
    """
    log_odds = sq_dev * (1 / variance[0] - 1 / variance[1]) + np.log(
        variance[0] / variance[1]
    )
    calm_odds = np.exp(-log_odds * observed / 2)
    p_calm_to_turbulent = 1 - p_stay[0]
    persistence = p_stay.sum(axis=0) - 1

    filtered = np.empty_like(sq_dev)
    predicted = p_calm_to_turbulent / (1 - persistence)
    for day, odds in enumerate(calm_odds):
        filtered[day] = predicted / (predicted + (1 - predicted) * odds)
        predicted = p_calm_to_turbulent + persistence * filtered[day]

    predicted = p_calm_to_turbulent + persistence * filtered
    given_turbulent = filtered * p_stay[1] / predicted
    given_calm = filtered * (1 - p_stay[1]) / (1 - predicted)
    smoothed = filtered.copy()
    gain = given_turbulent - given_calm
    for day in reversed(range(len(sq_dev) - 1)):
        smoothed[day] = given_calm[day] + gain[day] * smoothed[day + 1]
    return filtered, smoothed, given_turbulent[:-1] * smoothed[1:]
