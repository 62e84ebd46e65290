"""Principal component analysis (PCA) of fund correlations.

With the funds' unit vectors as the rows of Z, the correlation matrix is ZZ'. It shares its
non-zero eigenvalues with the Gram matrix Z'Z, which is only sessions by sessions and is a sum over
funds. One pass aggregates Z'Z, and a second projects each fund onto its eigenvectors.
"""

import datetime
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from betaline.comovement.vectors import QUARTER
from betaline.functions.arrays import as_matrix
from betaline.operators.ranking import top_n_per_key
from betaline.operators.tiles import ColumnArrays, map_group_batches, sum_group_batches

_SCHEMA = (
    f"{QUARTER} date, symbol string, factor int, loading double, explained_share double"
)

# Eigenvalues at or below this fraction of the largest are treated as zero.
_ZERO_TOLERANCE = 1e-10


class _Factors(NamedTuple):
    """One quarter's factors. `projection` has one column per factor with non-zero variance."""

    shares: np.ndarray
    projection: np.ndarray

    @property
    def idle(self) -> int:
        return len(self.shares) - self.projection.shape[1]


def common_factors(vectors: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute fund loadings and explained variance ratios for each quarter's top factors.

    Loadings form orthonormal vectors with a non-negative sum. `vectors` should be materialized.
    """
    moments = sum_group_batches(
        vectors.select(QUARTER, "vector"), QUARTER, _compute_moments
    )
    factors = {
        quarter: _decompose(sums, num_factors) for quarter, sums in moments.items()
    }
    null_space_loadings = _compute_null_space_loadings(vectors, factors, num_factors)

    def compute_loadings(quarter: datetime.date, funds: pa.RecordBatch) -> ColumnArrays:
        variance_ratios, projection = factors[quarter]
        loadings = np.zeros((len(funds), len(variance_ratios)))
        loadings[:, : projection.shape[1]] = as_matrix(funds["vector"]) @ projection
        for symbol, fund_loadings in null_space_loadings.get(quarter, {}).items():
            loadings[
                np.asarray(pc.equal(funds["symbol"], symbol)), projection.shape[1] :
            ] = fund_loadings
        fund_idx, factor_idx = np.indices(loadings.shape).reshape(2, -1)
        return {
            QUARTER: funds[QUARTER].take(fund_idx),
            "symbol": funds["symbol"].take(fund_idx),
            "factor": factor_idx + 1,
            "loading": loadings.ravel(),
            "explained_share": variance_ratios[factor_idx],
        }

    return map_group_batches(vectors, QUARTER, compute_loadings, _SCHEMA)


def _compute_moments(_: datetime.date, funds: pa.RecordBatch) -> np.ndarray:
    """Return the flattened Gram matrix. A leading ones column adds the count and vector sum."""
    augmented = np.column_stack([np.ones(len(funds)), as_matrix(funds["vector"])])
    return (augmented.T @ augmented).ravel()


def _decompose(moments: np.ndarray, num_factors: int) -> _Factors:
    matrix = moments.reshape(int(np.sqrt(len(moments))), -1)
    num_funds = int(matrix[0, 0])
    vector_sum = matrix[0, 1:]
    gram = matrix[1:, 1:]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_idx = np.argsort(-eigenvalues)[: min(num_factors, num_funds)]
    eigenvalues = eigenvalues[top_idx]
    eigenvectors = eigenvectors[:, top_idx]
    is_nonzero = eigenvalues > _ZERO_TOLERANCE * eigenvalues[0]
    projection = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    signs = np.where(vector_sum @ projection < 0, -1, 1)
    return _Factors(
        np.where(is_nonzero, eigenvalues / num_funds, 0.0), projection * signs
    )


def _compute_null_space_loadings(
    vectors: DataFrame, factors: dict[datetime.date, _Factors], num_factors: int
) -> dict[datetime.date, dict[str, np.ndarray]]:
    """Compute loadings for zero-variance factors, e.g. when only one or two vectors are distinct.

    Any `num_factors` funds in such a quarter are linearly dependent, so use the first by symbol.
    """
    low_rank_quarters = [quarter for quarter, pca in factors.items() if pca.idle]
    if not low_rank_quarters:
        return {}
    first_funds = top_n_per_key(
        vectors.filter(col(QUARTER).isin(low_rank_quarters)),
        [QUARTER],
        ["symbol"],
        num_factors,
    )
    first_funds = first_funds.toArrow().sort_by("symbol")
    loadings = {}
    for quarter in low_rank_quarters:
        funds = first_funds.filter(pc.field(QUARTER) == quarter)
        null_basis = np.linalg.svd(as_matrix(funds["vector"])).U[
            :, -factors[quarter].idle :
        ]
        signs = np.where(null_basis.sum(axis=0) < 0, -1, 1)
        loadings[quarter] = dict(zip(funds["symbol"].to_pylist(), null_basis * signs))
    return loadings
