"""Co-movement queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from betaline.comovement.diversification import index_diversification
from betaline.comovement.factors import common_factors
from betaline.comovement.neighbours import closest_peers, correlation_clusters
from betaline.comovement.parity import parity_weights
from betaline.comovement.twins import find_correlated_pairs_lsh
from betaline.comovement.vectors import quarter_vectors
from betaline.plans.inputs import InputTables
from betaline.session import materialize


def top_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's five most correlated peers per quarter."""
    return closest_peers(_materialize_vectors(spark, data_dir))


def correlated_pairs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund pairs with quarterly correlation >= 0.9 using LSH, which may miss a few."""
    return find_correlated_pairs_lsh(_materialize_vectors(spark, data_dir))


def comovement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of funds linked by correlation >= 0.9, per quarter."""
    return correlation_clusters(_materialize_vectors(spark, data_dir))


def principal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's top three principal components and every fund's loadings."""
    return common_factors(_materialize_vectors(spark, data_dir))


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that give every fund an equal risk contribution, per quarter."""
    return parity_weights(_materialize_vectors(spark, data_dir))


def diversification_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much diversification reduces index volatility, per quarter."""
    inputs = InputTables(spark, data_dir)
    return index_diversification(
        quarter_vectors(inputs.returns()), inputs.table("sector_metadata")
    )


def _materialize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(quarter_vectors(InputTables(spark, data_dir).returns()))
