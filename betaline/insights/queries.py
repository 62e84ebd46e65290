"""Entry points that run the dashboard analytics on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from betaline.insights import concentration, quadrants, sectors
from betaline.insights.spells import find_regime_episodes
from betaline.marts.volatility import with_rolling_beta
from betaline.plans.inputs import InputTables
from betaline.session import materialize


def beta_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean beta per sector and month, with its rank and month-over-month change."""
    return sectors.monthly_sector_betas(InputTables(spark, data_dir).impacts())


def beta_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate beta quantiles for each sector, per year and across all years."""
    return sectors.sector_beta_bands(InputTables(spark, data_dir).impacts())


def sector_composite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each sector's weighted daily returns into an index."""
    return sectors.with_index_level(_load_sector_returns(InputTables(spark, data_dir)))


def sector_covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly covariances and correlations between sector returns."""
    return sectors.yearly_sector_covariances(
        _load_sector_returns(InputTables(spark, data_dir))
    )


def top_risk_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five contributors to index risk per day."""
    return concentration.top_contributors(
        materialize(InputTables(spark, data_dir).impacts())
    )


def weight_vs_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's daily share of index weight and index risk."""
    return concentration.sector_influence(InputTables(spark, data_dir).impacts())


def risk_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective number of funds in the index per day, by risk and by weight."""
    impacts = InputTables(spark, data_dir).impacts()
    materialized = materialize(
        impacts.select("date", "approx_weight_pct", "weighted_impact")
    )
    return concentration.effective_fund_counts(materialized)


def concentration_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes in which a fund's beta stays above 1.2 times the mean of all funds."""
    return concentration.find_high_beta_episodes(
        materialize(InputTables(spark, data_dir).betas())
    )


def quadrant_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly bar-to-bar transition probabilities between risk-reward quadrants."""
    return quadrants.transition_matrix(InputTables(spark, data_dir).points())


def quadrant_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise 30-bar forward returns per year and quadrant."""
    return quadrants.forward_returns_by_quadrant(
        with_rolling_beta(InputTables(spark, data_dir).closes())
    )


def efficient_risk_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds on each day's risk-reward Pareto frontier."""
    return quadrants.efficient_points(InputTables(spark, data_dir).points())


def _load_sector_returns(inputs: InputTables) -> DataFrame:
    return sectors.sector_returns(inputs.returns(), inputs.table("sector_metadata"))
