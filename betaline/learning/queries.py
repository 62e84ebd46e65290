"""Entry points that fit and apply the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from betaline.learning.anomalies import score_bars
from betaline.learning.garch import garch_forecasts
from betaline.learning.profiles import cluster_profiles, profile_points
from betaline.learning.states import volatility_states
from betaline.plans.classifiers import classify_regimes, classify_sectors
from betaline.plans.inputs import InputTables
from betaline.session import materialize
from betaline.sources.warehouse import Warehouse


def regime_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on analyst labels and predict each day's probability of an offensive regime."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return classify_regimes(warehouse, inputs.returns(), inputs.table("regime_labels"))


def sector_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each fund's sector from its returns, including funds with no sector label."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return classify_sectors(
        warehouse, inputs.returns(), inputs.table("sector_metadata")
    )


def risk_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the risk-reward points into four profiles."""
    return cluster_profiles(
        materialize(profile_points(InputTables(spark, data_dir).points()))
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) per fund and forecast volatility 1 and 30 bars ahead."""
    return garch_forecasts(InputTables(spark, data_dir).returns())


def hidden_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fund's daily low- and high-volatility state probabilities, without labels."""
    return volatility_states(InputTables(spark, data_dir).returns())


def bad_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per bar to distinguish bad prices from real moves."""
    inputs = InputTables(spark, data_dir)
    return score_bars(inputs.bars(), inputs.table("corporate_actions"))
