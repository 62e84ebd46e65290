"""Train the classifiers and record their accuracy on held-out data."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit

from betaline.learning.regimes import (
    fit_regime_model,
    label_days,
    market_features,
    predict_regimes,
)
from betaline.learning.sectors import (
    assign_roles,
    compute_residual_returns,
    predict_sectors,
)
from betaline.plans import tables
from betaline.session import materialize
from betaline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def classify_regimes(
    warehouse: Warehouse, returns_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Train on the earlier regime labels, save the model, and use the saved model to score all days."""
    features_df = materialize(label_days(market_features(returns_df), labels_df))
    model_df = warehouse.replace(tables.REGIME_MODEL, fit_regime_model(features_df))
    predictions_df = predict_regimes(features_df, model_df)
    is_correct = col("predicted") == col("label")
    _record_accuracy(
        warehouse, "regime_classifier", predictions_df.filter("held_out"), is_correct
    )
    return predictions_df


def classify_sectors(
    warehouse: Warehouse, returns_df: DataFrame, sectors_df: DataFrame
) -> DataFrame:
    """Fit on the training funds and predict a sector for every fund with enough return history."""
    residuals_df = materialize(compute_residual_returns(returns_df))
    predictions_df = materialize(
        predict_sectors(
            residuals_df, materialize(assign_roles(residuals_df, sectors_df))
        )
    )
    is_correct = col("predicted_sector") == col("known_sector")
    test_df = predictions_df.filter(col("role") == "test")
    _record_accuracy(warehouse, "sector_classifier", test_df, is_correct)
    return predictions_df


def _record_accuracy(
    warehouse: Warehouse, model_name: str, test_df: DataFrame, is_correct: Column
) -> None:
    metrics_df = test_df.select(
        lit(model_name).alias("model"),
        count("*").alias("cases"),
        avg(is_correct.cast("double")).alias("accuracy"),
    )
    metrics = warehouse.merge(tables.MODEL_SCORES, metrics_df).first()
    log.info(
        "%s: accuracy %s on %d held-out cases",
        model_name,
        metrics.accuracy,
        metrics.cases,
    )
