"""Queries that run the data quality checks on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from betaline.plans.inputs import InputTables
from betaline.quality.bars import (
    find_rule_violations,
    find_stale_price_runs,
    missing_sessions,
    find_suspected_splits,
)
from betaline.quality.feed import estimate_distinct_keys, profile_deliveries
from betaline.sources.inputs import read_input
from betaline.sources.warehouse import Warehouse


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's row, distinct bar and null counts and date range, per symbol and in total."""
    return profile_deliveries(InputTables(spark, data_dir).deliveries())


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of symbols, bars and cumulative bars per fetch date."""
    return estimate_distinct_keys(InputTables(spark, data_dir).deliveries())


def bar_sanity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with invalid prices or volume, one row per violated rule."""
    return find_rule_violations(InputTables(spark, data_dir).bars())


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of consecutive trading sessions for which a listed fund has no bar."""
    return missing_sessions(InputTables(spark, data_dir).closes())


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of five or more consecutive bars with an unchanged close."""
    return find_stale_price_runs(InputTables(spark, data_dir).closes())


def suspected_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price jumps that look like stock splits, flagging whether each was reported."""
    inputs = InputTables(spark, data_dir)
    return find_suspected_splits(inputs.closes(), inputs.table("corporate_actions"))
