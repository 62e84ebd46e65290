"""Readers for a directory of input tables, plus the transformations that most queries share."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from betaline.ingest.feed import accepted_rows
from betaline.marts.bars import deduplicate_bars, deduplicate_closes
from betaline.marts.returns import get_complete_pairs, compute_simple_returns
from betaline.marts.risk_reward import compute_risk_reward_points
from betaline.marts.volatility import (
    with_rolling_beta,
    compute_rolling_betas,
    with_weighted_impact,
)
from betaline.sources.inputs import read_input


@dataclass(frozen=True)
class InputTables:
    """Lazy DataFrames built from the input tables. Nothing is cached or shared between queries."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table without transforming it."""
        return read_input(self.spark, self.data_dir, name)

    def deliveries(self) -> DataFrame:
        """Return the accepted feed rows, cast to their target types."""
        return accepted_rows(self.table("bar_feed"))

    def bars(self) -> DataFrame:
        """Return bars deduplicated by symbol and date."""
        return deduplicate_bars(self.table("market_data"))

    def closes(self) -> DataFrame:
        """Return closing prices deduplicated by symbol and date."""
        return deduplicate_closes(self.table("market_data"))

    def returns(self) -> DataFrame:
        """Compute simple daily returns."""
        return compute_simple_returns(self.closes())

    def pairs(self) -> DataFrame:
        """Pair fund returns with benchmark returns where both are non-null."""
        return get_complete_pairs(self.returns())

    def betas(self) -> DataFrame:
        """Compute the rolling beta for each fund and date."""
        return compute_rolling_betas(self.returns()).select(
            "symbol", "date", "rolling_beta"
        )

    def impacts(self) -> DataFrame:
        """Return rolling betas enriched with sector, weight and weighted impact."""
        return with_weighted_impact(self.betas(), self.table("sector_metadata"))

    def points(self) -> DataFrame:
        """Compute the data points for the risk-reward chart."""
        return compute_risk_reward_points(with_rolling_beta(self.closes()))
