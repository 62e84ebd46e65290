"""The nightly pipeline, from downloaded bars to dashboard marts, restartable at any stage."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame

from betaline.market import HISTORY_BARS
from betaline.operators.checks import DataQualityError
from betaline.plans import downstream, forecast, ingest, tables, upstream
from betaline.plans.updates import stored_closes
from betaline.sources.run_log import RunLog, Status

STAGES = ("ingest", upstream.STEP, "forecast", downstream.STEP)


class StageNotReadyError(RuntimeError):
    """Raised when a stage is started before its dependencies have completed."""


@dataclass(frozen=True)
class NightlyRun:
    """Inputs and settings for a nightly run. In `strict` mode, a failed data test stops the run."""

    log: RunLog
    feed: DataFrame
    watchlists: DataFrame
    sectors: DataFrame
    history: int = HISTORY_BARS
    as_of: datetime.date | None = None
    strict: bool = False

    def run(self) -> DataFrame:
        """Run all incomplete stages and return the forecast cone mart."""
        for stage in STAGES:
            if not self._is_done(stage):
                self.run_stage(stage)
        return self.log.warehouse.read(tables.FORECAST_CONE)

    def run_stage(self, stage: str) -> None:
        """Run a stage, even if it has already completed, and invalidate all later stages."""
        stage_index = STAGES.index(stage)
        for dependency in STAGES[:stage_index]:
            if not self._is_done(dependency):
                status = self.log.status(dependency)
                raise StageNotReadyError(
                    f"The {stage} stage needs {dependency}, whose status is {status}."
                )
        for stale_stage in reversed(STAGES[stage_index:]):
            self.log.reset(stale_stage)

        stage_fn = (self._ingest, self._upstream, self._forecast, self._downstream)[
            stage_index
        ]
        stage_fn()
        if not self._is_done(stage):
            raise DataQualityError(
                f"Data tests failed in {stage}; see {tables.TEST_RESULTS.name}."
            )

    def _is_done(self, stage: str) -> bool:
        status = self.log.status(stage)
        return status is Status.PASSED or (status is Status.FAILED and not self.strict)

    def _ingest(self) -> None:
        ingest.full_refresh(
            self.log.warehouse, self.feed, self.watchlists, self.history
        )
        self.log.finish("ingest")

    def _upstream(self) -> None:
        raw_df = self.log.warehouse.read(tables.RAW)
        closes_df = stored_closes(self.log.warehouse)
        upstream.build_upstream(self.log, raw_df, closes_df, self.sectors)

    def _forecast(self) -> None:
        warehouse = self.log.warehouse
        forecast.train(warehouse, warehouse.read(tables.VOLATILITY), self.as_of)
        forecast.predict(warehouse)
        self.log.finish("forecast")

    def _downstream(self) -> None:
        downstream.build_downstream(self.log, stored_closes(self.log.warehouse))
