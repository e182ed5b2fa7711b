"""Run settings and the shared lazy inputs of the turbine jobs.

Each job recomputes its inputs from the raw tables as one lazy plan, so
Catalyst prunes columns and pushes filters down to the scans; only the jobs
whose purpose is to store a table write one.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import cleaning, facts
from fleetlens.session import configure, new_run_dir, utc
from fleetlens.sources import tables

# Run settings of the pipeline: the instant a run is taken as "now", the
# staging lookback, the full-history lookback, the split instant of the
# two-run incremental jobs, and the calendar period the feed covers.
AS_OF = utc("2026-10-30 00:00:00")
LOOKBACK_DAYS = 7
BACKFILL_LOOKBACK_DAYS = 92
INCREMENT_SPLIT = utc("2026-10-20 00:00:00")
PERIOD_START = utc("2026-08-01 00:00:00")
PERIOD_END = utc("2026-10-30 00:00:00")


@dataclass
class Run:
    """One job run: the session, the raw data folder and a private work folder."""

    spark: SparkSession
    data_dir: str
    label: str = "run"
    as_of: datetime = AS_OF
    _root: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        configure(self.spark)

    @property
    def root(self) -> str:
        if self._root is None:
            self._root = new_run_dir(self.spark, self.label)
        return self._root

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def raw(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    def staged(self, lookback_days: int = LOOKBACK_DAYS, as_of: datetime | None = None) -> DataFrame:
        """S: staged telemetry with the given lookback."""
        return cleaning.stage_telemetry(self.raw("turbine_readings"), as_of or self.as_of, lookback_days)

    def staged_assets(self) -> DataFrame:
        return cleaning.stage_assets(self.raw("turbine_assets"))

    def performance(self, lookback_days: int = BACKFILL_LOOKBACK_DAYS) -> DataFrame:
        return cleaning.performance(self.staged(lookback_days))

    def fact_messages(self, version: int = 2) -> DataFrame:
        """The rows of F before exact copies are removed, which ``facts.each_message_once`` does as they are stored."""
        cleaned = cleaning.clean_telemetry(self.raw("turbine_readings"), self.as_of, BACKFILL_LOOKBACK_DAYS)
        return facts.fact_messages(cleaned, version)

    def fact(self, lookback_days: int = BACKFILL_LOOKBACK_DAYS) -> DataFrame:
        """F: the default (version 2) fact over the full-history staging."""
        return facts.fact(self.performance(lookback_days), version=2)
