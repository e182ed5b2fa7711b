"""Staging jobs: staged telemetry, its full-history refresh, staged assets, performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import cleaning
from fleetlens.plans.common import AS_OF, BACKFILL_LOOKBACK_DAYS, LOOKBACK_DAYS, Run
from fleetlens.plans.sql_parts import STAGED_CTES, performance_cte, staged_assets_cte, staged_cte
from fleetlens.sources import store

STAGE_TELEMETRY_SQL = f"WITH {STAGED_CTES} SELECT * FROM s"
BACKFILL_STAGED_TELEMETRY_SQL = f"WITH {staged_cte('s92', days=92)} SELECT * FROM s92"
STAGE_ASSETS_SQL = f"WITH {staged_assets_cte('a')} SELECT * FROM a"
TURBINE_PERFORMANCE_SQL = f"WITH {staged_cte('s92', days=92)}, {performance_cte('p', 's92')} SELECT * FROM p"


def stage_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged telemetry over the 7-day lookback, stored as the staged table.

    Cleans ids and sentinels, filters implausible temperature and vibration,
    keys each reading by turbine and instant and drops exact repeats.
    """
    run = Run(spark, data_dir, "stage-telemetry")
    path = run.path("staging/stg_turbine_telemetry")
    store.replace_table(run.staged(LOOKBACK_DAYS), path)
    return spark.read.parquet(path)


def backfill_staged_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of staged telemetry over the whole feed (92-day lookback)."""
    run = Run(spark, data_dir, "backfill-staged")
    path = run.path("staging/stg_turbine_telemetry")
    store.replace_table(run.staged(BACKFILL_LOOKBACK_DAYS, AS_OF), path)
    return spark.read.parquet(path)


def stage_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged register, published as a view over the raw assets."""
    run = Run(spark, data_dir, "stage-assets")
    raw = store.publish(run.raw("turbine_assets"), "raw_turbine_assets")
    return store.publish(cleaning.stage_assets(raw), "stg_turbine_assets")


def turbine_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance rows: staged readings with theoretical power from wind speed."""
    return Run(spark, data_dir, "performance").performance(BACKFILL_LOOKBACK_DAYS)
