"""Reading status jobs: per-reading codes and daily counts for maintenance planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import null_if, trim_ws
from fleetlens.operators.cleaning import RPM_SENTINEL
from fleetlens.operators.status import classify_status
from fleetlens.plans.common import PERIOD_END, PERIOD_START, Run
from fleetlens.plans.sql_parts import trim_sql

# ---------------------------------------------------------------- DuckDB statements of the results

CLASSIFIED_CTE = f"""r AS (
  SELECT {trim_sql('turbine_id')} AS turbine_id, "timestamp" AT TIME ZONE 'UTC' AS measurement_at,
         received_at AT TIME ZONE 'UTC' AS received_at,
         CASE WHEN isnan(wind_speed_ms) THEN NULL ELSE wind_speed_ms END AS w,
         NULLIF(rpm, -999) AS rp, power_output_kw_ AS pw,
         CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS t,
         CASE WHEN isnan(vibration_index) THEN NULL ELSE vibration_index END AS v
  FROM turbine_readings
  WHERE "timestamp" >= TIMESTAMPTZ '2026-08-01 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-10-30 00:00:00+00'),
c AS (
  SELECT r.turbine_id, r.measurement_at, r.received_at,
         CASE WHEN t > 100 THEN 'GN-22' WHEN v > 5 THEN 'VB-21' WHEN t > 80 THEN 'GB-12' WHEN v > 3 THEN 'VB-11'
              WHEN w IS NULL OR rp IS NULL OR isnan(rp) OR pw IS NULL OR isnan(pw) OR t IS NULL OR v IS NULL
              THEN 'CA-02'
              WHEN w < 3 THEN 'WN-01' ELSE 'OK-00' END AS code
  FROM r),
k AS (
  SELECT c.*, turbine_codes.severity, turbine_codes.action_required
  FROM c LEFT JOIN turbine_codes ON c.code = turbine_codes.code)"""

CLASSIFY_READING_STATUS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT turbine_id, measurement_at, received_at, code, severity, action_required FROM k"""

STATUS_COUNTS_BY_TURBINE_DAY_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT turbine_id, CAST(measurement_at AS DATE) AS metric_date, code, severity, CAST(count(*) AS BIGINT) AS readings
FROM k GROUP BY 1, 2, 3, 4"""

# ---------------------------------------------------------------- jobs


def classified_readings(run: Run) -> DataFrame:
    """Raw readings of the period, ids trimmed and rpm sentinels nulled, with their status code."""
    raw = run.raw("turbine_readings").where(
        (F.col("timestamp") >= F.lit(PERIOD_START)) & (F.col("timestamp") < F.lit(PERIOD_END)))
    prepared = raw.select(
        trim_ws("turbine_id").alias("turbine_id"), F.col("timestamp").alias("measurement_at"), "received_at",
        "wind_speed_ms", null_if("rpm", RPM_SENTINEL).alias("rpm"), "power_output_kw_", "temperature_c",
        "vibration_index")
    return classify_status(prepared, run.raw("turbine_codes"))


def classify_reading_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw reading of the period with its first matching status code, severity and action."""
    out = classified_readings(Run(spark, data_dir, "classify"))
    return out.select("turbine_id", "measurement_at", "received_at", "code", "severity", "action_required")


def status_counts_by_turbine_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified readings counted per turbine, UTC day and status code."""
    out = classified_readings(Run(spark, data_dir, "status-counts"))
    return out.groupBy("turbine_id", F.to_date("measurement_at").alias("metric_date"), "code", "severity").agg(
        F.count(F.lit(1)).alias("readings"))
