"""Fact, metric and anomaly jobs built on the default fact table."""

from __future__ import annotations

import warnings
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import nan_to_null
from fleetlens.operators import anomalies, cleaning, facts, metrics
from fleetlens.plans.common import BACKFILL_LOOKBACK_DAYS, LOOKBACK_DAYS, PERIOD_END, PERIOD_START, Run
from fleetlens.plans.sql_parts import staged_cte, FACT_CTES, STAGED_CTES, nan_null, performance_cte
from fleetlens.sources import csv_io, store

# ---------------------------------------------------------------- DuckDB statements of the results

BUILD_FACT_V1_SQL = f"""WITH {FACT_CTES}
SELECT telemetry_key, turbine_id, measurement_at, wind_speed_ms, power_output_kw, power_output_mw,
       theoretical_power_mw FROM f"""
BUILD_FACT_V2_SQL = f"WITH {FACT_CTES} SELECT * FROM f"
ENFORCE_FACT_CONTRACT_SQL = BUILD_FACT_V2_SQL
EXPORT_FACT_CSV_SQL = BUILD_FACT_V2_SQL
FACT_PREVIEW_SQL = f"WITH {FACT_CTES} SELECT * FROM f ORDER BY telemetry_key, measurement_at LIMIT 10"

_METRICS = f"""sum({nan_null('power_corrected_mw')}) AS total_power_mw,
       CAST(count(*) AS BIGINT) AS telemetry_count,
       sum({nan_null('power_corrected_mw')}) / count(*) AS average_power_per_turbine"""

FLEET_METRICS_SQL = f"WITH {FACT_CTES} SELECT {_METRICS} FROM f"
METRICS_BY_TURBINE_SQL = f"WITH {FACT_CTES} SELECT turbine_id, {_METRICS} FROM f GROUP BY turbine_id"
METRICS_BY_TURBINE_DAY_SQL = f"""WITH {FACT_CTES}
SELECT turbine_id, CAST(measurement_at AS DATE) AS metric_date, {_METRICS} FROM f GROUP BY 1, 2"""
METRICS_BY_DAY_SQL = f"""WITH {FACT_CTES}
SELECT CAST(measurement_at AS DATE) AS metric_date, {_METRICS} FROM f GROUP BY 1"""
METRICS_BY_WEEK_SQL = f"""WITH {FACT_CTES}
SELECT CAST(date_trunc('week', measurement_at) AS DATE) AS week_start, {_METRICS} FROM f GROUP BY 1"""
METRICS_BY_MONTH_SQL = f"""WITH {FACT_CTES}
SELECT CAST(date_trunc('month', measurement_at) AS DATE) AS month_start, {_METRICS} FROM f GROUP BY 1"""
METRICS_BY_QUARTER_SQL = f"""WITH {FACT_CTES}
SELECT CAST(date_trunc('quarter', measurement_at) AS DATE) AS quarter_start, {_METRICS} FROM f GROUP BY 1"""

THRESHOLD_COUNTS_SQL = f"""WITH {STAGED_CTES}, {performance_cte('p', 's')}
SELECT turbine_id,
       CAST(count(*) FILTER (WHERE {nan_null('power_output_kw')} >= 100) AS BIGINT) AS readings_above_100_kw,
       CAST(count(*) FILTER (WHERE {nan_null('power_output_kw')} >= 500) AS BIGINT) AS readings_above_500_kw,
       CAST(count(*) FILTER (WHERE {nan_null('power_output_kw')} >= 1000) AS BIGINT) AS readings_above_1000_kw,
       CAST(count(*) FILTER (WHERE {nan_null('power_output_kw')} >= 2000) AS BIGINT) AS readings_above_2000_kw
FROM p GROUP BY turbine_id"""

POWER_ZSCORE_ANOMALIES_SQL = f"""WITH {FACT_CTES},
stats AS (SELECT turbine_id, avg({nan_null('power_output_mw')}) AS avg_power,
                 stddev_samp({nan_null('power_output_mw')}) AS std_power
          FROM f GROUP BY turbine_id),
scored AS (SELECT f.*, stats.avg_power, stats.std_power,
                  ({nan_null('f.power_output_mw')} - stats.avg_power) / NULLIF(stats.std_power, 0) AS z_score
           FROM f JOIN stats ON f.turbine_id IS NOT DISTINCT FROM stats.turbine_id)
SELECT * FROM scored WHERE abs(z_score) > 3"""

TURBINE_POWER_STATS_SQL = f"""WITH {FACT_CTES}
SELECT turbine_id, CAST(count(*) AS BIGINT) AS readings,
       CAST(count({nan_null('power_output_mw')}) AS BIGINT) AS valued,
       avg({nan_null('power_output_mw')}) AS avg_power,
       stddev_samp({nan_null('power_output_mw')}) AS std_power
FROM f GROUP BY turbine_id"""

VIBRATION_ZSCORE_ANOMALIES_SQL = f"""WITH {staged_cte('s', '2026-10-30 00:00:00', 92)},
stats AS (SELECT turbine_id, avg({nan_null('vibration_index')}) AS avg_vibration,
                 stddev_samp({nan_null('vibration_index')}) AS std_vibration
          FROM s GROUP BY turbine_id),
scored AS (SELECT s.*, stats.avg_vibration, stats.std_vibration,
                  ({nan_null('s.vibration_index')} - stats.avg_vibration) / NULLIF(stats.std_vibration, 0) AS z_score
           FROM s JOIN stats ON s.turbine_id IS NOT DISTINCT FROM stats.turbine_id)
SELECT * FROM scored WHERE abs(z_score) > 3"""

DAILY_GAP_FILL_SQL = f"""WITH {FACT_CTES},
inperiod AS (SELECT * FROM f WHERE measurement_at >= TIMESTAMP '2026-08-01' AND measurement_at < TIMESTAMP '2026-10-30'),
turbines AS (SELECT DISTINCT turbine_id FROM inperiod WHERE turbine_id IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS metric_date
         FROM range(TIMESTAMP '2026-08-01', TIMESTAMP '2026-10-30', INTERVAL 1 DAY) t(d)),
daily AS (SELECT turbine_id, CAST(measurement_at AS DATE) AS metric_date,
                 count(*) AS n, sum({nan_null('power_corrected_mw')}) AS total
          FROM inperiod GROUP BY 1, 2)
SELECT t.turbine_id, d.metric_date, CAST(coalesce(daily.n, 0) AS BIGINT) AS telemetry_count,
       daily.total AS total_power_mw, daily.total / NULLIF(daily.n, 0) AS average_power_per_turbine
FROM turbines t CROSS JOIN days d
LEFT JOIN daily ON daily.turbine_id = t.turbine_id AND daily.metric_date = d.metric_date"""

POWER_GAP_BY_TURBINE_DAY_SQL = f"""WITH {FACT_CTES},
g AS (SELECT turbine_id, CAST(measurement_at AS DATE) AS metric_date,
             sum({nan_null('power_output_kw')}) AS actual_power_kw,
             sum({nan_null('theoretical_power_mw')}) AS theoretical_power
      FROM f GROUP BY 1, 2)
SELECT turbine_id, metric_date, actual_power_kw, theoretical_power,
       theoretical_power - actual_power_kw AS power_gap,
       actual_power_kw / NULLIF(theoretical_power, 0) AS power_ratio
FROM g"""

# ---------------------------------------------------------------- jobs


def _store_fact(run: Run, messages: DataFrame, schema: T.StructType, name: str) -> DataFrame:
    """Check the fact columns of ``messages``, then store each message once; one shuffle does both."""
    checked = facts.enforce_contract(messages, schema, ignore=(store.DAY_COLUMN, *facts.OTHER_VALUES)).columns
    path = run.path(f"marts/{name}")
    store.write_partitioned(messages.select(*checked, *facts.OTHER_VALUES), path, settle=facts.each_message_once,
                            derived=facts.derived_columns())
    return store.read_partitioned(run.spark, path, schema)


def build_fact_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deprecated version 1 fact, contract-checked and stored in day partitions."""
    run = Run(spark, data_dir, "fact-v1")
    warnings.warn(f"fact version 1 is deprecated from {facts.V1_DEPRECATION_DATE}; use version 2",
                  DeprecationWarning, stacklevel=2)
    return _store_fact(run, run.fact_messages(version=1), facts.FACT_V1_SCHEMA, "fct_turbine_telemetry_v1")


def build_fact_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default fact table, contract-checked and stored in day partitions by turbine."""
    run = Run(spark, data_dir, "fact-v2")
    stored = _store_fact(run, run.fact_messages(), facts.FACT_V2_SCHEMA, "fct_turbine_telemetry_v2")
    # The unversioned name serves the default version.
    store.publish(stored, "fct_turbine_telemetry_v2")
    return store.publish(stored, "fct_turbine_telemetry")


def enforce_fact_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check fact rows delivered in another column order against the contract, then store them."""
    run = Run(spark, data_dir, "fact-contract")
    shuffled = run.fact_messages()
    shuffled = shuffled.select(*reversed(shuffled.columns))
    return _store_fact(run, shuffled, facts.FACT_V2_SCHEMA, "fct_turbine_telemetry")


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten fact rows, first by key then time, published as a view of the default fact."""
    run = Run(spark, data_dir, "preview")
    fact = store.publish(run.fact(), "fct_turbine_telemetry")
    return store.publish(fact.orderBy("telemetry_key", "measurement_at").limit(10), "fact_preview")


def export_fact_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact as CSV with a header row and read it back with the contract schema."""
    run = Run(spark, data_dir, "export-csv")
    path = run.path("exports/fct_turbine_telemetry_csv")
    csv_io.write_csv(run.fact(), path)
    return csv_io.read_csv(spark, path, facts.FACT_V2_SCHEMA)


def fleet_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet-wide total corrected power, reading count and their ratio."""
    return metrics.metrics(Run(spark, data_dir, "metrics").fact())


def metrics_by_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three metrics per turbine over all history."""
    return metrics.metrics(Run(spark, data_dir, "metrics").fact(), by=["turbine_id"]).select(
        "turbine_id", *metrics.METRIC_COLUMNS)


def metrics_by_turbine_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three metrics per turbine and UTC day."""
    return metrics.metrics(Run(spark, data_dir, "metrics").fact(), by=["turbine_id"], grain="day").select(
        "turbine_id", "metric_date", *metrics.METRIC_COLUMNS)


def _by_grain(spark: SparkSession, data_dir: str, grain: str) -> DataFrame:
    out = metrics.metrics(Run(spark, data_dir, "metrics").fact(), grain=grain)
    return out.select(metrics.GRAIN_COLUMN[grain], *metrics.METRIC_COLUMNS)


def metrics_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three metrics per UTC day."""
    return _by_grain(spark, data_dir, "day")


def metrics_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three metrics per ISO week (Monday start, UTC)."""
    return _by_grain(spark, data_dir, "week")


def metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three metrics per UTC calendar month."""
    return _by_grain(spark, data_dir, "month")


def metrics_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three metrics per UTC calendar quarter."""
    return _by_grain(spark, data_dir, "quarter")


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine, 7-day performance readings at or above 100, 500, 1000 and 2000 kW."""
    run = Run(spark, data_dir, "thresholds")
    return metrics.threshold_counts(cleaning.performance(run.staged(LOOKBACK_DAYS)))


def power_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows more than three sample deviations from their turbine's mean power; stored."""
    run = Run(spark, data_dir, "power-anomalies")
    out = anomalies.zscore_outliers(run.fact(), "turbine_id", "power_output_mw")
    out = out.select(*facts.FACT_V2_COLUMNS, "avg_power", "std_power", "z_score")
    path = run.path("intermediate/int_turbine_power_anomalies")
    store.replace_table(out, path)
    return spark.read.parquet(path)


def turbine_power_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per turbine: number of readings and of those with a power value, mean and sample deviation of power in MW."""
    fact = Run(spark, data_dir, "power-stats").fact()
    v = nan_to_null("power_output_mw")
    return fact.groupBy("turbine_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count(v).alias("valued"), F.avg(v).alias("avg_power"), F.stddev_samp(v).alias("std_power"))


def vibration_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged readings more than three sample deviations from their turbine's mean vibration."""
    staged = Run(spark, data_dir, "vibration-anomalies").staged(BACKFILL_LOOKBACK_DAYS)
    return anomalies.zscore_outliers(staged, "turbine_id", "vibration_index",
                                     mean_name="avg_vibration", std_name="std_vibration")


def daily_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reporting turbine and every day of the period, silent days with count 0.

    Days are generated per turbine with ``sequence``/``explode`` (no join of
    all pairs); daily aggregates then left-join on (turbine, day).
    """
    fact = Run(spark, data_dir, "gap-fill").fact()
    return metrics.fill_daily_gaps(fact, PERIOD_START, PERIOD_END - timedelta(days=1))


def power_gap_by_turbine_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured against theoretical power per turbine and UTC day."""
    fact = Run(spark, data_dir, "power-gap").fact()
    out = metrics.power_gap(fact, [F.col("turbine_id"), F.to_date("measurement_at").alias("metric_date")])
    return out.select("turbine_id", "metric_date", "actual_power_kw", "theoretical_power", "power_gap",
                      "power_ratio")
