"""Fleet-scale dashboards: approximate quantiles and distinct counts, and the daily health card."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import nan_to_null
from fleetlens.operators import anomalies, metrics
from fleetlens.plans.common import BACKFILL_LOOKBACK_DAYS, PERIOD_END, PERIOD_START, Run
from fleetlens.plans.sql_parts import FACT_CTES
from fleetlens.plans.status import CLASSIFIED_CTE, classified_readings
from fleetlens.sources import store

# percentile_approx accuracy: the rank error is at most 1/accuracy of the
# group's size, well inside the 1 % a dashboard needs.
QUANTILE_ACCURACY = 10_000
# Binary logarithm of the distinct-count sketch's entries: it counts exactly
# while they suffice and stays within about 1 % beyond.
SKETCH_ENTRIES_LOG2 = 14
# Size of the stored quantile sketches: exact for as many values, and within
# about 0.2 % of the rank beyond, also after merging.
QUANTILE_SKETCH_SIZE = 2_000
PROFILE_DAYS = 30


def approx_power_quantiles_by_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of measured power per turbine.

    ``percentile_approx`` merges per-task summaries, so a busy turbine never
    needs its values in one place; the answer is one of the turbine's values
    within a rank error of 1/10,000 of its reading count.
    """
    fact = Run(spark, data_dir, "quantiles").fact()
    v = nan_to_null("power_output_kw")
    q = F.percentile_approx(v, [0.5, 0.95], QUANTILE_ACCURACY)
    return fact.groupBy("turbine_id").agg(F.count(v).alias("readings"), q.alias("_q")).select(
        "turbine_id", "readings", F.col("_q")[0].alias("p50_kw"), F.col("_q")[1].alias("p95_kw"))


def approx_reporting_turbines_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting turbines per UTC day.

    One theta sketch per day; the shuffle carries one sketch per task and
    day. NULL ids are not counted.
    """
    fact = Run(spark, data_dir, "approx-distinct").fact()
    # A sketch skips empty text, which a blank id is after trimming.
    sketch = F.theta_sketch_agg(F.concat(F.lit("T"), "turbine_id"), SKETCH_ENTRIES_LOG2)
    return fact.groupBy(F.to_date("measurement_at").alias("metric_date")).agg(
        F.theta_sketch_estimate(sketch).cast("long").alias("reporting_turbines"), F.count(F.lit(1)).alias("readings"))


def summarize_days(fact: DataFrame) -> DataFrame:
    """One small summary per UTC day: readings, and sketches of who reported and of measured power."""
    power = nan_to_null("power_output_kw")
    return fact.groupBy(F.to_date("measurement_at").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("readings"), F.count(power).alias("power_values"),
        F.theta_sketch_agg(F.concat(F.lit("T"), "turbine_id"), SKETCH_ENTRIES_LOG2).alias("turbines"),
        F.kll_sketch_agg_double(power, QUANTILE_SKETCH_SIZE).alias("power"))


def profile_windows(summaries: DataFrame, first: date, last: date, days: int = PROFILE_DAYS) -> DataFrame:
    """For every date from ``first`` to ``last``, the profile of the ``days`` days that end with it.

    Each summary goes to the windows that hold its day. A sketch of several
    days counts a turbine once, however many of them it reported on. Windows
    without readings have counts of 0 and no quantiles.
    """
    spark = summaries.sparkSession
    dates = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("metric_date"))
    ends = F.sequence(F.lit(0), F.lit(days - 1))
    spread = summaries.withColumn("_later", F.explode(ends)).withColumn("metric_date", F.date_add("metric_date", F.col("_later")))
    merged = spread.groupBy("metric_date").agg(
        F.sum("readings").alias("readings"), F.sum("power_values").alias("_values"),
        F.theta_sketch_estimate(F.theta_union_agg("turbines", SKETCH_ENTRIES_LOG2)).alias("reporting_turbines"),
        F.kll_merge_agg_double("power", QUANTILE_SKETCH_SIZE).alias("_power"))
    quantile = lambda q: F.when(F.col("_values") > 0, F.kll_sketch_get_quantile_double("_power", F.lit(q)))
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return dates.join(merged, "metric_date", "left").select(
        "metric_date", count("readings"), count("reporting_turbines"), quantile(0.5).alias("p50_kw"), quantile(0.95).alias("p95_kw"))


def rolling_fleet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active turbines and typical power over the last 30 days, for every day, from stored daily summaries."""
    run = Run(spark, data_dir, "fleet-profile")
    path = run.path("daily_summaries")
    store.replace_table(summarize_days(run.fact()), path)
    return profile_windows(spark.read.parquet(path), PERIOD_START.date(), PERIOD_END.date() - timedelta(days=1))


_Z = "(CASE WHEN isnan({v}) THEN NULL ELSE {v} END)"
TURBINE_HEALTH_DAILY_SQL = f"""WITH {FACT_CTES}, {CLASSIFIED_CTE},
ps AS (SELECT turbine_id, avg({_Z.format(v='power_output_mw')}) AS m,
              stddev_samp({_Z.format(v='power_output_mw')}) AS sd FROM f GROUP BY 1),
pa AS (SELECT f.turbine_id, CAST(f.measurement_at AS DATE) AS metric_date, count(*) AS n
       FROM f JOIN ps ON f.turbine_id IS NOT DISTINCT FROM ps.turbine_id
       WHERE abs(({_Z.format(v='f.power_output_mw')} - ps.m) / NULLIF(ps.sd, 0)) > 3 GROUP BY 1, 2),
vs AS (SELECT turbine_id, avg({_Z.format(v='vibration_index')}) AS m,
              stddev_samp({_Z.format(v='vibration_index')}) AS sd FROM s92 GROUP BY 1),
va AS (SELECT s92.turbine_id, CAST(s92.measurement_at AS DATE) AS metric_date, count(*) AS n
       FROM s92 JOIN vs ON s92.turbine_id IS NOT DISTINCT FROM vs.turbine_id
       WHERE abs(({_Z.format(v='s92.vibration_index')} - vs.m) / NULLIF(vs.sd, 0)) > 3 GROUP BY 1, 2),
cr AS (SELECT turbine_id, CAST(measurement_at AS DATE) AS metric_date, count(*) AS n
       FROM k WHERE severity = 'Critical' GROUP BY 1, 2),
vol AS (SELECT turbine_id, CAST(measurement_at AS DATE) AS metric_date, count(*) AS n,
               sum({_Z.format(v='power_corrected_mw')}) AS total FROM f GROUP BY 1, 2),
j AS (SELECT vol.turbine_id, vol.metric_date, vol.n, vol.total, pa.n AS pa, va.n AS va, cr.n AS cr
      FROM vol LEFT JOIN pa USING (turbine_id, metric_date) LEFT JOIN va USING (turbine_id, metric_date)
      LEFT JOIN cr USING (turbine_id, metric_date) WHERE vol.turbine_id IS NOT NULL)
SELECT turbine_id, metric_date, CAST(n AS BIGINT) AS telemetry_count, total AS total_power_mw,
       CAST(coalesce(pa, 0) AS BIGINT) AS power_anomalies, CAST(coalesce(va, 0) AS BIGINT) AS vibration_anomalies,
       CAST(coalesce(cr, 0) AS BIGINT) AS critical_readings
FROM j"""

HEALTH_MEASURES = ["telemetry_count", "total_power_mw", "power_anomalies", "vibration_anomalies",
                   "critical_readings"]


def _measures(df: DataFrame, **values) -> DataFrame:
    cols = [F.col("turbine_id"), F.col("metric_date")]
    for m in HEALTH_MEASURES:
        cols.append((values[m] if m in values else F.lit(None)).cast("double" if m == "total_power_mw" else "long")
                    .alias(m))
    return df.select(*cols)


def turbine_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health card per turbine: volume, corrected power, anomalies and critical statuses.

    Each source is aggregated to (turbine, day) on its own, then the parts
    are unioned and summed per (turbine, day); a union and one aggregate
    replace a chain of joins. Only days on which the turbine has fact rows
    are listed, and readings without a turbine id are left out.
    """
    run = Run(spark, data_dir, "health")
    fact = run.fact()
    day = F.to_date("measurement_at").alias("metric_date")
    volume = fact.groupBy("turbine_id", day).agg(*metrics.metric_aggregates())
    power = anomalies.zscore_outliers(fact, "turbine_id", "power_output_mw").groupBy("turbine_id", day).agg(
        F.count(F.lit(1)).alias("n"))
    staged = run.staged(BACKFILL_LOOKBACK_DAYS)
    vib = anomalies.zscore_outliers(staged, "turbine_id", "vibration_index", mean_name="_m", std_name="_s") \
        .groupBy("turbine_id", day).agg(F.count(F.lit(1)).alias("n"))
    critical = classified_readings(run).where(F.col("severity") == F.lit("Critical")).groupBy("turbine_id", day).agg(
        F.count(F.lit(1)).alias("n"))
    parts = [
        _measures(volume, telemetry_count=F.col("telemetry_count"), total_power_mw=F.col("total_power_mw")),
        _measures(power, power_anomalies=F.col("n")),
        _measures(vib, vibration_anomalies=F.col("n")),
        _measures(critical, critical_readings=F.col("n")),
    ]
    unioned = reduce(lambda a, b: a.unionByName(b), parts)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    card = unioned.where(F.col("turbine_id").isNotNull()).groupBy("turbine_id", "metric_date").agg(
        F.sum("telemetry_count").alias("telemetry_count"), F.sum("total_power_mw").alias("total_power_mw"),
        total("power_anomalies"), total("vibration_anomalies"), total("critical_readings"))
    return card.where(F.col("telemetry_count").isNotNull())
