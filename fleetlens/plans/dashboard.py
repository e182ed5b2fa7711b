"""The management dashboard's feed: power and anomalies per day for the fleet, each site and each turbine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import nan_to_null
from fleetlens.operators import anomalies, history
from fleetlens.plans.common import Run
from fleetlens.plans.history import HISTORY_CTES, register_history
from fleetlens.plans.sql_parts import FACT_CTES, nan_null, trim_sql
from fleetlens.sources import store

EXECUTIVE_MONITOR_SQL = f"""WITH {FACT_CTES}, {HISTORY_CTES},
st AS (SELECT turbine_id, avg({nan_null('power_output_mw')}) AS m, stddev_samp({nan_null('power_output_mw')}) AS sd FROM f GROUP BY 1),
n AS (SELECT row_number() OVER () AS id, f.*, CAST(measurement_at AS DATE) AS metric_date,
             coalesce(abs(({nan_null('f.power_output_mw')} - st.m) / NULLIF(st.sd, 0)) > 3, false) AS odd
      FROM f JOIN st ON f.turbine_id IS NOT DISTINCT FROM st.turbine_id),
v AS (SELECT DISTINCT n.*, h.location FROM n LEFT JOIN h ON n.turbine_id = {trim_sql('h.turbine_id')}
      AND h.valid_from <= n.measurement_at AND (h.valid_to IS NULL OR n.measurement_at < h.valid_to)),
l AS (SELECT metric_date, 'fleet' AS level, NULL AS location, NULL AS turbine_id, power_output_kw, theoretical_power_mw, odd FROM n
      UNION ALL SELECT metric_date, 'site', location, NULL, power_output_kw, theoretical_power_mw, odd FROM v
      UNION ALL SELECT metric_date, 'turbine', location, turbine_id, power_output_kw, theoretical_power_mw, odd FROM v),
g AS (SELECT metric_date, level, location, turbine_id, CAST(count(*) AS BIGINT) AS readings,
             sum({nan_null('power_output_kw')}) AS actual_power_kw, sum({nan_null('theoretical_power_mw')}) AS theoretical_power,
             CAST(count(*) FILTER (odd) AS BIGINT) AS anomalies FROM l GROUP BY 1, 2, 3, 4)
SELECT metric_date, level, location, turbine_id, readings, actual_power_kw, theoretical_power,
       actual_power_kw / NULLIF(theoretical_power, 0) AS power_ratio, anomalies FROM g"""

SUMS = ["readings", "actual_power_kw", "theoretical_power", "anomalies"]


def monitor(fact: DataFrame, register: DataFrame) -> DataFrame:
    """Per day and group: readings, measured and theoretical power, their ratio, and power anomalies.

    Readings are summed once, by day, turbine and sites; the three levels are
    sums of these few rows. A reading counts once in each of its sites,
    however many register versions were valid.
    """
    stretches = history.sites_over_time(register)
    placed = history.join_as_of(fact, stretches, attributes=["sites"])
    scored = anomalies.with_group_stats(placed.select("turbine_id", "measurement_at", "power_output_kw", "power_output_mw", "theoretical_power_mw", "sites"),
                                        "turbine_id", "power_output_mw")
    score = F.try_divide(nan_to_null("power_output_mw") - F.col("avg_power"), F.nullif("std_power", F.lit(0.0)))
    base = scored.groupBy(F.to_date("measurement_at").alias("metric_date"), "turbine_id", "sites").agg(
        F.count(F.lit(1)).alias("readings"), F.sum(nan_to_null("power_output_kw")).alias("actual_power_kw"),
        F.sum(nan_to_null("theoretical_power_mw")).alias("theoretical_power"), F.count_if(F.abs(score) > anomalies.Z_THRESHOLD).alias("anomalies"))
    nothing = F.lit(None).cast("string")
    group = lambda level, site, turbine: F.struct(F.lit(level).alias("level"), site.alias("location"), turbine.alias("turbine_id"))
    sites = F.coalesce("sites", F.array(nothing))
    groups = F.concat(F.array(group("fleet", nothing, nothing)), F.transform(sites, lambda s: group("site", s, nothing)),
                      F.transform(sites, lambda s: group("turbine", s, F.col("turbine_id"))))
    levels = base.select("metric_date", F.explode(groups).alias("_group"), *SUMS).select("metric_date", "_group.*", *SUMS)
    total = levels.groupBy("metric_date", "level", "location", "turbine_id").agg(*(F.sum(c).alias(c) for c in SUMS))
    ratio = F.try_divide("actual_power_kw", F.nullif("theoretical_power", F.lit(0.0)))
    return total.withColumn("power_ratio", ratio).select("metric_date", "level", "location", "turbine_id", *SUMS[:3], "power_ratio", "anomalies")


def executive_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured against theoretical power and power anomalies per day, for the fleet, each site and each turbine; stored."""
    run = Run(spark, data_dir, "monitor")
    path = run.path("marts/executive_monitor")
    store.replace_table(monitor(run.fact(), register_history(run)), path)
    return spark.read.parquet(path)
