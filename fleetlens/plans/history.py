"""Register history jobs and the analytics that attribute readings to versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import nan_to_null
from fleetlens.operators import cleaning, facts, history, metrics
from fleetlens.operators.cleaning import STAGED_TELEMETRY_COLUMNS
from fleetlens.plans.common import BACKFILL_LOOKBACK_DAYS, LOOKBACK_DAYS, Run
from fleetlens.plans.sql_parts import (KEY_NULL, FACT_CTES, STAGED_CTES, nan_null, staged_assets_cte, trim_sql,
                                    ts_text_sql)
from fleetlens.session import utc
from fleetlens.sources import store
from fleetlens.sources.tables import ASSET_SCHEMA

# ---------------------------------------------------------------- DuckDB statements of the results

_PICK = ("installation_date DESC NULLS LAST, capacity_kw DESC NULLS LAST, "
         "location DESC NULLS LAST, model DESC NULLS LAST")

LATEST_ASSET_PER_TURBINE_SQL = f"""
SELECT turbine_id, model, location, installation_date AT TIME ZONE 'UTC' AS installation_date, capacity_kw
FROM (SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY {_PICK}) AS rn FROM turbine_assets)
WHERE rn = 1"""

HISTORY_CTES = f"""picks AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY extracted_at, turbine_id ORDER BY {_PICK}) AS rn
                 FROM asset_extracts) WHERE rn = 1),
seq AS (
  SELECT *, lag(capacity_kw) OVER w AS p_cap, lag(location) OVER w AS p_loc, lag(model) OVER w AS p_model,
         lag(extracted_at) OVER w AS p_ext
  FROM picks WINDOW w AS (PARTITION BY turbine_id ORDER BY extracted_at)),
starts AS (
  SELECT * FROM seq WHERE p_ext IS NULL OR capacity_kw IS DISTINCT FROM p_cap
     OR location IS DISTINCT FROM p_loc OR model IS DISTINCT FROM p_model),
h AS (
  SELECT turbine_id, model, location, installation_date AT TIME ZONE 'UTC' AS installation_date, capacity_kw,
         md5(coalesce(turbine_id, {KEY_NULL}) || '-' || {ts_text_sql('extracted_at')}) AS scd_id,
         extracted_at AT TIME ZONE 'UTC' AS updated_at, extracted_at AT TIME ZONE 'UTC' AS valid_from,
         lead(extracted_at AT TIME ZONE 'UTC') OVER (PARTITION BY turbine_id ORDER BY extracted_at) AS valid_to
  FROM starts)"""

ASSET_HISTORY_SNAPSHOT_SQL = f"WITH {HISTORY_CTES} SELECT * FROM h"

ASSET_REGISTER_CHANGES_SQL = f"""WITH {HISTORY_CTES},
c AS (SELECT turbine_id, valid_from AS changed_at,
             lag(capacity_kw) OVER w AS old_capacity_kw, capacity_kw AS new_capacity_kw,
             lag(location) OVER w AS old_location, location AS new_location,
             lag(model) OVER w AS old_model, model AS new_model,
             row_number() OVER w AS n
      FROM h WINDOW w AS (PARTITION BY turbine_id ORDER BY valid_from))
SELECT turbine_id, changed_at, old_capacity_kw, new_capacity_kw, old_location, new_location, old_model, new_model
FROM c WHERE n > 1"""

VERSIONED_CTES = f"""{FACT_CTES}, {HISTORY_CTES},
rv AS (
  SELECT f.*, h.model, h.location, h.capacity_kw, h.valid_from AS version_valid_from
  FROM f LEFT JOIN h ON f.turbine_id = {trim_sql('h.turbine_id')} AND h.valid_from <= f.measurement_at
       AND (h.valid_to IS NULL OR f.measurement_at < h.valid_to))"""

READINGS_WITH_ASSET_VERSION_SQL = f"WITH {VERSIONED_CTES} SELECT * FROM rv"

KPIS_BY_LOCATION_DAY_SQL = f"""WITH {VERSIONED_CTES}
SELECT location, CAST(measurement_at AS DATE) AS metric_date,
       sum({nan_null('power_corrected_mw')}) AS total_power_mw, CAST(count(*) AS BIGINT) AS telemetry_count,
       sum({nan_null('power_corrected_mw')}) / count(*) AS average_power_per_turbine
FROM rv GROUP BY 1, 2"""

POWER_GAP_BY_MODEL_MONTH_SQL = f"""WITH {VERSIONED_CTES},
g AS (SELECT model, CAST(date_trunc('month', measurement_at) AS DATE) AS month_start,
             CAST(count(*) AS BIGINT) AS readings,
             sum({nan_null('power_output_kw')}) AS actual_power_kw,
             sum({nan_null('theoretical_power_mw')}) AS theoretical_power
      FROM rv GROUP BY 1, 2)
SELECT model, month_start, readings, actual_power_kw, theoretical_power,
       theoretical_power - actual_power_kw AS power_gap,
       actual_power_kw / NULLIF(theoretical_power, 0) AS power_ratio
FROM g"""

LEARNED_POWER_CURVE_BY_MODEL_SQL = f"""WITH {VERSIONED_CTES}
SELECT model, CAST(floor(wind_speed_ms) AS BIGINT) AS wind_bin, CAST(count(*) AS BIGINT) AS samples,
       avg(power_output_kw) AS expected_power_kw
FROM rv WHERE model IS NOT NULL AND wind_speed_ms IS NOT NULL AND power_output_kw IS NOT NULL
  AND NOT isnan(power_output_kw)
GROUP BY 1, 2"""

UNDERPERFORMING_TURBINE_DAYS_SQL = f"""WITH {VERSIONED_CTES},
usable AS (SELECT *, CAST(floor(wind_speed_ms) AS BIGINT) AS wind_bin FROM rv
           WHERE model IS NOT NULL AND wind_speed_ms IS NOT NULL AND power_output_kw IS NOT NULL
             AND NOT isnan(power_output_kw)),
curve AS (SELECT model, wind_bin, avg(power_output_kw) AS expected FROM usable GROUP BY 1, 2),
d AS (SELECT u.turbine_id, CAST(u.measurement_at AS DATE) AS metric_date, CAST(count(*) AS BIGINT) AS scored,
             sum(u.power_output_kw) AS actual_kw, sum(c.expected) AS expected_kw
      FROM usable u JOIN curve c ON u.model = c.model AND u.wind_bin = c.wind_bin GROUP BY 1, 2)
SELECT turbine_id, metric_date, scored, actual_kw, expected_kw, actual_kw / NULLIF(expected_kw, 0) AS performance_ratio
FROM d"""

READINGS_WITH_ASSETS_SQL = f"""WITH {STAGED_CTES}, {staged_assets_cte('a')}
SELECT s.*, a.model, a.location, a.installation_date, a.capacity_kw
FROM s LEFT JOIN a ON s.turbine_id = a.turbine_id"""

CONTINUE_ASSET_HISTORY_SQL = f"""WITH {HISTORY_CTES},
present AS (SELECT taken, count(*) AS ids
            FROM (SELECT DISTINCT extracted_at AT TIME ZONE 'UTC' AS taken, turbine_id FROM asset_extracts) GROUP BY 1),
firsts AS (SELECT turbine_id, min(valid_from) AS since FROM h GROUP BY 1),
c AS (SELECT taken, ids, (SELECT count(*) FROM firsts WHERE since = taken) AS new_ids,
             (SELECT count(*) FROM h JOIN firsts USING (turbine_id) WHERE valid_from = taken AND since < taken) AS changed_ids,
             (SELECT count(*) FROM firsts WHERE since <= taken) AS known
      FROM present)
SELECT taken AS extracted_at, CAST(CASE WHEN taken <= TIMESTAMP '2026-08-31 00:00:00' THEN 1 ELSE 2 END AS BIGINT) AS job,
       new_ids, changed_ids, ids - new_ids - changed_ids AS unchanged_ids, known - ids AS absent_ids, known AS open_versions
FROM c"""

# ---------------------------------------------------------------- jobs

# The last extract instant that the first of two history jobs applies.
FIRST_JOB_UNTIL = utc("2026-08-31 00:00:00")


def latest_asset_per_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One raw register row per untrimmed id, newest installation first; the history job's source."""
    return history.latest_asset_per_turbine(Run(spark, data_dir, "latest-asset").raw("turbine_assets"))


LOG_SCHEMA = ("extracted_at timestamp, job bigint, new_ids bigint, changed_ids bigint, unchanged_ids bigint, "
              "absent_ids bigint, open_versions bigint")


class RegisterHistory:
    """The type-2 history of the register, kept under one folder from job to job.

    Every applied extract adds one step: the versions it closed, which never
    change again, and all versions open after it. So a step rewrites the open
    versions only. Its log row is written first and counts once the step is
    complete; a job that dies leaves the history as it was.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def steps(self) -> list[int]:
        return store.batches(self.spark, f"{self.root}/versions")

    def _step(self, n: int) -> DataFrame:
        return self.spark.read.schema(history_schema().add("is_open", "boolean")).parquet(f"{self.root}/versions/batch_id={n}")

    def versions(self) -> DataFrame:
        """All versions: those closed in any step and those open after the last."""
        steps = self.steps()
        if not steps:
            return self.spark.createDataFrame([], history_schema())
        paths = [f"{self.root}/versions/batch_id={n}" for n in steps]
        every = self.spark.read.schema(history_schema().add("is_open", "boolean")).parquet(*paths)
        return every.where(~F.col("is_open")).unionByName(self._step(steps[-1]).where("is_open")).drop("is_open")

    def log(self) -> DataFrame:
        """One row for each applied extract: what it changed, and in which job."""
        paths = [f"{self.root}/log/batch_id={n}" for n in self.steps()]
        return self.spark.read.schema(LOG_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], LOG_SCHEMA)

    def apply(self, extracts: DataFrame) -> int:
        """Apply, in order, the extracts later than the last one applied; returns how many there were.

        The driver holds only the list of extract instants.
        """
        last = self.log().agg(F.max("extracted_at"), F.max("job")).first()
        if last[0] is not None:
            extracts = extracts.where(F.col("extracted_at") > F.lit(last[0]))
        instants = [r[0] for r in extracts.select("extracted_at").distinct().orderBy("extracted_at").collect()]
        for step, at in enumerate(instants, len(self.steps())):
            before = self._step(step - 1).where("is_open").drop("is_open") if step else self.spark.createDataFrame([], history_schema())
            picked = history.latest_asset_per_turbine(extracts.where(F.col("extracted_at") == F.lit(at)))
            counts = history.version_changes(before, picked).select(
                F.lit(at).cast("timestamp").alias("extracted_at"), F.lit((last[1] or 0) + 1).cast("long").alias("job"), "*")
            counts.write.mode("overwrite").parquet(f"{self.root}/log/batch_id={step}")
            after = history.scd2_apply(before, picked, at)
            after.withColumn("is_open", F.col("valid_to").isNull()).write.mode("overwrite").parquet(f"{self.root}/versions/batch_id={step}")
        return len(instants)


def snapshot_register(run: Run, path: str) -> DataFrame:
    """The history stored at ``path`` after every dated extract was applied in order."""
    stored = RegisterHistory(run.spark, path)
    stored.apply(run.raw("asset_extracts"))
    return stored.versions()


def continue_asset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of two jobs on one stored history: extracts up to the end of August, then all later ones."""
    run = Run(spark, data_dir, "continue-history")
    extracts, path = run.raw("asset_extracts"), run.path("snapshots/snp_turbine_assets")
    RegisterHistory(spark, path).apply(extracts.where(F.col("extracted_at") <= F.lit(FIRST_JOB_UNTIL)))
    stored = RegisterHistory(spark, path)
    stored.apply(extracts)
    return stored.log()


def history_schema() -> T.StructType:
    return T.StructType(ASSET_SCHEMA.fields + [
        T.StructField("scd_id", T.StringType()), T.StructField("updated_at", T.TimestampType()),
        T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType())])


def asset_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history of register attributes from the dated extracts, applied in order and stored."""
    run = Run(spark, data_dir, "asset-history")
    return snapshot_register(run, run.path("snapshots/snp_turbine_assets"))


def register_history(run: Run) -> DataFrame:
    return history.history_from_extracts(run.raw("asset_extracts"))


def asset_register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of tracked register changes: old and new values and when each was seen."""
    return history.register_changes(register_history(Run(spark, data_dir, "register-changes")))


def _versioned(run: Run) -> DataFrame:
    # The other fact columns follow from these four, so they are computed behind the join's shuffle.
    readings = run.staged(BACKFILL_LOOKBACK_DAYS).select("turbine_id", "measurement_at", "wind_speed_ms", "power_output_kw")
    joined = history.join_as_of(readings, register_history(run))
    version = tuple(c for c in joined.columns if c not in readings.columns)
    return facts.fact_v2(cleaning.performance(cleaning.with_key(joined), carry=version), carry=version)


def readings_with_asset_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact reading with the register version valid at its measurement time."""
    return _versioned(Run(spark, data_dir, "as-of"))


def kpis_by_location_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three metrics per site (as registered at reading time) and UTC day."""
    out = metrics.metrics(_versioned(Run(spark, data_dir, "kpis-location")), by=["location"], grain="day")
    return out.select("location", "metric_date", *metrics.METRIC_COLUMNS)


def power_gap_by_model_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measured against theoretical power per registered model and UTC month."""
    rv = _versioned(Run(spark, data_dir, "power-gap-model"))
    out = metrics.power_gap(rv, [F.col("model"), F.trunc(F.to_date("measurement_at"), "month").alias("month_start")])
    return out.select("model", "month_start", "readings", "actual_power_kw", "theoretical_power", "power_gap",
                      "power_ratio")


def power_curve(rows: DataFrame, model: str = "model", wind: str = "wind_speed_ms",
                power: str = "power_output_kw") -> DataFrame:
    """Empirical power curve: mean power per model and whole-m/s wind bin."""
    usable = rows.where(F.col(model).isNotNull() & F.col(wind).isNotNull() & nan_to_null(power).isNotNull())
    return usable.groupBy(F.col(model), F.floor(F.col(wind)).cast("long").alias("wind_bin")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg(F.col(power)).alias("expected_power_kw"))


def learned_power_curve_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a step power curve per model from readings attributed to their version."""
    run = Run(spark, data_dir, "power-curve")
    path = run.path("marts/power_curve_by_model")
    store.replace_table(power_curve(_versioned(run)), path)
    return spark.read.parquet(path)


def underperforming_turbine_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each turbine-day's measured power against the learned curve of its model.

    Readings with a model, wind and power are summed once by turbine, day,
    model and wind bin. The curve and the comparison both come from that
    small table, so no reading is shuffled by model.
    """
    rv = _versioned(Run(spark, data_dir, "underperformance"))
    usable = rv.where(F.col("model").isNotNull() & F.col("wind_speed_ms").isNotNull()
                      & nan_to_null("power_output_kw").isNotNull())
    bins = usable.groupBy("turbine_id", F.to_date("measurement_at").alias("metric_date"), "model",
                          F.floor("wind_speed_ms").cast("long").alias("wind_bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("power_output_kw").alias("kw"))
    curve = bins.groupBy("model", "wind_bin").agg((F.sum("kw") / F.sum("n")).alias("expected"))
    daily = bins.join(curve, ["model", "wind_bin"]).groupBy("turbine_id", "metric_date").agg(
        F.sum("n").alias("scored"), F.sum("kw").alias("actual_kw"), F.sum(F.col("n") * F.col("expected")).alias("expected_kw"))
    return daily.withColumn("performance_ratio", F.try_divide("actual_kw", F.nullif("expected_kw", F.lit(0.0))))


def readings_with_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged readings joined to every matching staged register row (left join, fan-out kept)."""
    run = Run(spark, data_dir, "with-assets")
    return history.with_assets(run.staged(LOOKBACK_DAYS).select(*STAGED_TELEMETRY_COLUMNS), run.staged_assets())

