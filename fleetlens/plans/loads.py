"""Raw loads: gateway CSV lines, the asset register and the status-code lookup."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.plans.common import Run
from fleetlens.sources import landing, store
from fleetlens.sources.tables import CODE_SCHEMA

LOG = logging.getLogger("fleetlens.loads")

# ---------------------------------------------------------------- DuckDB statements of the results

_PARSED_CTE = r"""b AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS body FROM landing_lines),
sp AS (
  SELECT *, list_transform(string_split(body, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS f FROM b),
ty AS (
  SELECT *,
    CASE WHEN len(f) = 7 AND regexp_matches(f[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
         THEN TRY_CAST(f[1] AS TIMESTAMP) END AS ts
  FROM sp),
st AS (
  SELECT *,
    CASE WHEN body = '' OR body = 'timestamp,turbine_id,wind_speed_ms,rpm,power_output_kw_,temperature_c,vibration_index'
         THEN 'skip'
         WHEN len(f) <> 7 THEN 'field_count'
         WHEN ts IS NULL THEN 'bad_timestamp'
         WHEN NOT (list_bool_and(list_transform(f[3:7], lambda x: x = '' OR regexp_matches(x, '^[+-]?[0-9]+(\.[0-9]+)?$'))))
         THEN 'bad_number'
         ELSE 'ok' END AS status
  FROM ty)"""

LOAD_TELEMETRY_FILES_SQL = f"""WITH {_PARSED_CTE}
SELECT file_name, line_no, ts AS "timestamp", NULLIF(f[2], '') AS turbine_id,
       CAST(NULLIF(f[3], '') AS DOUBLE) AS wind_speed_ms, CAST(NULLIF(f[4], '') AS DOUBLE) AS rpm,
       CAST(NULLIF(f[5], '') AS DOUBLE) AS power_output_kw_, CAST(NULLIF(f[6], '') AS DOUBLE) AS temperature_c,
       CAST(NULLIF(f[7], '') AS DOUBLE) AS vibration_index
FROM st WHERE status = 'ok'"""

QUARANTINE_MALFORMED_LINES_SQL = f"""WITH {_PARSED_CTE}
SELECT file_name, line_no, line, status AS reason FROM st WHERE status NOT IN ('ok', 'skip')"""

_NUMBER = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"
_US_TIME = "'^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$'"
RELOAD_QUARANTINED_LINES_SQL = f"""WITH {_PARSED_CTE},
q AS (SELECT file_name, line_no, len(f) = 8 AND f[8] = '' AS extra, f[1:7] AS g FROM st
      WHERE status NOT IN ('ok', 'skip') AND (len(f) = 7 OR len(f) = 8 AND f[8] = '')),
r AS (SELECT *, regexp_matches(g[1], {_US_TIME}) AS us,
             list_transform(g[3:7], lambda x: CASE WHEN regexp_matches(x, {_NUMBER}) THEN CAST(x AS DOUBLE) END) AS v,
             len(list_filter(g[3:7], lambda x: x <> '' AND NOT regexp_matches(x, {_NUMBER}))) > 0 AS bad FROM q),
t AS (SELECT *, CASE WHEN us THEN try_strptime(g[1], '%m/%d/%Y %H:%M')
                     WHEN regexp_matches(g[1], '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?$')
                     THEN TRY_CAST(g[1] AS TIMESTAMP) END AS ts FROM r)
SELECT file_name, line_no, ts AS "timestamp", NULLIF(g[2], '') AS turbine_id, v[1] AS wind_speed_ms, v[2] AS rpm,
       v[3] AS power_output_kw_, v[4] AS temperature_c, v[5] AS vibration_index,
       list_filter([CASE WHEN bad THEN 'bad_number' END, CASE WHEN extra THEN 'extra_field' END,
                    CASE WHEN us THEN 'time_format' END], lambda x: x IS NOT NULL) AS repairs
FROM t WHERE ts IS NOT NULL"""

LOAD_ASSET_REGISTER_SQL = """
SELECT turbine_id, model, location, installation_date AT TIME ZONE 'UTC' AS installation_date,
       CAST(capacity_kw AS BIGINT) AS capacity_kw
FROM turbine_assets"""

LOAD_CODE_LOOKUP_SQL = """
SELECT CAST(code AS VARCHAR) AS code, CAST(severity AS VARCHAR) AS severity,
       CAST(description AS VARCHAR) AS description, CAST(action_required AS VARCHAR) AS action_required
FROM turbine_codes"""

# ---------------------------------------------------------------- jobs


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a namespace folder (and parents) if it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def load_landing(run: Run) -> dict:
    """Parse the landing lines; replace the raw telemetry table and its quarantine.

    Returns the stored paths with the loaded and rejected line counts.
    """
    raw_ns = run.path("raw")
    ensure_folder(run.spark, raw_ns)
    # Parsed once and kept (spilling to disk if needed) for both outputs: a
    # filter on the parse status would otherwise be pushed below the parse
    # and repeat the split for every field it reads.
    parsed = landing.parse_lines(run.raw("landing_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        telemetry_path, quarantine_path = f"{raw_ns}/turbine_telemetry", f"{raw_ns}/turbine_telemetry_quarantine"
        loaded = store.replace_table(landing.loaded_rows(parsed), telemetry_path)
        rejected = store.replace_table(landing.quarantined_rows(parsed), quarantine_path)
    finally:
        parsed.unpersist()
    LOG.info("loaded %d telemetry lines into %s; quarantined %d in %s", loaded, telemetry_path, rejected,
             quarantine_path)
    return {"telemetry": telemetry_path, "quarantine": quarantine_path, "loaded": loaded, "rejected": rejected}


def load_telemetry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw telemetry from gateway CSV lines; malformed lines go to the quarantine."""
    result = load_landing(Run(spark, data_dir, "load-telemetry"))
    return spark.read.parquet(result["telemetry"])


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines that cannot be parsed, unchanged, with the first failing rule."""
    result = load_landing(Run(spark, data_dir, "quarantine"))
    return spark.read.parquet(result["quarantine"])


def reload_repaired(spark: SparkSession, telemetry: str, quarantine: str) -> DataFrame:
    """Move repairable lines from the stored quarantine to the stored telemetry; returns the stored log of all repairs.

    The log is written first, and both tables follow from it by file and
    line. So a run that dies is completed by the next one, and a repeated run
    adds nothing. The lines that stay are stored beside the quarantine before
    they replace it.
    """
    log, left, place = f"{telemetry}_repairs", f"{quarantine}_left", ["file_name", "line_no"]
    if not store.table_exists(spark, quarantine) and store.table_exists(spark, left):
        store.replace_table(spark.read.parquet(left), quarantine)
    held = spark.read.parquet(quarantine)
    repaired = landing.repaired_rows(held)
    if store.table_exists(spark, log):
        repaired = repaired.join(spark.read.parquet(log).select(place), place, "left_anti")
    repaired.write.mode("append").parquet(log)
    repairs = spark.read.parquet(log)
    loaded = spark.read.parquet(telemetry)
    repairs.join(loaded.select(place), place, "left_anti").select(loaded.columns).write.mode("append").parquet(telemetry)
    store.replace_table(held.join(repairs.select(place), place, "left_anti").select(held.columns), left)
    rest = store.replace_table(spark.read.parquet(left), quarantine)
    LOG.info("%d lines stay in %s", rest, quarantine)
    return repairs


def reload_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined gateway lines whose meaning is clear, repaired and loaded, each with the repairs it needed."""
    result = load_landing(Run(spark, data_dir, "reload"))
    return reload_repaired(spark, result["telemetry"], result["quarantine"])


def widen_integers(df: DataFrame) -> DataFrame:
    """Cast 8-, 16- and 32-bit integer columns to 64 bits."""
    small = (T.ByteType, T.ShortType, T.IntegerType)
    return df.select([F.col(f.name).cast(T.LongType()).alias(f.name) if isinstance(f.dataType, small)
                      else F.col(f.name) for f in df.schema.fields])


def load_asset_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw register as delivered, integers widened, replacing the raw assets table."""
    run = Run(spark, data_dir, "load-assets")
    ensure_folder(spark, run.path("raw"))
    df = widen_integers(spark.read.parquet(f"{data_dir}/turbine_assets.parquet"))
    path = run.path("raw/turbine_assets")
    rows = store.replace_table(df, path)
    LOG.info("loaded %d register rows into %s", rows, path)
    return spark.read.parquet(path)


def load_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status-code lookup with every column as text, stored under its name."""
    run = Run(spark, data_dir, "load-codes")
    df = spark.read.parquet(f"{data_dir}/turbine_codes.parquet")
    df = df.select([F.col(f.name).cast("string").alias(f.name) for f in CODE_SCHEMA.fields])
    return store.publish(df, "turbine_codes", kind="table", path=run.path("seeds/turbine_codes"))
