"""Shared DuckDB SQL fragments for the statements that state what each job returns.

Each job module keeps the SQL that states its result as a top-level
constant beside the job. These helpers hold the common table expressions
they start from: staged telemetry, staged assets and the fact rows. The SQL
runs over views named after the raw tables. Timestamps are converted to
naive UTC values and the MW rounding goes through decimals, because DuckDB
rounds the binary double while Spark rounds its shortest decimal text.
"""

from __future__ import annotations

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
KEY_NULL = "'_dbt_utils_surrogate_key_null_'"


def trim_sql(expr: str) -> str:
    return f"trim({expr}, {WS})"


def ts_text_sql(expr: str) -> str:
    us = f"(((epoch_us({expr}) % 1000000) + 1000000) % 1000000)"
    return (f"(strftime({expr} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || "
            f"CASE WHEN {us} <> 0 THEN '.' || rtrim(lpad(CAST({us} AS VARCHAR), 6, '0'), '0') ELSE '' END || '+00')")


def key_sql(id_expr: str, ts_expr: str) -> str:
    return f"md5(coalesce({id_expr}, {KEY_NULL}) || '-' || coalesce({ts_text_sql(ts_expr)}, {KEY_NULL}))"


def round2_sql(expr: str) -> str:
    return (f"(CASE WHEN isnan({expr}) THEN {expr} "
            f"ELSE CAST(round(CAST({expr} AS DECIMAL(38, 9)), 2) AS DOUBLE) END)")


def cleaned_select_sql(as_of: str, days: int, extra: str = "", where_extra: str = "",
                       cutoff: str | None = None) -> str:
    """SELECT list and filter of the staging rules on turbine_readings."""
    cutoff = cutoff or f"TIMESTAMPTZ '{as_of}+00' - INTERVAL {days} DAY"
    return f"""
    SELECT {key_sql(trim_sql('turbine_id'), '"timestamp"')} AS telemetry_key,
           "timestamp" AT TIME ZONE 'UTC' AS measurement_at,
           {trim_sql('turbine_id')} AS turbine_id,
           wind_speed_ms,
           NULLIF(rpm, -999) AS rpm,
           power_output_kw_ AS power_output_kw,
           temperature_c,
           vibration_index{extra}
    FROM turbine_readings
    WHERE "timestamp" >= {cutoff}
      AND temperature_c <= 100
      AND vibration_index BETWEEN 0 AND 5{where_extra}"""


def staged_cte(name: str, as_of: str = "2026-10-30 00:00:00", days: int = 7, where_extra: str = "") -> str:
    return f"{name} AS (SELECT DISTINCT * FROM ({cleaned_select_sql(as_of, days, where_extra=where_extra)}))"


ARRIVAL = ",\n           received_at AT TIME ZONE 'UTC' AS received_at"


def cleaned_cte(name: str, as_of: str = "2026-10-30 00:00:00", days: int = 7, where_extra: str = "",
                cutoff: str | None = None) -> str:
    """Cleaned rows keeping their arrival time, before any deduplication."""
    return f"{name} AS ({cleaned_select_sql(as_of, days, ARRIVAL, where_extra, cutoff)})"


def fact_cte(name: str, staged: str, extra: str = "") -> str:
    mw = round2_sql("power_output_kw / 1000.0")
    theo = round2_sql("pow(wind_speed_ms, 3) * 0.5")
    return f"""{name} AS (
    SELECT telemetry_key, turbine_id, measurement_at, wind_speed_ms, power_output_kw,
           {mw} AS power_output_mw,
           {theo} AS theoretical_power_mw,
           {mw} * 0.98 AS power_corrected_mw{extra}
    FROM {staged})"""


def performance_cte(name: str, staged: str) -> str:
    theo = round2_sql("pow(wind_speed_ms, 3) * 0.5")
    return f"""{name} AS (
    SELECT telemetry_key, turbine_id, measurement_at, wind_speed_ms, power_output_kw,
           {theo} AS theoretical_power_mw
    FROM {staged})"""


def staged_assets_cte(name: str = "a") -> str:
    tid = trim_sql("turbine_id")
    return f"""{name} AS (
    SELECT DISTINCT md5(coalesce({tid}, {KEY_NULL})) AS turbine_key,
           {tid} AS turbine_id, model, location,
           CAST(installation_date AT TIME ZONE 'UTC' AS DATE) AS installation_date,
           NULLIF(capacity_kw, 0) AS capacity_kw
    FROM turbine_assets)"""


def nan_null(expr: str) -> str:
    return f"(CASE WHEN isnan({expr}) THEN NULL ELSE {expr} END)"


# Full-history fact F: staged with a 92-day lookback, then the version 2 fact.
FACT_CTES = staged_cte("s92", days=92) + ",\n" + fact_cte("f", "s92")
# Staged telemetry S with the 7-day lookback.
STAGED_CTES = staged_cte("s", days=7)
