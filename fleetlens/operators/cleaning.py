"""Staging: clean, key and deduplicate raw readings and the asset register.

Filters are applied to the raw columns before any projection so they reach
the Parquet scan as pushed filters. Deduplication is a ``distinct`` over all
output columns, which Spark plans as a partial hash aggregate: exact copies
collapse inside each task before the shuffle, so a message repeated many
times never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import null_if, surrogate_key, theoretical_power, trim_ws, utc_key_text

STAGED_TELEMETRY_COLUMNS = [
    "telemetry_key", "measurement_at", "turbine_id", "wind_speed_ms", "rpm",
    "power_output_kw", "temperature_c", "vibration_index",
]
STAGED_ASSET_COLUMNS = ["turbine_key", "turbine_id", "model", "location", "installation_date", "capacity_kw"]
PERFORMANCE_COLUMNS = [
    "telemetry_key", "turbine_id", "measurement_at", "wind_speed_ms", "power_output_kw", "theoretical_power_mw",
]

# Staging filters of the telemetry model: upper temperature bound (no lower
# bound) and the inclusive vibration band; rpm -999 means "no reading".
MAX_TEMPERATURE_C = 100.0
VIBRATION_BAND = (0.0, 5.0)
RPM_SENTINEL = -999.0


def lookback_cutoff(as_of: datetime, days: int) -> datetime:
    return as_of - timedelta(days=days)


def within(bounds: dict[str, tuple[float | None, float | None]]) -> Column:
    """Inclusive bounds per column (None leaves a side open); NULL fails the test."""
    cond = F.lit(True)
    for c, (lo, hi) in bounds.items():
        cond = cond & F.col(c).isNotNull()
        if lo is not None:
            cond = cond & (F.col(c) >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(c) <= F.lit(hi))
    return cond


def keep_within(df: DataFrame, bounds: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Keep rows whose columns lie inside inclusive bounds; a NULL drops the row."""
    return df.where(within(bounds))


def lookback(df: DataFrame, ts: str, as_of: datetime, days: int) -> DataFrame:
    """Keep rows at or after ``as_of - days``; no upper bound, so future-dated rows pass."""
    return df.where(F.col(ts) >= F.lit(lookback_cutoff(as_of, days)))


def null_sentinels(df: DataFrame, sentinels: dict[str, object]) -> DataFrame:
    """Turn sentinel values into NULL (rpm -999, capacity 0); rows stay."""
    return df.withColumns({c: null_if(c, v) for c, v in sentinels.items()})


def telemetry_filter(as_of: datetime, lookback_days: int,
                     max_temperature: float = MAX_TEMPERATURE_C,
                     vibration_band: tuple[float, float] = VIBRATION_BAND) -> Column:
    """Rows the staging model keeps. NULL in any tested column drops the row.

    The lookback has no upper bound, so future-dated rows pass.
    """
    return ((F.col("timestamp") >= F.lit(lookback_cutoff(as_of, lookback_days)))
            & within({"temperature_c": (None, max_temperature), "vibration_index": vibration_band}))


def telemetry_key(turbine_id: str | Column = "turbine_id", ts: str | Column = "measurement_at") -> Column:
    """Surrogate key of a reading: MD5 of the trimmed id and its UTC instant text."""
    return surrogate_key(turbine_id, utc_key_text(ts))


def with_key(cleaned: DataFrame) -> DataFrame:
    """Cleaned readings with their surrogate key in front."""
    return cleaned.select(telemetry_key(F.col("turbine_id"), F.col("measurement_at")).alias("telemetry_key"), "*")


def _cleaned(raw: DataFrame, as_of: datetime, lookback_days: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """Filter, rename and trim raw readings."""
    tid = trim_ws("turbine_id")
    return (raw.where(telemetry_filter(as_of, lookback_days))
            .select(
                F.col("timestamp").alias("measurement_at"),
                tid.alias("turbine_id"),
                F.col("wind_speed_ms"),
                null_if("rpm", RPM_SENTINEL).alias("rpm"),
                F.col("power_output_kw_").alias("power_output_kw"),
                F.col("temperature_c"),
                F.col("vibration_index"),
                *[F.col(c) for c in keep],
            ))


def clean_telemetry(raw: DataFrame, as_of: datetime, lookback_days: int = 7,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Filter, rename, trim and key raw readings, without deduplication.

    ``keep`` carries extra raw columns through (such as ``received_at`` for
    late-arrival handling).
    """
    return with_key(_cleaned(raw, as_of, lookback_days, keep))


def stage_telemetry(raw: DataFrame, as_of: datetime, lookback_days: int = 7) -> DataFrame:
    """Staged telemetry: cleaned rows with exact repeats removed.

    Rows sharing a key but differing in any value all stay; NaN equals NaN
    for the repeat test. The key follows from id and time, so it is added
    behind the shuffle instead of being carried through it.
    """
    return with_key(_cleaned(raw, as_of, lookback_days).distinct())


def stage_assets(raw_assets: DataFrame) -> DataFrame:
    """Staged register: trimmed id, its key, UTC install date, capacity 0 as NULL.

    Exact repeats over the six output columns are removed; an id registered
    twice with different attributes keeps both rows.
    """
    tid = trim_ws("turbine_id")
    return (raw_assets.select(
        surrogate_key(tid).alias("turbine_key"),
        tid.alias("turbine_id"),
        F.col("model"),
        F.col("location"),
        F.to_date(F.col("installation_date")).alias("installation_date"),
        null_if("capacity_kw", 0).alias("capacity_kw"),
    ).distinct())


def performance(staged: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Performance shape: key, id, time, wind, power and theoretical power.

    ``carry`` appends extra columns (such as an arrival time) at the end.
    """
    return staged.select(
        "telemetry_key", "turbine_id", "measurement_at", "wind_speed_ms", "power_output_kw",
        theoretical_power("wind_speed_ms").alias("theoretical_power_mw"), *carry,
    )
