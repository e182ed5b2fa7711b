"""Status classification of raw readings against the code lookup.

The caller supplies ordered rules; the first rule that holds gives the code.
Comparisons run on values with NaN turned into NULL, so a comparison with a
missing value never holds (Spark would otherwise order NaN above every
number). Severity and action come from the code lookup, a fixed table of a
handful of rows, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import is_missing, nan_to_null

MEASUREMENT_COLUMNS = ["wind_speed_ms", "rpm", "power_output_kw_", "temperature_c", "vibration_index"]


def default_rules() -> list[tuple[str, Column]]:
    """The turbine status rules, first match wins.

    GN-22 generator overheating (temperature above 100 C), VB-21 vibration
    far outside the norm (above 5), GB-12 hot gearbox (above 80 C), VB-11
    elevated vibration (above 3), CA-02 a missing or unreadable sensor
    value, WN-01 wind below the 3 m/s cut-in, OK-00 otherwise.
    """
    t = nan_to_null("temperature_c")
    v = nan_to_null("vibration_index")
    w = nan_to_null("wind_speed_ms")
    missing = F.lit(False)
    for c in MEASUREMENT_COLUMNS:
        missing = missing | is_missing(c)
    return [
        ("GN-22", t > F.lit(100)),
        ("VB-21", v > F.lit(5)),
        ("GB-12", t > F.lit(80)),
        ("VB-11", v > F.lit(3)),
        ("CA-02", missing),
        ("WN-01", w < F.lit(3)),
    ]


DEFAULT_CODE = "OK-00"


def first_match(rules: Sequence[tuple[str, Column]], default: str = DEFAULT_CODE) -> Column:
    expr = None
    for code, cond in rules:
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) if expr is None else expr.when(
            F.coalesce(cond, F.lit(False)), F.lit(code))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def classify_status(readings: DataFrame, codes: DataFrame, rules: Sequence[tuple[str, Column]] | None = None,
                    default: str = DEFAULT_CODE) -> DataFrame:
    """Add ``code``, ``severity`` and ``action_required`` to each reading.

    ``codes`` is the small status lookup; it is broadcast, so the readings
    are never shuffled for this join.
    """
    coded = readings.withColumn("code", first_match(rules or default_rules(), default))
    lookup = F.broadcast(codes.select("code", "severity", "action_required"))
    return coded.join(lookup, "code", "left")
