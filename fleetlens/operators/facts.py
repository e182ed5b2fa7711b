"""Fact tables and their column contracts.

Version 2 is the default fact; version 1 is kept for old consumers and warns
on use. A contract is checked by name and type before anything is written:
``DataFrame.to(schema)`` would silently cast or drop columns, so the check
compares the schemas itself and then selects the contract order.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import corrected_power, kw_to_mw, theoretical_power
from fleetlens.operators.cleaning import performance, telemetry_key

FACT_V1_FIELDS = [
    ("telemetry_key", T.StringType()),
    ("turbine_id", T.StringType()),
    ("measurement_at", T.TimestampType()),
    ("wind_speed_ms", T.DoubleType()),
    ("power_output_kw", T.DoubleType()),
    ("power_output_mw", T.DoubleType()),
    ("theoretical_power_mw", T.DoubleType()),
]
FACT_V1_SCHEMA = T.StructType([T.StructField(n, t) for n, t in FACT_V1_FIELDS])
FACT_V2_SCHEMA = T.StructType(FACT_V1_SCHEMA.fields + [T.StructField("power_corrected_mw", T.DoubleType())])
FACT_V1_COLUMNS = FACT_V1_SCHEMA.fieldNames()
FACT_V2_COLUMNS = FACT_V2_SCHEMA.fieldNames()

# Values of a reading that no fact holds; messages that differ in them are no copies of each other.
OTHER_VALUES = ("rpm", "temperature_c", "vibration_index")

DEFAULT_FACT_VERSION = 2
V1_DEPRECATION_DATE = "2026-03-22"
CORRECTION_FACTOR = 0.98


class ContractError(ValueError):
    """A DataFrame does not match a declared column contract."""


def enforce_contract(df: DataFrame, schema: T.StructType, ignore: tuple[str, ...] = ("metric_day",)) -> DataFrame:
    """Fail on a missing, extra or mistyped column; return contract order.

    Columns match by name, so any input order passes. Nullability and the
    day partition column are ignored. Only the schema is inspected, so no
    Spark job runs.
    """
    have = {f.name: f.dataType for f in df.schema.fields if f.name not in ignore}
    want = {f.name: f.dataType for f in schema.fields}
    missing = [n for n in want if n not in have]
    if missing:
        raise ContractError(f"contract column missing: {', '.join(missing)}")
    extra = [n for n in have if n not in want]
    if extra:
        raise ContractError(f"column not in contract: {', '.join(extra)}")
    wrong = [f"{n} is {have[n].simpleString()}, contract says {t.simpleString()}"
             for n, t in want.items() if have[n] != t]
    if wrong:
        raise ContractError("mistyped column: " + "; ".join(wrong))
    return df.select(*schema.fieldNames())


def derived_columns() -> dict[str, Column]:
    """Columns of staged and fact tables that follow from others, so a shuffle need not carry them."""
    return {"telemetry_key": telemetry_key(), "theoretical_power_mw": theoretical_power("wind_speed_ms"),
            "power_output_mw": kw_to_mw("power_output_kw"), "power_corrected_mw": corrected_power("power_output_kw", CORRECTION_FACTOR)}


def fact_v1(perf: DataFrame, warn: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Deprecated fact shape: performance plus measured power in MW, then the ``carry`` columns."""
    if warn:
        warnings.warn(f"fact version 1 is deprecated from {V1_DEPRECATION_DATE}; use version 2",
                      DeprecationWarning, stacklevel=2)
    return perf.withColumn("power_output_mw", kw_to_mw("power_output_kw")).select(*FACT_V1_COLUMNS, *carry)


def fact_v2(perf: DataFrame, factor: float = CORRECTION_FACTOR, carry: tuple[str, ...] = ()) -> DataFrame:
    """Default fact: version 1 plus corrected power (rounded MW times factor).

    ``carry`` appends extra columns of the input at the end.
    """
    return perf.select(
        "telemetry_key", "turbine_id", "measurement_at", "wind_speed_ms", "power_output_kw",
        kw_to_mw("power_output_kw").alias("power_output_mw"),
        "theoretical_power_mw",
        corrected_power("power_output_kw", factor).alias("power_corrected_mw"),
        *carry,
    )


def fact(perf: DataFrame, version: int | None = None) -> DataFrame:
    """Serve either fact shape; version 2 unless asked otherwise."""
    version = DEFAULT_FACT_VERSION if version is None else version
    if version == 1:
        return enforce_contract(fact_v1(perf), FACT_V1_SCHEMA)
    if version == 2:
        return enforce_contract(fact_v2(perf), FACT_V2_SCHEMA)
    raise ValueError(f"unknown fact version {version}")


def fact_messages(cleaned: DataFrame, version: int = DEFAULT_FACT_VERSION) -> DataFrame:
    """Fact rows of cleaned readings that may still repeat, with the values that tell copies apart."""
    perf = performance(cleaned, carry=OTHER_VALUES)
    return fact_v1(perf, warn=False, carry=OTHER_VALUES) if version == 1 else fact_v2(perf, carry=OTHER_VALUES)


def each_message_once(messages: DataFrame) -> DataFrame:
    """``fact_messages`` laid out by day without exact copies, as plain fact rows.

    Copies agree in day, id and time, so the shuffle of the layout has
    already brought them together.
    """
    return messages.distinct().drop(*OTHER_VALUES)


def contract_for(version: int) -> T.StructType:
    return FACT_V1_SCHEMA if version == 1 else FACT_V2_SCHEMA


def with_day(df: DataFrame, ts: str = "measurement_at", name: str = "metric_day") -> DataFrame:
    """Add the UTC day used as the partition column of stored facts."""
    return df.withColumn(name, F.to_date(F.col(ts)))
