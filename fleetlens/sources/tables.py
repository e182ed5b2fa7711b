"""Schemas and readers for the raw turbine tables.

Raw tables are Parquet. Reading through ``spark.read.parquet`` lets Catalyst
prune columns and push filters into the scan; nothing here collects rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Raw telemetry as the gateway feed delivers it (feed column names kept,
# including the trailing underscore on power).
TELEMETRY_FIELDS = [
    ("timestamp", T.TimestampType()),
    ("turbine_id", T.StringType()),
    ("wind_speed_ms", T.DoubleType()),
    ("rpm", T.DoubleType()),
    ("power_output_kw_", T.DoubleType()),
    ("temperature_c", T.DoubleType()),
    ("vibration_index", T.DoubleType()),
]
TELEMETRY_SCHEMA = T.StructType([T.StructField(n, t) for n, t in TELEMETRY_FIELDS])
READINGS_SCHEMA = T.StructType(TELEMETRY_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())])

ASSET_SCHEMA = T.StructType([
    T.StructField("turbine_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("installation_date", T.TimestampType()),
    T.StructField("capacity_kw", T.LongType()),
])
EXTRACT_SCHEMA = T.StructType(ASSET_SCHEMA.fields + [T.StructField("extracted_at", T.TimestampType())])

CODE_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("action_required", T.StringType()),
])

LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "turbine_readings": READINGS_SCHEMA,
    "turbine_assets": ASSET_SCHEMA,
    "asset_extracts": EXTRACT_SCHEMA,
    "turbine_codes": CODE_SCHEMA,
    "landing_lines": LANDING_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table, cast to its declared schema.

    The cast is a no-op projection when the file already matches, and it
    turns a ``timestamp_ntz`` column into an instant, which watermarks need.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "turbine_readings")


def assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "turbine_assets")


def extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "asset_extracts")


def codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "turbine_codes")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")
