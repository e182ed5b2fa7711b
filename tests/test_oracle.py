"""Every batch job against the DuckDB statement of its result, on the smallest scale and the odd tables."""

import pytest

from helpers import assert_same_rows, data_dir, rows_of_spark, rows_of_sql
from fleetlens.plans import  history, loads, marts


def test_fact_columns_follow_contract(spark):
    df = marts.build_fact_v2(spark, data_dir("sf0.001"))
    assert df.columns == ["telemetry_key", "turbine_id", "measurement_at", "wind_speed_ms", "power_output_kw",
                          "power_output_mw", "theoretical_power_mw", "power_corrected_mw"]
