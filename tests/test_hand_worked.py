"""Small hand-worked cases at the edges of single rules."""

from datetime import datetime, timezone

from fleetlens.plans import fleet

READING = ("timestamp timestamp, turbine_id string, wind_speed_ms double, rpm double, power_output_kw_ double, "
           "temperature_c double, vibration_index double, received_at timestamp")


def readings(spark, folder, rows):
    rows = [(at, turbine, 5.0, 1.0, 1.0, 20.0, 1.0, at) for turbine, at in rows]
    spark.createDataFrame(rows, READING).write.parquet(f"{folder}/turbine_readings.parquet")


def test_a_blank_turbine_id_counts_as_one(spark, tmp_path):
    at = datetime(2026, 8, 1, 12, tzinfo=timezone.utc)
    readings(spark, tmp_path, [("a", at), ("b", at), (" ", at), (None, at)])
    assert [tuple(r)[1:] for r in fleet.approx_reporting_turbines_by_day(spark, str(tmp_path)).collect()] == [(3, 4)]
