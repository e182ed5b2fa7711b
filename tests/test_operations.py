"""Outages, energy and the certified fact on hand-worked rows, and checks on freshly built gateway tables."""

from datetime import date

from helpers import data_dir
from fleetlens.plans import fleet, history, nightly


def test_gateway_report_sees_a_fault_in_a_file(spark, tmp_path):
    """One more line without rotor speed raises one check by one; a malformed line moves none."""
    source = data_dir("sf0.001")
    # Made-up gateway lines.
    extra = [("new.csv", 1, "2026-10-29 00:00:00,T-9999999,5.0,-999,100.0,20.0,1.0"), ("new.csv", 2, "not a reading")]
    lines = spark.read.parquet(f"{source}/landing_lines.parquet")
    lines.unionByName(spark.createDataFrame(extra, lines.schema)).write.parquet(str(tmp_path / "landing_lines.parquet"))
    spark.read.parquet(f"{source}/turbine_assets.parquet").write.parquet(str(tmp_path / "turbine_assets.parquet"))
    before, after = ({r.check_name: r for r in nightly.gateway_build_report(spark, str(d)).collect()} for d in (source, tmp_path))
    name = "staged_telemetry.rpm.not_null"
    assert len(before) == len(after) == 29
    assert after[name].failures == before[name].failures + 1
    assert after[name].rows_checked == before[name].rows_checked + 1


def test_columns_of_daily_cards(spark):
    d = data_dir("sf0.001")
    assert dict(fleet.turbine_health_daily(spark, d).dtypes) == {
        "turbine_id": "string", "metric_date": "date", "telemetry_count": "bigint", "total_power_mw": "double",
        "power_anomalies": "bigint", "vibration_anomalies": "bigint", "critical_readings": "bigint"}
    assert dict(history.underperforming_turbine_days(spark, d).dtypes) == {
        "turbine_id": "string", "metric_date": "date", "scored": "bigint", "actual_kw": "double",
        "expected_kw": "double", "performance_ratio": "double"}
