"""Composed jobs checked against the jobs they combine."""

from pyspark.sql import functions as F

from helpers import data_dir
from fleetlens.plans import fleet, history, marts, status


def test_health_card_adds_up(spark):
    d = data_dir("odd")
    card = fleet.turbine_health_daily(spark, d)
    totals = card.agg(F.sum("telemetry_count"), F.sum("power_anomalies"), F.sum("critical_readings")).first()
    # The card lists the days on which a known turbine has fact rows.
    days = card.select("turbine_id", "metric_date")
    on_days = lambda df: df.withColumn("metric_date", F.to_date("measurement_at")).join(days, ["turbine_id", "metric_date"], "left_semi").count()
    assert totals[0] == marts.build_fact_v2(spark, d).where("turbine_id is not null").count()
    assert totals[1] == on_days(marts.power_zscore_anomalies(spark, d))
    assert totals[2] == on_days(status.classify_reading_status(spark, d).where(F.col("severity") == "Critical"))
    assert card.groupBy("turbine_id", "metric_date").count().where("count > 1").count() == 0


def test_underperformance_uses_the_learned_curve(spark):
    d = data_dir("odd")
    days = history.underperforming_turbine_days(spark, d)
    assert days.count() > 0
    # Over the whole fleet, what the curve expects is what was measured.
    actual, expected = days.agg(F.sum("actual_kw"), F.sum("expected_kw")).first()
    assert abs(actual - expected) < 1e-6 * abs(actual)
    usable = history.readings_with_asset_version(spark, d).where(
        F.col("model").isNotNull() & F.col("wind_speed_ms").isNotNull() & F.col("power_output_kw").isNotNull()
        & ~F.isnan("power_output_kw")).count()
    assert days.agg(F.sum("scored")).first()[0] == usable
