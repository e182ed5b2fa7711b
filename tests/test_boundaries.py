"""Hand-written boundary rows through staging, facts, metrics and checks.

All readings, turbines and assets here are made up for the test.
"""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import anomalies, cleaning, facts, metrics
from fleetlens.sources.tables import ASSET_SCHEMA, READINGS_SCHEMA

UTC = timezone.utc
AS_OF = datetime(2024, 3, 10, tzinfo=UTC)
RX = datetime(2024, 3, 10, tzinfo=UTC)


def ts(text):
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


READINGS = [
    (ts("2024-03-03 00:00:00"), "A", 4.0, 240.0, 100.0, 100.0, 5.0, RX),
    (ts("2024-03-02 23:59:59"), "A", 4.0, 240.0, 100.0, 40.0, 1.0, RX),
    (ts("2024-03-04 10:00:00"), " A ", 8.0, -999.0, 1234.0, 40.0, 0.0, RX),
    (ts("2024-03-04 10:00:00"), "A", 8.0, None, 1234.0, 40.0, 0.0, RX),
    (ts("2024-03-04 11:00:00"), "A", 8.0, 480.0, 900.0, 550.0, 1.0, RX),
    (ts("2024-03-04 12:00:00"), "A", 8.0, 480.0, 900.0, None, None, RX),
    (ts("2024-03-04 13:00:00"), "A", 8.0, 480.0, 900.0, 40.0, 5.01, RX),
    (ts("2024-03-06 09:00:00"), "B", 1.5, 90.0, 20.0, 30.0, 1.0, RX),
    (ts("2024-03-06 09:10:00"), "B", 6.0, 360.0, 2600.0, -5.0, 1.0, RX),
    (ts("2024-03-06 09:20:00"), "C", 5.0, 300.0, None, 30.0, 1.0, RX),
    (ts("2024-03-09 06:00:00"), "Z", 7.0, 420.0, 500.0, 30.0, 1.0, RX),
]
ASSETS = [
    ("A", "M1", "North", ts("2020-01-01 09:00:00"), 2000),
    ("A", "M1", "North", ts("2020-01-01 09:00:00"), 2000),
    ("B", "M2", "South", ts("2020-01-02 09:00:00"), 2000),
    ("B", "M2", "South", ts("2020-02-01 09:00:00"), 3000),
    ("C", "M3", "East", ts("2020-01-03 09:00:00"), 0),
]


@pytest.fixture(scope="module")
def staged(spark):
    raw = spark.createDataFrame(READINGS, READINGS_SCHEMA)
    return cleaning.stage_telemetry(raw, AS_OF, 7).cache()


@pytest.fixture(scope="module")
def assets(spark):
    return cleaning.stage_assets(spark.createDataFrame(ASSETS, ASSET_SCHEMA)).cache()


def test_staging_keeps_inclusive_bounds_and_collapses_repeats(staged):
    rows = staged.orderBy("measurement_at").collect()
    assert len(rows) == 6
    first = rows[0]
    assert first.telemetry_key == "cd76c08f1ca69023d09d683a00ea2a16"
    trimmed = [r for r in rows if r.measurement_at == datetime(2024, 3, 4, 10, 0)]
    assert len(trimmed) == 1 and trimmed[0].turbine_id == "A" and trimmed[0].rpm is None
    assert any(r.temperature_c == -5.0 for r in rows)


def test_staged_assets(assets):
    assert assets.count() == 4
    assert assets.where(F.col("turbine_id") == "C").first().capacity_kw is None


def test_fact_values(staged):
    fact = facts.fact(cleaning.performance(staged), version=2)
    got = {(r.turbine_id, str(r.measurement_at)): (r.theoretical_power_mw, r.power_output_mw, r.power_corrected_mw)
           for r in fact.collect()}
    assert got[("A", "2024-03-03 00:00:00")] == (32.0, 0.1, pytest.approx(0.098))
    assert got[("A", "2024-03-04 10:00:00")] == (256.0, 1.23, pytest.approx(1.2054))
    assert got[("B", "2024-03-06 09:00:00")] == (1.69, 0.02, pytest.approx(0.0196))
    assert got[("B", "2024-03-06 09:10:00")] == (108.0, 2.6, pytest.approx(2.548))
    assert got[("C", "2024-03-06 09:20:00")] == (62.5, None, None)
    assert got[("Z", "2024-03-09 06:00:00")] == (171.5, 0.5, pytest.approx(0.49))


def test_fleet_metrics_divide_after_aggregation(staged):
    fact = facts.fact(cleaning.performance(staged))
    row = metrics.metrics(fact).first()
    assert row.total_power_mw == pytest.approx(4.361)
    assert row.telemetry_count == 6
    assert row.average_power_per_turbine == pytest.approx(0.72683, abs=1e-5)


def test_threshold_counts(staged):
    out = {r.turbine_id: tuple(r[1:]) for r in metrics.threshold_counts(cleaning.performance(staged)).collect()}
    assert out == {"A": (2, 1, 1, 0), "B": (1, 1, 1, 1), "C": (0, 0, 0, 0), "Z": (1, 1, 0, 0)}


@pytest.mark.parametrize("ones,expect", [(10, 1), (9, 0)])
def test_zscore_threshold(spark, ones, expect):
    rows = [("T", float(v)) for v in [1.0] * ones + [2.0]]
    df = spark.createDataFrame(rows, "turbine_id string, power_output_mw double")
    out = anomalies.zscore_outliers(df).collect()
    assert len(out) == expect
    if expect:
        assert out[0].z_score == pytest.approx(3.015, abs=1e-3)


def test_zscore_degenerate_groups(spark):
    rows = [("K", 1.0), ("K", 1.0), ("K", 1.0), ("O", 5.0), ("N", float("nan")), ("N", 1.0), ("N", 2.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "turbine_id string, power_output_mw double")
    assert anomalies.zscore_outliers(df).count() == 0
