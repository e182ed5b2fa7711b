"""Windows answered from stored daily summaries, and lines that leave the quarantine."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

from helpers import data_dir
from fleetlens.plans import fleet, loads
from fleetlens.plans.common import Run
from fleetlens.sources import landing


def check_windows(facts, got):
    """Counts are exact and quantiles are values of the window within 1 % of their rank."""
    by_day = defaultdict(list)
    for turbine, at, power in facts:
        by_day[at.date()].append((turbine, power))
    for r in got:
        rows = [x for k in range(30) for x in by_day[r.metric_date - timedelta(days=k)]]
        values = sorted(p for _, p in rows if p is not None and not math.isnan(p))
        assert r.readings == len(rows)
        assert r.reporting_turbines == len({t for t, _ in rows if t is not None})
        for q, v in ((0.5, r.p50_kw), (0.95, r.p95_kw)):
            if not values:
                assert v is None
                continue
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert min(abs(i - math.ceil(q * len(values))) for i in ranks) <= 0.01 * len(values)


def test_profile_of_hand_made_readings(spark):
    start = datetime(2026, 8, 1, 12)
    rows = [("a", start, 5.0), ("a", start + timedelta(days=1), 7.0), ("", start, None), (None, start, float("nan")),
            ("b", start + timedelta(days=40), float("nan"))]
    fact = spark.createDataFrame(rows, "turbine_id string, measurement_at timestamp, power_output_kw double")
    got = fleet.profile_windows(fleet.summarize_days(fact), date(2026, 8, 1), date(2026, 9, 20)).collect()
    assert len(got) == 51
    check_windows(rows, got)


def test_profile_of_stored_readings(spark):
    for folder in ("sf0.001", "odd"):
        fact = Run(spark, data_dir(folder)).fact().select("turbine_id", "measurement_at", "power_output_kw").collect()
        got = fleet.rolling_fleet_profile(spark, data_dir(folder)).collect()
        assert len(got) == 90
        check_windows(fact, got)


def test_lines_are_repaired_once(spark, tmp_path):
    # Made-up gateway lines, some deliberately broken.
    lines = ["2026-08-01 00:00:00,a,1,2,3,4,5", "2026-08-01 00:00:00,a,1,2,3,4,5,\r", "08/31/2026 07:05,b,1,,ERR,4,5",
             "31/08/2026 07:05,b,1,2,3,4,5", "2026-08-01 00:00:00,c,1,2", "2026-08-01 00:00:00,c,1,2,3,4,5,6", '"08/01/2026 00:00","d",n/a,2,3,4,"5",""']
    parsed = landing.parse_lines(spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string"))
    telemetry, quarantine = str(tmp_path / "telemetry"), str(tmp_path / "quarantine")
    landing.loaded_rows(parsed).write.parquet(telemetry)
    landing.quarantined_rows(parsed).write.parquet(quarantine)
    for _ in range(2):
        got = {r.line_no: (r.turbine_id, r.wind_speed_ms, r.power_output_kw_, r.repairs) for r in loads.reload_repaired(spark, telemetry, quarantine).collect()}
        assert got == {1: ("a", 1.0, 3.0, ["extra_field"]), 2: ("b", 1.0, None, ["bad_number", "time_format"]),
                       6: ("d", None, 3.0, ["bad_number", "extra_field", "time_format"])}
        assert sorted(r.line_no for r in spark.read.parquet(telemetry).collect()) == [0, 1, 2, 6]
        assert sorted(r.line_no for r in spark.read.parquet(quarantine).collect()) == [3, 4, 5]
