"""Weekly deliveries: the same rows stay however the stream is cut, also after a replay."""

from datetime import datetime, timedelta, timezone

from fleetlens.streaming import deliveries

READING = ("timestamp timestamp, turbine_id string, wind_speed_ms double, rpm double, power_output_kw_ double, "
           "temperature_c double, vibration_index double, received_at timestamp")
MONDAY = datetime(2026, 8, 3, tzinfo=timezone.utc)


def reading(measured, received, power=1.0):
    return MONDAY + timedelta(days=measured), "a", 5.0, 1.0, power, 20.0, 1.0, MONDAY + timedelta(days=received)


ROWS = [reading(0, 0.5), reading(-30, 1), reading(6, 6), reading(6, 6.5, float("nan")),  # first week: nothing is late
        reading(-1, 7), reading(-1.001, 7.5), reading(6, 8), reading(6, 8.5, float("nan")), reading(9, 8.8), reading(13, 13),  # limit: day -1
        reading(5.9, 14), reading(6, 14.5), reading(6, 15, 2.0), reading(13, 20)]  # limit: day 6
KEPT = sorted([(0, "1.0"), (-30, "1.0"), (6, "1.0"), (6, "nan"), (-1, "1.0"), (13, "1.0"), (6, "2.0")])


def test_late_rows_do_not_depend_on_batches(spark, tmp_path):
    for size in (1, 3, 5, len(ROWS)):
        path = str(tmp_path / str(size))
        sink = deliveries.deliveries_sink(spark, path, datetime(2026, 10, 30, tzinfo=timezone.utc), 120)
        batches = [ROWS[i:i + size] for i in range(0, len(ROWS), size)]
        for i, rows in enumerate(batches):
            sink(spark.createDataFrame(rows, READING), i)
        restarted = deliveries.deliveries_sink(spark, path, datetime(2026, 10, 30, tzinfo=timezone.utc), 120)
        restarted(spark.createDataFrame(batches[-1], READING), len(batches) - 1)
        got = deliveries.staged_deliveries(spark, path).collect()
        assert sorted(((r.measurement_at.astimezone(timezone.utc) - MONDAY).days, str(r.power_output_kw)) for r in got) == KEPT
