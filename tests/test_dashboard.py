"""The dashboard feed on hand-worked rows with overlapping register versions."""

from datetime import datetime

from fleetlens.plans import dashboard


def test_a_reading_counts_once_in_each_of_its_sites(spark):
    day = lambda d: datetime(2026, 8, d)
    fact = [("a", datetime(2026, 8, 1, 12), 10.0, 20.0)] * 2 + [("a", datetime(2026, 8, 2), 5.0, 0.0), ("a", datetime(2026, 8, 4), None, float("nan")), (None, day(1), 1.0, 1.0)]
    fact = spark.createDataFrame([(*r, (r[2] or 0) / 1000) for r in fact],
                                 "turbine_id string, measurement_at timestamp, power_output_kw double, theoretical_power_mw double, power_output_mw double")
    # Two spellings of one id overlap on the first day: twice the same site, and another one.
    register = spark.createDataFrame([("a", "north", day(1), day(2)), (" a", "north", day(1), day(2)), ("a ", "south", day(1), None), ("a", None, day(4), None)],
                                     "turbine_id string, location string, valid_from timestamp, valid_to timestamp")
    got = {(r.metric_date.day, r.level, r.location, r.turbine_id): (r.readings, r.actual_power_kw, r.power_ratio, r.anomalies) for r in dashboard.monitor(fact, register).collect()}
    assert got == {
        (1, "fleet", None, None): (3, 21.0, 21 / 41, 0), (1, "site", "north", None): (2, 20.0, 0.5, 0), (1, "site", "south", None): (2, 20.0, 0.5, 0),
        (1, "site", None, None): (1, 1.0, 1.0, 0), (1, "turbine", "north", "a"): (2, 20.0, 0.5, 0), (1, "turbine", "south", "a"): (2, 20.0, 0.5, 0),
        (1, "turbine", None, None): (1, 1.0, 1.0, 0), (2, "fleet", None, None): (1, 5.0, None, 0), (2, "site", "south", None): (1, 5.0, None, 0),
        (2, "turbine", "south", "a"): (1, 5.0, None, 0), (4, "fleet", None, None): (1, None, None, 0), (4, "site", "south", None): (1, None, None, 0),
        (4, "site", None, None): (1, None, None, 0), (4, "turbine", "south", "a"): (1, None, None, 0), (4, "turbine", None, "a"): (1, None, None, 0)}
