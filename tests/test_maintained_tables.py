"""Tables kept from job to job: restated metrics, the register's history and the maintenance risk."""

import math
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest

from helpers import assert_same_rows, data_dir, rows_of_spark
from fleetlens.plans import history, maintenance, restatement
from fleetlens.sources import store
from fleetlens.sources.tables import ASSET_SCHEMA
from fleetlens.streaming.pipeline import fact_batch, finish_fact, stored_fact, upsert_sink

UTC = timezone.utc
READING = ("timestamp timestamp, turbine_id string, wind_speed_ms double, rpm double, power_output_kw_ double, "
           "temperature_c double, vibration_index double, received_at timestamp")


def message(day, turbine, power, arrived, temperature=20.0):
    return datetime(2026, 10, day, 12, tzinfo=UTC), turbine, 8.0, 10.0, power, temperature, 1.0, datetime(2026, 10, arrived, 13, tzinfo=UTC)


FIRST = [message(1, "a", 1000.0, 1), message(2, "a", 1000.0, 2), message(2, "b", float("nan"), 2), message(3, "a", 1e12, 3)]
LATE = [message(1, "a", 1000.0, 1), message(1, "a", 1000.0, 9),  # sent again: restates nothing
        message(2, "b", 2000.0, 9), message(2, "c", 500.0, 9), message(3, "a", 1000.0, 9), message(1, "b", None, 9)]


def batch(spark, rows):
    return fact_batch(spark.createDataFrame(rows, READING), datetime(2026, 10, 30, tzinfo=UTC), 92)


def restated(published):
    return sorted((r.turbine_id, r.metric_date.day, *r[2:]) for r in published.restatements().collect())


def test_late_and_corrected_readings_restate_published_days_once(spark, tmp_path):
    published = restatement.PublishedMetrics(spark, str(tmp_path))
    assert published.merge(batch(spark, FIRST)) == 0
    assert published.merge(batch(spark, LATE)) == 1
    # Days of b on the 1st and c on the 2nd were never published.
    want = [("a", 3, 0, 1, 1, 1, 0.98e9, 0.98), ("b", 2, 0, 1, 1, 1, None, 1.96)]
    assert restated(published) == want
    assert published.merge(batch(spark, LATE)) == 1
    assert restated(published) == want
    kept = published.metrics()
    anew = restatement.daily_sums(store.read_partitioned(spark, published.fact))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, anew.select(kept.columns).collect()))


def test_window_metrics_are_written_once_for_each_batch(spark, tmp_path, monkeypatch):
    staged, remove = [], store.remove_staging
    monkeypatch.setattr(store, "remove_staging", lambda spark, path: (staged.append(path), remove(spark, path)))
    sink = upsert_sink(spark, str(tmp_path / "fact"), datetime(2026, 10, 30, tzinfo=UTC), 92, str(tmp_path / "metrics"))
    for i, rows in enumerate([FIRST, LATE, LATE]):
        sink(spark.createDataFrame(rows, READING), i)
    got = {(r.turbine_id, r.window_start.astimezone(UTC).day): (r.telemetry_count, r.total_power_mw) for r in spark.read.parquet(str(tmp_path / "metrics")).collect()}
    assert got == {("a", 1): (1, 0.98), ("a", 2): (1, 0.98), ("a", 3): (1, 0.98), ("b", 1): (1, None), ("b", 2): (1, 1.96), ("c", 2): (1, 0.49)}
    assert len(staged) == 2  # by the merges of the fact alone


def test_a_stream_that_copies_days_later_keeps_the_same_tables(spark, tmp_path):
    """Batches with copies, nulls and no rows at all, one of them sent again after a restart."""
    as_of, odd = datetime(2026, 10, 30, tzinfo=UTC), [message(4, None, None, 4), message(4, None, None, 4), message(1, "a", 3.0, 9)]
    results = []
    for name, in_staging in (("at_once", None), ("later", [])):
        fact, metrics = str(tmp_path / name / "fact"), str(tmp_path / name / "metrics")
        sink = lambda: upsert_sink(spark, fact, as_of, 92, metrics, in_staging)
        for write, found in ((sink(), [FIRST, LATE, [], odd]), (sink(), [odd, LATE])):
            for i, rows in enumerate(found):
                write(spark.createDataFrame(rows, READING), i)
        seen = [rows_of_spark(stored_fact(spark, fact)), rows_of_spark(spark.read.parquet(metrics))]
        if in_staging is not None:
            assert store.unfinished_merge(spark, fact)["staging"] == in_staging[0]
            finish_fact(spark, fact, in_staging)
            assert in_staging == [] and not list(tmp_path.glob("later/*_staging_*"))
            assert_same_rows(rows_of_spark(spark.read.parquet(fact).select(stored_fact(spark, fact).columns)), seen[0])
        results.append(seen)
    for one, other in zip(*results):
        assert_same_rows(other, one)


@pytest.mark.parametrize("dies_in", ["upsert_by_day", "restated_days"])
def test_a_merge_that_dies_is_finished_by_the_next(spark, tmp_path, monkeypatch, dies_in):
    published = restatement.PublishedMetrics(spark, str(tmp_path))
    published.merge(batch(spark, FIRST))

    def dies(*_, **__):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched:
        patched.setattr(store if dies_in == "upsert_by_day" else restatement, dies_in, dies)
        with pytest.raises(OSError):
            published.merge(batch(spark, LATE))
    assert restated(published) == []
    published.merge(batch(spark, LATE))
    assert [r[:4] for r in restated(published)] == [("a", 3, 0, 1), ("b", 2, 0, 1)]


def extract(at, rows):
    return [(*r, None, c, at) for *r, c in rows]


def test_a_history_goes_on_where_the_last_job_stopped(spark, tmp_path, monkeypatch):
    days = [datetime(2026, 8, d, tzinfo=UTC) for d in (1, 15, 29)]
    rows = (extract(days[0], [("a", "m", "x", 1), ("b", "m", "x", 1), (" b", "m", "x", 1)]) + extract(days[1], [("a", "m", "x", 1), ("b", "m", None, 1)])
            + extract(days[2], [("a", "m", "y", 1), ("c", "m", "x", 1), ("c", "m", "x", 1), ("b", "m", None, 1)]))
    extracts = spark.createDataFrame([(i, m, where, when, c, at) for i, m, where, when, c, at in rows],
                                     "turbine_id string, model string, location string, installation_date timestamp, capacity_kw long, extracted_at timestamp")
    assert extracts.columns[:5] == ASSET_SCHEMA.fieldNames()
    stored = history.RegisterHistory(spark, str(tmp_path))
    assert stored.apply(extracts.where("day(extracted_at) = 1")) == 1
    before = sorted(map(str, stored.versions().collect()))

    def dies(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patched:
        patched.setattr(history.history, "scd2_apply", dies)
        with pytest.raises(OSError):
            stored.apply(extracts)
    assert sorted(map(str, stored.versions().collect())) == before and stored.log().count() == 1
    assert history.RegisterHistory(spark, str(tmp_path)).apply(extracts) == 2
    assert stored.apply(extracts) == 0
    assert sorted(tuple(r)[1:] for r in stored.log().collect()) == [(1, 3, 0, 0, 0, 3), (2, 0, 1, 1, 1, 3), (2, 1, 1, 1, 1, 4)]
    one_pass = history.history.history_from_extracts(extracts)
    assert sorted(map(str, stored.versions().collect())) == sorted(map(str, one_pass.select(stored.versions().columns).collect()))


def test_later_messages_never_change_the_features_of_a_day(spark):
    at = lambda d, h=12: datetime(2026, 9, d, h, tzinfo=UTC)
    columns = "turbine_id string, measurement_at timestamp, received_at timestamp, severity string, vibration_index double"
    rows = [("a", at(1), at(1), "Info", 1.0), ("a", at(1), at(3), "Critical", 5.0), ("a", at(3), at(3), "Medium", None),
            ("a", at(7), at(7), "Info", float("nan")), ("a", at(8), at(8), "Info", 3.0), ("b", at(2), at(4), "Info", 1.0), (None, at(1), at(1), "Info", 1.0)]
    got = {(r.turbine_id, r.metric_date.day): tuple(r)[2:] for r in maintenance.training_rows(spark.createDataFrame(rows, columns), date(2026, 9, 14)).collect()}
    assert got == {("a", 1): (1, 0, 0, 1.0, False), ("a", 3): (3, 1, 1, 3.0, False), ("a", 7): (4, 1, 1, 3.0, False), ("a", 8): (3, 1, 0, 3.0, None)}


def log_loss(rows, risk):
    return -np.mean([math.log(max(p if y else 1 - p, 1e-300)) for y, p in zip(rows, risk)])


def test_risk_is_as_good_as_the_best_logistic_regression(spark):
    d = data_dir("sf0.001")
    rows = {(r.turbine_id, r.metric_date): r for r in maintenance.maintenance_features(spark, d).collect()}
    scored = maintenance.maintenance_risk(spark, d).collect()
    assert len(scored) == len(rows) and all(0 <= r.critical_risk <= 1 for r in scored)
    x = np.array([[1.0, *(rows[r.turbine_id, r.metric_date][c] or 0.0 for c in maintenance.FEATURES)] for r in scored])
    x[:, 1:] /= x[:, 1:].max(0)
    y = [rows[r.turbine_id, r.metric_date].critical_next_7d for r in scored]
    trained = np.array([r.trained for r in scored])
    w, labels = np.zeros(5), np.array([float(v or 0) for v in y])
    for _ in range(60):  # Newton's method
        p = 1 / (1 + np.exp(-x[trained] @ w))
        w -= np.linalg.solve((x[trained] * (p * (1 - p))[:, None]).T @ x[trained] + 1e-9 * np.eye(5), x[trained].T @ (p - labels[trained]))
    best, risk = 1 / (1 + np.exp(-x @ w)), np.array([r.critical_risk for r in scored])
    for part in (trained, ~trained & np.array([v is not None for v in y])):
        assert log_loss(labels[part], risk[part]) <= log_loss(labels[part], best[part]) + 0.01
