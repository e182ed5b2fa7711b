"""Property tests on generated readings; every generated row is made up for the test."""

import hashlib
import math
from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.operators import cleaning
from fleetlens.session import new_run_dir
from fleetlens.sources import store
from fleetlens.sources.tables import READINGS_SCHEMA

UTC = timezone.utc
AS_OF = datetime(2024, 3, 10, tzinfo=UTC)
BASE = datetime(2024, 3, 1, tzinfo=UTC)

ids = st.sampled_from(["A", " A", "A\t", "B", "b", None, "  "])
values = st.one_of(st.none(), st.floats(min_value=-10, max_value=600, allow_nan=False), st.just(float("nan")))
rows = st.lists(st.tuples(
    st.integers(min_value=0, max_value=14 * 24),
    ids,
    values, st.one_of(values, st.just(-999.0)), values,
    st.one_of(values, st.just(100.0)), st.one_of(values, st.just(5.0), st.just(0.0)),
    st.integers(min_value=0, max_value=20 * 24),
), min_size=0, max_size=25)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def to_rows(spec):
    return [(BASE + timedelta(hours=h), tid, w, rpm, p, t, v, BASE + timedelta(hours=rx))
            for h, tid, w, rpm, p, t, v, rx in spec]


def key_text(tid, ts):
    return f"{tid if tid is not None else '_dbt_utils_surrogate_key_null_'}-{ts.strftime('%Y-%m-%d %H:%M:%S')}+00"


def model_staging(spec, lookback_days=7):
    """The staging rules written out in plain Python."""
    out = set()
    cutoff = AS_OF - timedelta(days=lookback_days)
    for ts, tid, w, rpm, p, t, v, _ in to_rows(spec):
        if t is None or v is None or math.isnan(t) or math.isnan(v):
            continue
        if ts < cutoff or not t <= 100 or not 0 <= v <= 5:
            continue
        trimmed = tid.strip(" \t\n\r\f\v") if tid is not None else None
        key = hashlib.md5(key_text(trimmed, ts).encode()).hexdigest()
        norm = tuple("NaN" if isinstance(x, float) and math.isnan(x) else x
                     for x in (w, None if rpm == -999.0 else rpm, p, t, v))
        out.add((key, ts.replace(tzinfo=None), trimmed) + norm)
    return out


def spark_rows(df):
    return {tuple("NaN" if isinstance(x, float) and math.isnan(x) else x for x in r) for r in df.collect()}


@SETTINGS
@given(spec=rows)
def test_staging_matches_the_written_rules(spark, spec):
    raw = spark.createDataFrame(to_rows(spec), READINGS_SCHEMA)
    staged = cleaning.stage_telemetry(raw, AS_OF, 7)
    got = spark_rows(staged)
    assert got == model_staging(spec)
    assert staged.count() == len(got)


@SETTINGS
@given(spec=rows, parts=st.integers(min_value=1, max_value=9))
def test_results_do_not_depend_on_partitioning(spark, spec, parts):
    from fleetlens.operators import facts, metrics

    raw = spark.createDataFrame(to_rows(spec), READINGS_SCHEMA)

    def daily(df):
        fact = facts.fact(cleaning.performance(cleaning.stage_telemetry(df, AS_OF, 7)))
        return spark_rows(metrics.metrics(fact, by=["turbine_id"], grain="day")
                          .select("turbine_id", "metric_date", "telemetry_count"))

    assert daily(raw) == daily(raw.repartition(parts))


extract_rows = st.lists(st.tuples(
    st.integers(min_value=0, max_value=3),
    st.sampled_from(["A", "B", " A", "C"]),
    st.sampled_from(["M1", "M2", None]),
    st.sampled_from(["North", "South", None]),
    st.integers(min_value=0, max_value=2),
    st.sampled_from([0, 1000, 2000]),
), min_size=1, max_size=16)


@SETTINGS
@given(spec=extract_rows)
def test_stepwise_history_equals_one_pass(spark, spec):
    from fleetlens.operators import history

    schema = ("turbine_id string, model string, location string, installation_date timestamp, "
              "capacity_kw bigint, extracted_at timestamp")
    data = [(tid, m, loc, BASE + timedelta(days=d), cap, BASE + timedelta(days=14 * e))
            for e, tid, m, loc, d, cap in spec]
    ext = spark.createDataFrame(data, schema)
    folder = new_run_dir(spark, "test-scd2-prop")
    hist = None
    for i, at in enumerate(sorted({row[5] for row in data})):
        picked = history.latest_asset_per_turbine(ext.where(ext.extracted_at == at))
        out = history.scd2_apply(hist, picked, at)
        store.replace_table(out, f"{folder}/v{i}")
        hist = spark.read.parquet(f"{folder}/v{i}")
    cols = history.ASSET_COLUMNS + history.VERSION_COLUMNS
    assert spark_rows(hist.select(cols)) == spark_rows(history.history_from_extracts(ext).select(cols))
