"""Laws of the incremental, history, fault, sketch and contract operators.

Rows built here are made up for the test; the rest read the smallest scale.
"""

import math
import uuid
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import data_dir
from fleetlens.operators import calendar, facts, faults, history, metrics
from fleetlens.plans import faults as fault_jobs
from fleetlens.plans import fleet, marts
from fleetlens.plans.common import Run
from fleetlens.plans.history import snapshot_register
from fleetlens.session import new_run_dir
from fleetlens import streaming
from fleetlens.sources import landing, store, tables

UTC = timezone.utc


def test_threshold_counts_never_rise(spark):
    out = marts.threshold_counts(spark, data_dir("odd")).collect()
    assert out
    for r in out:
        assert r[1] >= r[2] >= r[3] >= r[4]


def test_metric_counts_add_up(spark):
    d = data_dir("odd")
    total = marts.fleet_metrics(spark, d).first().telemetry_count
    by_day = marts.metrics_by_turbine_day(spark, d).agg(F.sum("telemetry_count")).first()[0]
    assert total == by_day


def test_time_spine_defaults(spark):
    spine = calendar.time_spine(spark)
    assert spine.count() == 4017
    last = spine.agg(F.max("date_day")).first()[0]
    assert last == date(2030, 12, 30)
    assert spine.where(F.col("date_day") == F.lit(date(2024, 2, 29))).first().year_month == "2024-02"


def test_history_laws_and_one_pass_equivalence(spark):
    run = Run(spark, data_dir("odd"), "test-history")
    ext = tables.extracts(spark, data_dir("odd"))
    instants = [r[0] for r in ext.select("extracted_at").distinct().orderBy("extracted_at").collect()]
    hist = snapshot_register(run, run.path("history"))
    again = history.scd2_apply(hist, history.latest_asset_per_turbine(
        ext.where(F.col("extracted_at") == F.lit(instants[-1]))), instants[-1])
    one_pass = history.history_from_extracts(ext)
    cols = history.ASSET_COLUMNS + history.VERSION_COLUMNS
    assert sorted(map(tuple, hist.select(cols).collect()), key=repr) == \
        sorted(map(tuple, one_pass.select(cols).collect()), key=repr)
    assert again.select(cols).exceptAll(hist.select(cols)).count() == 0
    assert hist.where(F.col("valid_to").isNull()).groupBy("turbine_id").count().where("count > 1").count() == 0
    a, b = hist.alias("a"), hist.alias("b")
    overlap = a.join(b, (F.col("a.turbine_id") == F.col("b.turbine_id")) & (F.col("a.scd_id") != F.col("b.scd_id"))
                     & (F.col("a.valid_from") < F.coalesce(F.col("b.valid_to"), F.lit(datetime(9999, 1, 1))))
                     & (F.col("b.valid_from") < F.coalesce(F.col("a.valid_to"), F.lit(datetime(9999, 1, 1)))))
    assert overlap.count() == 0


def test_scd2_null_location_opens_one_version(spark):
    schema = "turbine_id string, model string, location string, installation_date timestamp, capacity_kw bigint"
    t0, t1, t2 = (datetime(2024, 1, d, tzinfo=UTC) for d in (1, 2, 3))
    h = history.scd2_apply(None, spark.createDataFrame([("A", "M", "X", t0, 1)], schema), t0)
    h = history.scd2_apply(h, spark.createDataFrame([("A", "M", None, t0, 1)], schema), t1)
    h = history.scd2_apply(h, spark.createDataFrame([("A", "M", None, t0, 1)], schema), t2)
    assert h.count() == 2
    assert h.where(F.col("valid_to").isNull()).first().location is None


def test_contract_enforcement(spark):
    schema = facts.FACT_V2_SCHEMA
    df = spark.createDataFrame([], schema)
    assert facts.enforce_contract(df.select(*reversed(df.columns)), schema).columns == schema.fieldNames()
    with pytest.raises(facts.ContractError, match="power_corrected_mw"):
        facts.enforce_contract(df.drop("power_corrected_mw"), schema)
    with pytest.raises(facts.ContractError, match="extra_col"):
        facts.enforce_contract(df.withColumn("extra_col", F.lit(1)), schema)
    with pytest.raises(facts.ContractError, match="wind_speed_ms"):
        facts.enforce_contract(df.withColumn("wind_speed_ms", F.col("wind_speed_ms").cast("string")), schema)


def test_as_of_join_at_version_change(spark):
    change = datetime(2024, 1, 10, tzinfo=UTC)
    hist = spark.createDataFrame([
        (" A", "old", "X", 1, datetime(2024, 1, 1, tzinfo=UTC), change),
        ("A", "new", "X", 2, change, None),
    ], "turbine_id string, model string, location string, capacity_kw long, valid_from timestamp, valid_to timestamp")
    readings = spark.createDataFrame([("A", change), ("A", datetime(2023, 12, 1, tzinfo=UTC)), (None, change)],
                                     "turbine_id string, measurement_at timestamp")
    out = history.join_as_of(readings, hist).collect()
    assert len(out) == 3
    at_change = [r for r in out if r.turbine_id == "A" and r.measurement_at == datetime(2024, 1, 10)]
    assert [r.model for r in at_change] == ["new"]
    assert all(r.model is None for r in out if r.measurement_at != datetime(2024, 1, 10) or r.turbine_id is None)


def test_landing_rules(spark):
    # Gateway lines made up for the test.
    lines = [
        ("f", 1, landing.HEADER),
        ("f", 2, "2026-08-01 00:00:00,T-1,1.5,2,3,4,5"),
        ("f", 3, '2026-08-01 00:00:00.123456,"T-2",,,,,\r'),
        ("f", 4, ""),
        ("f", 5, "2026-08-01 00:00:00,T-3,1,2,3,4"),
        ("f", 6, "08/01/2026 00:00,T-4,1,2,3,4,5"),
        ("f", 7, "2026-08-01 00:00:00,T-5,n/a,2,3,4,5"),
        ("f", 8, "2026-08-01 00:00:00,T-6,1,2,3,4,5,"),
        ("f", 9, "2026-02-30 00:00:00,T-7,1,2,3,4,5"),
        ("f", 10, "2026-08-01 00:00:00,T-8,-1.25,+2,3.,4,5"),
    ]
    parsed = landing.parse_lines(spark.createDataFrame(lines, tables.LANDING_SCHEMA))
    loaded = {r.line_no: r for r in landing.loaded_rows(parsed).collect()}
    reasons = {r.line_no: r.reason for r in landing.quarantined_rows(parsed).collect()}
    assert set(loaded) == {2, 3}
    assert loaded[3].turbine_id == "T-2" and loaded[3].wind_speed_ms is None
    assert loaded[3].timestamp == datetime(2026, 8, 1, 0, 0, 0, 123456)
    assert reasons == {5: "field_count", 6: "bad_timestamp", 7: "bad_number", 8: "field_count",
                       9: "bad_timestamp", 10: "bad_number"}


def test_csv_round_trip(spark):
    d = data_dir("odd")
    exported = marts.export_fact_csv(spark, d)
    direct = marts.build_fact_v2(spark, d)
    assert exported.exceptAll(direct).count() == 0 and direct.exceptAll(exported).count() == 0


def test_fault_laws(spark):
    raw = tables.readings(spark, data_dir("sf0.001"))
    n = raw.count()
    nulls = faults.inject_nulls(raw, 18, 42)
    assert nulls.count() == n
    keep = [c for c in raw.columns if c not in ("temperature_c", "vibration_index")]
    assert nulls.select(keep).exceptAll(raw.select(keep)).count() == 0
    again = faults.inject_nulls(raw.repartition(3), 18, 42)
    assert nulls.exceptAll(again).count() == 0 and again.exceptAll(nulls).count() == 0
    picks = faults.pick_rows(raw, 18, 42).where(F.col(faults.ORDINAL).isNotNull())
    assert sorted(r[0] for r in picks.select(faults.ORDINAL).collect()) == list(range(1, 19))
    outliers = faults.inject_outliers(raw, {"temperature_c": (550.0, 5), "rpm": (-999.0, 5)}, 42)
    assert outliers.count() == n and outliers.exceptAll(raw).count() <= 10
    dup = faults.inject_duplicates(raw, 15, 42)
    assert dup.count() == n + 15 and raw.exceptAll(dup).count() == 0


def test_pick_rows_with_many_copies(spark):
    # One value repeated many times, made up for the test.
    rows = [("hot", 1.0)] * 500 + [(f"k{i}", float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    picked = faults.pick_rows(df, 30, 7).where(F.col(faults.ORDINAL).isNotNull())
    assert picked.count() == 30
    assert sorted(r[0] for r in picked.select(faults.ORDINAL).collect()) == list(range(1, 31))


def test_roundtrip_catches_every_fault(spark):
    report = fault_jobs.fault_injection_roundtrip(spark, data_dir("sf0.001")).collect()
    assert len(report) == 4 and all(r.caught for r in report)


def test_approx_quantiles_rank_error(spark):
    d = data_dir("odd")
    approx = {r.turbine_id: r for r in fleet.approx_power_quantiles_by_turbine(spark, d).collect()}
    fact = marts.build_fact_v2(spark, d)
    values = {}
    for r in fact.select("turbine_id", "power_output_kw").collect():
        v = r.power_output_kw
        if v is not None and not math.isnan(v):
            values.setdefault(r.turbine_id, []).append(v)
    for tid, row in approx.items():
        vals = sorted(values.get(tid, []))
        assert row.readings == len(vals)
        if not vals:
            assert row.p50_kw is None and row.p95_kw is None
            continue
        for q, got in ((0.5, row.p50_kw), (0.95, row.p95_kw)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(vals) + 1e-9


def test_approx_distinct_exact_when_small(spark):
    d = data_dir("odd")
    approx = {r.metric_date: r.reporting_turbines for r in fleet.approx_reporting_turbines_by_day(spark, d).collect()}
    exact = marts.build_fact_v2(spark, d).where(F.col("turbine_id").isNotNull()).groupBy(
        F.to_date("measurement_at").alias("d")).agg(F.countDistinct("turbine_id").alias("n")).collect()
    for r in exact:
        assert approx[r.d] == r.n


def test_store_helpers_write_under_run_folder(spark):
    path = new_run_dir(spark, "test-store") + f"/t{uuid.uuid4().hex[:6]}"
    df = spark.createDataFrame([(1,)], T.StructType([T.StructField("x", T.IntegerType())]))
    assert store.replace_table(df, path) == 1
    assert store.table_exists(spark, path)
    assert metrics.GRAIN_COLUMN["week"] == "week_start"


def test_window_metrics_stream_matches_batch(spark):
    d = data_dir("sf0.001")
    fact = marts.build_fact_v2(spark, d)
    folder = new_run_dir(spark, "test-window") + "/facts"
    fact.write.parquet(folder)
    stream = spark.readStream.schema(fact.schema).parquet(folder)
    out = new_run_dir(spark, "test-window-out")
    sink = streaming.replace_rows_sink(spark, f"{out}/metrics", "window_key")
    keyed = streaming.window_metrics_stream(stream, "400 days").withColumn(
        "window_key", F.concat_ws("|", F.coalesce("turbine_id", F.lit("<null>")), F.col("window_start").cast("string")))
    streaming.run_to_end(streaming.start(keyed, f"{out}/checkpoint", sink=sink, output_mode="update"))
    got = streaming.newest_version(spark, f"{out}/metrics").drop("window_key")
    want = metrics.metrics(fact, by=["turbine_id"], grain="day")
    assert got.count() == want.count()
    assert got.agg(F.sum("telemetry_count")).first()[0] == fact.count()


def test_generic_cleaning_operators(spark):
    from fleetlens.operators import cleaning

    # Rows made up for the test.
    df = spark.createDataFrame([(1.0, -999.0), (6.0, 10.0), (None, 3.0), (5.0, 0.0)], "v double, rpm double")
    assert cleaning.keep_within(df, {"v": (0, 5)}).count() == 2
    assert cleaning.keep_within(df, {"v": (None, 5)}).count() == 2
    nulled = cleaning.null_sentinels(df, {"rpm": -999.0, "v": 6.0})
    assert nulled.where(F.col("rpm").isNull()).count() == 1 and nulled.where(F.col("v").isNull()).count() == 2


def test_upsert_can_refuse_duplicate_keys(spark):
    path = new_run_dir(spark, "test-unique") + "/t"
    t = datetime(2024, 1, 1, tzinfo=UTC)
    base = spark.createDataFrame([("k1", t, "A")], "telemetry_key string, measurement_at timestamp, turbine_id string")
    store.upsert_by_day(spark, path, base)
    dup = spark.createDataFrame([("k2", t, "A"), ("k2", t, "B")],
                                "telemetry_key string, measurement_at timestamp, turbine_id string")
    with pytest.raises(ValueError, match="more than once"):
        store.upsert_by_day(spark, path, dup, unique_key=True)
    assert spark.read.parquet(path).count() == 1
