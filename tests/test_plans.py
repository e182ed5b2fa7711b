"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

import re

import pytest

from helpers import data_dir
from fleetlens.operators import facts
from fleetlens.plans import fleet, history, marts, staging, status
from fleetlens.plans.common import Run
from fleetlens.sources import store


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_staging_filters_are_pushed_to_the_scan(spark):
    text = plan(staging.turbine_performance(spark, data_dir("sf0.001")))
    assert "PushedFilters" in text
    for name in ("timestamp", "temperature_c", "vibration_index"):
        assert f"GreaterThanOrEqual({name}" in text or f"LessThanOrEqual({name}" in text


def test_unused_columns_are_not_read(spark):
    """Arrival time is not part of any fact value, so the fact's scan never reads it."""
    text = plan(marts.fleet_metrics(spark, data_dir("sf0.001")))
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "received_at" not in read_schema


@pytest.mark.parametrize("job", [marts.metrics_by_turbine_day, marts.power_zscore_anomalies,
                                 history.kpis_by_location_day,
                                 status.classify_reading_status, fleet.approx_power_quantiles_by_turbine])
def test_no_python_evaluation(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_metrics_aggregate_partially_before_the_shuffle(spark):
    text = plan(marts.metrics_by_turbine_day(spark, data_dir("sf0.001")))
    assert "partial_sum" in text and "partial_count" in text


def has_window(text: str) -> bool:
    return re.search(r"\bWindow \(", text) is not None


def test_group_statistics_use_aggregates_not_a_turbine_window(spark):
    text = plan(marts.vibration_zscore_anomalies(spark, data_dir("sf0.001")))
    assert not has_window(text) and "partial_avg" in text


def test_register_changes_window_over_versions_only(spark):
    """The one window of the register jobs runs over versions per turbine, never over readings."""
    text = plan(history.asset_register_changes(spark, data_dir("sf0.001")))
    assert has_window(text) and "turbine_readings" not in text


def test_code_lookup_is_broadcast(spark):
    text = plan(status.classify_reading_status(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def shuffled(df) -> list[str]:
    """What each shuffle of a plan carries, as a list of columns."""
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan(df))


@pytest.mark.parametrize("job", [staging.turbine_performance, history.readings_with_asset_version])
def test_shuffles_carry_no_key_text(spark, job):
    carried = shuffled(job(spark, data_dir("sf0.001")))
    assert carried and not any("telemetry_key" in columns or "power_output_mw" in columns for columns in carried)


def test_fact_layout_computes_derived_columns_behind_the_shuffle(spark):
    fact = Run(spark, data_dir("sf0.001")).fact()
    laid = store._laid_out(fact, "measurement_at", "turbine_id", None, None, facts.derived_columns())
    assert laid.columns == [*fact.columns, store.DAY_COLUMN]
    assert not any("telemetry_key" in columns or "power_corrected_mw" in columns for columns in shuffled(laid))


def test_a_fact_build_removes_copies_in_the_shuffle_of_its_layout(spark):
    run = Run(spark, data_dir("sf0.001"))
    laid = store._laid_out(run.fact_messages(), "measurement_at", "turbine_id", 4, facts.each_message_once, facts.derived_columns())
    fact = run.fact()
    assert len(shuffled(laid)) == 1 and laid.columns == [*fact.columns, store.DAY_COLUMN]
    stored = laid.drop(store.DAY_COLUMN)
    assert stored.exceptAll(fact).isEmpty() and fact.exceptAll(stored).isEmpty()


def test_rows_checked_against_the_contract_are_stored_with_one_shuffle(spark, monkeypatch):
    laid, lay_out = [], store._laid_out
    monkeypatch.setattr(store, "_laid_out", lambda *args: laid.append(lay_out(*args)) or laid[-1])
    stored = marts.enforce_fact_contract(spark, data_dir("sf0.001"))
    assert [len(shuffled(df)) for df in laid] == [1] and stored.columns == facts.FACT_V2_COLUMNS


def test_a_larger_fact_is_stored_in_more_ranges(spark, monkeypatch):
    laid, lay_out = [], store._laid_out
    monkeypatch.setattr(store, "_laid_out", lambda *args: laid.append(lay_out(*args)) or laid[-1])
    rows = Run(spark, data_dir("sf0.001")).fact_messages().count()
    monkeypatch.setattr(store, "ROWS_PER_RANGE", rows // 40)
    marts.enforce_fact_contract(spark, data_dir("sf0.001"))
    assert laid[0].rdd.getNumPartitions() >= 40
