"""The nightly build: every stage of the pipeline in order, then all checks.

Each stage writes its table under one run folder, later stages read what
earlier ones wrote (cutting lineage at every stored table), and the result
is one row per stage with the rows it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import anomalies, calendar, cleaning, facts, metrics
from fleetlens.plans.checks import report_on
from fleetlens.plans.common import AS_OF, BACKFILL_LOOKBACK_DAYS, Run
from fleetlens.plans.history import snapshot_register
from fleetlens.plans.loads import load_landing, widen_integers
from fleetlens.sources import store, tables

SUMMARY_SCHEMA = "step string, table_path string, rows bigint"


def nightly_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, stage, snapshot, build facts, anomalies, calendar and metrics, then run every check.

    Raw telemetry is the readings feed together with the gateway files
    loaded from the landing lines. The checks are evaluated and reported;
    failures never stop the build.
    """
    run = Run(spark, data_dir, "nightly")
    summary = []

    def keep(step: str, path: str, rows: int) -> None:
        summary.append((step, path, int(rows)))

    landed = load_landing(run)
    keep("load_telemetry_files", landed["telemetry"], landed["loaded"])
    keep("quarantine_malformed_lines", landed["quarantine"], landed["rejected"])

    assets_path = run.path("raw/turbine_assets")
    keep("load_asset_register", assets_path,
         store.replace_table(widen_integers(run.raw("turbine_assets")), assets_path))
    codes_path = run.path("seeds/turbine_codes")
    keep("load_code_lookup", codes_path, store.replace_table(run.raw("turbine_codes"), codes_path))

    feed = run.raw("turbine_readings").drop("received_at")
    files = spark.read.parquet(landed["telemetry"]).select(*tables.TELEMETRY_SCHEMA.fieldNames())
    raw_path = run.path("raw/turbine_telemetry_all")
    keep("raw_telemetry", raw_path, store.replace_table(feed.unionByName(files), raw_path))

    staged_path = run.path("staging/stg_turbine_telemetry")
    cleaned = cleaning.clean_telemetry(spark.read.parquet(raw_path), AS_OF, BACKFILL_LOOKBACK_DAYS)
    keep("stage_telemetry", staged_path, store.write_partitioned(cleaned, staged_path, settle=lambda laid: laid.distinct(),
                                                                derived=facts.derived_columns()))

    history = snapshot_register(run, run.path("snapshots/snp_turbine_assets"))
    keep("asset_history_snapshot", run.path("snapshots/snp_turbine_assets"), history.count())

    fact_path = run.path("marts/fct_turbine_telemetry_v2")
    fact = facts.fact(cleaning.performance(store.read_partitioned(spark, staged_path)), version=2)
    keep("build_fact_v2", fact_path, store.write_partitioned(fact, fact_path, derived=facts.derived_columns()))
    stored_fact = store.read_partitioned(spark, fact_path, facts.FACT_V2_SCHEMA)

    anomalies_path = run.path("intermediate/int_turbine_power_anomalies")
    keep("power_zscore_anomalies", anomalies_path,
         store.replace_table(anomalies.zscore_outliers(stored_fact), anomalies_path))

    spine_path = run.path("marts/time_spine")
    keep("time_spine", spine_path, store.replace_table(calendar.time_spine(spark), spine_path))

    daily_path = run.path("marts/metrics_by_turbine_day")
    keep("metrics_by_turbine_day", daily_path,
         store.replace_table(metrics.metrics(stored_fact, by=["turbine_id"], grain="day"), daily_path))

    report_path = run.path("checks/quality_report")
    staged_assets_path = run.path("staging/stg_turbine_assets")
    raw_assets = spark.read.parquet(assets_path)
    keep("stage_assets", staged_assets_path, store.replace_table(cleaning.stage_assets(raw_assets), staged_assets_path))
    staged = store.read_partitioned(spark, staged_path)
    report = report_on(raw_assets, spark.read.parquet(staged_assets_path), staged, cleaning.performance(staged), stored_fact)
    keep("quality_report", report_path, store.replace_table(report, report_path))
    failed = spark.read.parquet(report_path).where(F.col("status") == F.lit("fail")).count()
    keep("quality_report_failed_checks", report_path, failed)
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def gateway_build_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the telemetry tables from the landed gateway files and check the tables just built.

    Malformed lines go to the quarantine and move no check. ``rows_checked``
    is the size of the table that a check's name begins with.
    """
    run = Run(spark, data_dir, "gateway-build")

    def kept(name: str, df: DataFrame) -> DataFrame:
        path = run.path(name)
        store.replace_table(df, path)
        return spark.read.schema(df.schema).parquet(path)

    files = spark.read.parquet(load_landing(run)["telemetry"]).select(*tables.TELEMETRY_SCHEMA.fieldNames())
    raw_assets = kept("raw/turbine_assets", widen_integers(run.raw("turbine_assets")))
    staged = kept("staging/stg_turbine_telemetry", cleaning.stage_telemetry(files, AS_OF, BACKFILL_LOOKBACK_DAYS))
    performance = kept("marts/turbine_performance", cleaning.performance(staged))
    built = {"raw_assets": raw_assets, "staged_assets": kept("staging/stg_turbine_assets", cleaning.stage_assets(raw_assets)),
             "staged_telemetry": staged, "performance": performance,
             "fact": kept("marts/fct_turbine_telemetry_v2", facts.fact(performance, version=2))}
    sizes = F.create_map(*[F.lit(x) for name, df in built.items() for x in (name, df.count())])
    return report_on(*built.values()).select(
        "check_name", sizes[F.substring_index("check_name", ".", 1)].cast("long").alias("rows_checked"), "failures", "status")
