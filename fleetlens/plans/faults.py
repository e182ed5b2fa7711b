"""Fault-injection jobs and a round trip proving the checks catch each fault."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import faults
from fleetlens.plans.common import Run
from fleetlens.sources import store


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with temperature and vibration blanked together on 18 seeded rows."""
    return faults.inject_nulls(Run(spark, data_dir, "inject-nulls").raw("turbine_readings"), 18, 42)


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with temperature 550 on five seeded rows and rpm -999 on five others."""
    return faults.inject_outliers(Run(spark, data_dir, "inject-outliers").raw("turbine_readings"),
                                  {"temperature_c": (550.0, 5), "rpm": (-999.0, 5)}, 42)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings plus exact copies of 15 seeded rows."""
    return faults.inject_duplicates(Run(spark, data_dir, "inject-duplicates").raw("turbine_readings"), 15, 42)


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings stored in a seeded-hash order, read back."""
    run = Run(spark, data_dir, "shuffle-rows")
    path = run.path("faults/turbine_readings_shuffled")
    store.replace_table(faults.shuffle_rows(run.raw("turbine_readings"), 42), path)
    return spark.read.parquet(path)


REPORT_SCHEMA = ("fault string, check_name string, injected_rows bigint, changed_rows bigint, "
                 "detected bigint, caught boolean")


def check_counts(df: DataFrame) -> dict:
    """Failure counts of the raw-level value checks that injected nulls and outliers must move."""
    return df.agg(
        F.count_if(F.col("temperature_c").isNull() & F.col("vibration_index").isNull()).alias("null_pairs"),
        F.count_if(F.col("temperature_c") > F.lit(120)).alias("temperature_out_of_range"),
        F.count_if(F.col("rpm") == F.lit(-999.0)).alias("rpm_sentinels"),
    ).first().asDict()


def exact_repeats(df: DataFrame) -> int:
    """How many rows repeat an equal one. It shuffles the table, so it runs only where repeats are reported."""
    repeats = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum(F.col("n") - F.lit(1)).alias("r")).first()["r"]
    return int(repeats or 0)


def changed_rows(before: DataFrame, n: int, seed: int, changes: dict) -> dict:
    """How many picked rows each injection really changes.

    ``changes`` maps a name to (ordinal range, condition that the row
    already holds the injected value); the picks are recomputed exactly
    as the injection makes them.
    """
    picks = faults.pick_rows(before, n, seed).where(F.col(faults.ORDINAL).isNotNull())
    aggs = [F.count_if(F.col(faults.ORDINAL).between(lo, hi) & ~F.coalesce(already, F.lit(False))).alias(name)
            for name, ((lo, hi), already) in changes.items()]
    return picks.agg(*aggs).first().asDict()


def fault_injection_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject nulls, outliers and duplicates in turn; report what each check detects.

    Each stage is stored and compared with its own input: ``changed_rows``
    counts rows the injection really changed (a value may already hold the
    injected value), ``detected`` is how much the matching check's failure
    count rose, and ``caught`` says the two agree. Only counts reach the
    driver.
    """
    run = Run(spark, data_dir, "fault-roundtrip")

    def stored(name: str, df: DataFrame) -> DataFrame:
        path = run.path(f"faults/{name}")
        store.replace_table(df, path)
        return spark.read.parquet(path)

    base = stored("base", run.raw("turbine_readings"))
    nulls = stored("nulls", faults.inject_nulls(base, 18, 42))
    outl = stored("outliers", faults.inject_outliers(nulls, {"temperature_c": (550.0, 5), "rpm": (-999.0, 5)}, 43))
    dup = stored("duplicates", faults.inject_duplicates(outl, 15, 44))
    c_base, c_nulls, c_outl = (check_counts(df) for df in (base, nulls, outl))
    ch_nulls = changed_rows(base, 18, 42, {"rows": ((1, 18), F.col("temperature_c").isNull()
                                                           & F.col("vibration_index").isNull())})
    ch_outl = changed_rows(nulls, 10, 43, {"temperature_c": ((1, 5), F.col("temperature_c") == F.lit(550.0)),
                                           "rpm": ((6, 10), F.col("rpm") == F.lit(-999.0))})
    rows = [
        ("inject_nulls", "raw.temperature_c+vibration_index.null_pair", 18, ch_nulls["rows"],
         c_nulls["null_pairs"] - c_base["null_pairs"]),
        ("inject_outliers", "raw.temperature_c.range", 5, ch_outl["temperature_c"],
         c_outl["temperature_out_of_range"] - c_nulls["temperature_out_of_range"]),
        ("inject_outliers", "raw.rpm.sentinel", 5, ch_outl["rpm"],
         c_outl["rpm_sentinels"] - c_nulls["rpm_sentinels"]),
        ("inject_duplicates", "raw.exact_repeats", 15, dup.count() - outl.count(),
         exact_repeats(dup) - exact_repeats(outl)),
    ]
    report = [(f, c, i, ch, d, ch == d) for f, c, i, ch, d in rows]
    return spark.createDataFrame(report, REPORT_SCHEMA)
