"""The metric layer and other grouped measures.

The three fleet metrics are named aggregate columns:

* ``total_power_mw``: sum of corrected power, NULL and NaN skipped;
* ``telemetry_count``: every row, NULL power included;
* ``average_power_per_turbine``: total divided by count after aggregation
  (so it is per reading, not a mean of non-NULL values).

All of them are algebraic, so ``groupBy().agg()`` computes partial sums in
each task before the shuffle; a turbine holding a large share of the rows
costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import nan_to_null, period_start

METRIC_COLUMNS = ["total_power_mw", "telemetry_count", "average_power_per_turbine"]
GRAIN_COLUMN = {"day": "metric_date", "week": "week_start", "month": "month_start",
                "quarter": "quarter_start", "year": "year_start"}

# Power thresholds of the per-turbine range counts, in kW.
POWER_THRESHOLDS_KW = (100, 500, 1000, 2000)


def metric_aggregates(value: str = "power_corrected_mw") -> list[Column]:
    return [
        F.sum(nan_to_null(value)).alias("total_power_mw"),
        F.count(F.lit(1)).alias("telemetry_count"),
    ]


def with_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("average_power_per_turbine",
                         F.try_divide(F.col("total_power_mw"), F.col("telemetry_count").cast("double")))


def metrics(fact: DataFrame, by: Sequence[str] = (), grain: str | None = None,
            ts: str = "measurement_at", where: Column | None = None,
            value: str = "power_corrected_mw") -> DataFrame:
    """Evaluate the three metrics overall, by columns, and/or by a calendar grain.

    ``grain`` is one of day, week (ISO, Monday start), month, quarter or
    year, in UTC; its column is ``metric_date``, ``week_start``,
    ``month_start``, ``quarter_start`` or ``year_start``.
    """
    if where is not None:
        fact = fact.where(where)
    keys: list[Column] = [F.col(c) for c in by]
    if grain is not None:
        keys.append(period_start(ts, grain).alias(GRAIN_COLUMN[grain]))
    out = fact.groupBy(*keys).agg(*metric_aggregates(value)) if keys else fact.agg(*metric_aggregates(value))
    return with_ratio(out)


def threshold_counts(df: DataFrame, by: str = "turbine_id", value: str = "power_output_kw",
                     thresholds: Sequence[int] = POWER_THRESHOLDS_KW) -> DataFrame:
    """One count per threshold of rows with ``value >= t`` (the names say above).

    Counts overlap; NULL and NaN count toward none; every group appears,
    even with all zeros. One pass of conditional counts, no pivot.
    """
    v = nan_to_null(value)
    return df.groupBy(by).agg(*[
        F.count_if(v >= F.lit(t)).cast("long").alias(f"readings_above_{t}_kw") for t in thresholds
    ])


def power_gap(df: DataFrame, by: Sequence[str | Column], actual: str = "power_output_kw",
              theoretical: str = "theoretical_power_mw", scale: float = 1.0) -> DataFrame:
    """Measured against theoretical power: both sums, difference and ratio.

    ``scale`` multiplies the theoretical sum before comparing; the default 1
    compares the formula's value as kW, since it has no unit conversion.
    Each sum skips NULL and NaN on its own; the ratio is NULL when either
    sum is NULL or the theoretical sum is 0.
    """
    out = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(nan_to_null(actual)).alias("actual_power_kw"),
        (F.sum(nan_to_null(theoretical)) * F.lit(scale)).alias("theoretical_power"),
    )
    return (out.withColumn("power_gap", F.col("theoretical_power") - F.col("actual_power_kw"))
            .withColumn("power_ratio", F.try_divide(F.col("actual_power_kw"),
                                                    F.nullif(F.col("theoretical_power"), F.lit(0.0)))))


def fill_daily_gaps(fact: DataFrame, start, end, by: str = "turbine_id", ts: str = "measurement_at",
                    value: str = "power_corrected_mw") -> DataFrame:
    """One row per entity and UTC day in [start, end], silent days with count 0.

    Entities are the non-NULL ids with a reading in the period. Each entity
    expands to its days with ``sequence``/``explode`` (output is exactly the
    rows asked for, no all-pairs join), then the daily aggregates join on
    (entity, day). Readings outside the period do not count.
    """
    first = F.lit(start).cast("date")
    last = F.lit(end).cast("date")
    in_period = fact.where((F.to_date(F.col(ts)) >= first) & (F.to_date(F.col(ts)) <= last))
    daily = in_period.groupBy(F.col(by), F.to_date(F.col(ts)).alias("metric_date")).agg(*metric_aggregates(value))
    entities = in_period.where(F.col(by).isNotNull()).select(by).distinct()
    grid = entities.select(by, F.explode(F.sequence(first, last, F.expr("INTERVAL 1 DAY"))).alias("metric_date"))
    out = grid.join(daily, [by, "metric_date"], "left")
    return with_ratio(out.withColumn("telemetry_count", F.coalesce(F.col("telemetry_count"), F.lit(0)))).select(
        by, "metric_date", "telemetry_count", "total_power_mw", "average_power_per_turbine")
