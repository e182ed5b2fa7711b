"""Staging a stream in weekly deliveries, with a lateness limit that does not depend on batch sizes.

A watermark moves with the batches, so which late readings it drops depends on
how the input was cut. Here the limit moves once a week: a reading is late if
it was measured more than the allowed delay before the newest measurement of
all earlier deliveries. The newest measurement of each delivery is kept with
the results of every batch, and a batch may hold several deliveries or a part
of one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators import cleaning
from fleetlens.operators.cleaning import STAGED_TELEMETRY_COLUMNS
from fleetlens.sources import store

VALUES = [c for c in STAGED_TELEMETRY_COLUMNS if c != "telemetry_key"]


def with_limits(newest: DataFrame, delay_days: int) -> DataFrame:
    """For each delivery the earliest measurement it may still bring; NULL for the first. One row for each week."""
    earlier = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, -1)
    return newest.select("delivery", (F.max("newest").over(earlier) - F.expr(f"INTERVAL {delay_days} DAYS")).alias("earliest"))


def deliveries_sink(spark: SparkSession, path: str, as_of: datetime, lookback_days: int,
                    delay_days: int = 7) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink for readings in order of arrival: cleaned rows in time, each once.

    Under ``path``, ``staged`` holds the new rows of every batch, ``newest``
    the newest measurement of each delivery so far and ``recent`` the rows
    that a later repeat could still match, which are bounded by the delay. A
    batch reads the state of the one before, so a replay changes nothing.
    Readings measured after their own arrival are clock faults and dropped.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        place = lambda name, n=batch_id: f"{path}/{name}/batch_id={n}"
        done = [n for n in store.batches(spark, f"{path}/recent") if n < batch_id]
        sane = batch.where(F.col("timestamp") <= F.col("received_at"))
        rows = cleaning.clean_telemetry(sane, as_of, lookback_days, keep=("received_at",)).withColumn(
            "delivery", F.to_date(F.date_trunc("week", "received_at"))).persist()
        try:
            newest = rows.groupBy("delivery").agg(F.max("measurement_at").alias("newest"))
            if done:
                newest = newest.unionByName(spark.read.parquet(place("newest", done[-1]))).groupBy("delivery").agg(F.max("newest").alias("newest"))
            newest.coalesce(1).write.mode("overwrite").parquet(place("newest"))
            limits = with_limits(spark.read.parquet(place("newest")), delay_days)
            in_time = rows.join(F.broadcast(limits), "delivery").where(F.col("earliest").isNull() | (F.col("measurement_at") >= F.col("earliest")))
            # The key follows from id and time; it is added when the rows are stored.
            fresh = in_time.select(VALUES).distinct()
            recent = spark.read.parquet(place("recent", done[-1])) if done else None
            if recent is not None:
                fresh = fresh.subtract(recent)
            cleaning.with_key(fresh).write.mode("overwrite").option("compression", store.COMPRESSION).parquet(place("staged"))
            fresh = spark.read.parquet(place("staged")).select(VALUES)
            # The last delivery may go on in the next batch, so its own limit still holds.
            limit = limits.agg(F.max_by("earliest", "delivery")).first()[0]
            kept = fresh if recent is None else fresh.unionByName(recent)
            kept = kept if limit is None else kept.where(F.col("measurement_at") >= F.lit(limit))
            kept.write.mode("overwrite").parquet(place("recent"))
        finally:
            rows.unpersist()
        if batch_id not in written:
            written.append(batch_id)
        if len(written) > 2:
            old = written.pop(0)
            for name in ("newest", "recent"):
                store.remove_staging(spark, place(name, old))
    return write


def staged_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """All rows that ``deliveries_sink`` kept."""
    return spark.read.parquet(f"{path}/staged").select(STAGED_TELEMETRY_COLUMNS)
