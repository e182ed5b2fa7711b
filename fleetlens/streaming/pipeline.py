"""Structured Streaming forms of the staging, fact, metric and monitoring jobs.

Sources are file streams: Parquet readings or gateway CSV files landing in a
folder. Every query keeps its progress in a checkpoint under the shared
checkpoint root, so a restart neither loses nor repeats input.

Sinks that merge (the fact table, window metrics, per-turbine state) run in
``foreachBatch`` and are idempotent: a batch replayed after a failure gives
the same table, which makes the at-least-once delivery of ``foreachBatch``
effectively exactly-once. Appending sinks write each batch to its own
``batch_id=N`` folder with overwrite, so a replayed batch replaces itself.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.columns import nan_to_null, trim_ws
from fleetlens.operators import anomalies, cleaning, facts, incremental, metrics
from fleetlens.sources import landing, store
from fleetlens.sources.tables import READINGS_SCHEMA

EVENT_DELAY = "7 days 1 millisecond"  # a reading exactly seven days old still counts


# ---------------------------------------------------------------- sources


def readings_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw readings arriving as Parquet files anywhere under ``path``, oldest file first."""
    reader = spark.readStream.schema(READINGS_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def landing_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Gateway CSV files landing under ``path`` as (file_name, line_no, line) rows.

    Each file is read whole (a gateway batch file is small) and split into
    numbered lines; ``file_name`` is the path below ``path``.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = reader.load(path).select(F.col("value"), F.col("_metadata.file_path").alias("_path"))
    root = path.rstrip("/") + "/"
    # File paths arrive as URIs (special characters percent-encoded).
    below = F.regexp_replace(F.col("_path"), "^.*?" + _escape(root.split(":", 1)[-1].lstrip("/")), "")
    name = F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B")))  # a plus sign in a path is no space
    lines = files.select(name.alias("file_name"), F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"))
    return lines.select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in ".^$*+?()[]{}|\\" else ch)
    return "".join(out)


# ---------------------------------------------------------------- staging


def stage_stream(stream: DataFrame, as_of: datetime, lookback_days: int, delay: str = EVENT_DELAY) -> DataFrame:
    """Cleaned, keyed readings with exact repeats removed inside event-time state.

    Rows measured after their own arrival are clock faults and are dropped
    (they would push the watermark into the future). Repeats are removed
    with ``dropDuplicatesWithinWatermark`` on every staged column but the key,
    which follows from id and time and is added behind the state. So state
    holds about ``delay`` of keys; a correction with other values is not a
    repeat and passes.
    """
    sane = stream.where(F.col("timestamp") <= F.col("received_at"))
    cleaned = cleaning.clean_telemetry(sane, as_of, lookback_days).drop("telemetry_key")
    return cleaning.with_key(cleaned.withWatermark("measurement_at", delay).dropDuplicatesWithinWatermark(cleaned.columns))


def append_batches(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each batch to ``path/batch_id=N`` (replays overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and release its checkpoint."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def start(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | None = None,
          path: str | None = None, output_mode: str = "append", available_now: bool = True,
          name: str | None = None) -> StreamingQuery:
    """Start a query with a checkpoint; process what is available, then stop."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


# ---------------------------------------------------------------- fact upsert


def fact_versions(cleaned: DataFrame) -> DataFrame:
    """Cleaned readings as fact rows that keep what tells their versions apart."""
    carry = ("received_at", "temperature_c", "rpm", "vibration_index")  # later batches settle ties by them
    return facts.fact_v2(cleaning.performance(cleaned, carry=carry), carry=carry)


def fact_batch(batch: DataFrame, as_of: datetime, lookback_days: int) -> DataFrame:
    """Fact rows of one batch, one per key: the latest arrival, ties by greatest values."""
    cleaned = cleaning.clean_telemetry(batch, as_of, lookback_days, keep=("received_at",))
    return fact_versions(incremental.latest_readings(cleaned))


def refresh_window_metrics(spark: SparkSession, fact_path: str, metrics_path: str, days: list | None) -> None:
    """Recompute one-day window metrics for the touched days and replace those days.

    The metrics come from the stored fact, so a corrected reading counts
    once with its latest version.
    """
    if days == [] or not store.has_data(spark, fact_path):
        return
    fact = store.read_days(spark, fact_path, None if days is None else [str(day) for day in days if day])
    w = F.window("measurement_at", "1 day")
    out = metrics.with_ratio(fact.groupBy("turbine_id", w.alias("w")).agg(*metrics.metric_aggregates()))
    out = out.select("turbine_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     *metrics.METRIC_COLUMNS, F.to_date(F.col("w.start")).alias(store.DAY_COLUMN))
    mode = "dynamic" if days is not None and store.has_data(spark, metrics_path) else "static"
    (out.write.mode("overwrite").option("partitionOverwriteMode", mode).option("compression", store.COMPRESSION)
     .partitionBy(store.DAY_COLUMN).parquet(metrics_path))


def upsert_sink(spark: SparkSession, fact_path: str, as_of: datetime, lookback_days: int,
                metrics_path: str | None = None, in_staging: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink merging each batch into the stored fact, latest arrival winning.

    The stored fact keeps ``received_at`` so a later batch can tell which
    version is newer; only the days a batch touches are rewritten. The merge
    chooses between all versions at once, those within the batch included.

    Given a list ``in_staging``, a day is copied into the table only once a
    batch leaves it alone, which suits streams that keep adding to the same
    days. The list then names the staging folder in use; ``finish_fact``
    copies the rest when the stream has stopped.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = fact_versions(cleaning.clean_telemetry(batch, as_of, lookback_days, keep=("received_at",)))
        result = store.upsert_by_day(spark, fact_path, rows, settle=incremental.latest_of_day, derived=facts.derived_columns(),
                                     copy_later=in_staging is not None)
        if "staging" in result:
            while in_staging:
                store.remove_staging(spark, in_staging.pop())
            in_staging.append(result["staging"])
        if metrics_path is not None:
            refresh_window_metrics(spark, fact_path, metrics_path, result.get("days"))
    return merge


def finish_fact(spark: SparkSession, fact_path: str, in_staging: list[str]) -> None:
    """Copy the days that a stopped stream left in staging into the fact table (see ``upsert_sink``)."""
    store.finish_merge(spark, fact_path)
    while in_staging:
        store.remove_staging(spark, in_staging.pop())


def stored_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The stream-maintained fact in version 2 column order."""
    return store.read_partitioned(spark, fact_path).select(*facts.FACT_V2_COLUMNS)


def window_metrics_stream(facts_stream: DataFrame, delay: str = EVENT_DELAY) -> DataFrame:
    """The three metrics per turbine in one-day tumbling windows over append-only fact rows.

    A stateful windowed aggregate: state per (turbine, window) is kept until
    the watermark passes the window. Run it in update mode to see windows as
    they change. For input with corrections, refresh from the merged fact
    table instead (``upsert_sink`` with a metrics path), so a corrected
    reading counts once.
    """
    w = F.window("measurement_at", "1 day")
    out = (facts_stream.withWatermark("measurement_at", delay)
           .groupBy("turbine_id", w.alias("w")).agg(*metrics.metric_aggregates()))
    return metrics.with_ratio(out).select(
        "turbine_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        *metrics.METRIC_COLUMNS)


# ---------------------------------------------------------------- monitoring


def last_seen(stream: DataFrame) -> DataFrame:
    """Per trimmed turbine id: messages, last measurement and last arrival (stateful aggregate)."""
    tid = trim_ws("turbine_id")
    return stream.where(tid.isNotNull()).groupBy(tid.alias("turbine_id")).agg(
        F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("last_measurement_at"),
        F.max("received_at").alias("last_received_at"))


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The newest complete version that ``replace_rows_sink`` wrote (before a batch), or None."""
    done = [n for n in store.batches(spark, path) if before is None or n < before]
    return spark.read.parquet(f"{path}/batch_id={done[-1]}") if done else None


def replace_rows_sink(spark: SparkSession, path: str, key: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` sink for update-mode aggregates: updated keys replace their stored rows.

    Batch N writes a version of its own from the one before it, so a batch
    that dies and is replayed still finds all other rows. Read the result
    with ``newest_version``. Of the versions written by this sink the last
    two stay.
    """
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        stored = newest_version(spark, path, before=batch_id)
        merged = batch if stored is None else store.upsert(stored, batch, key)
        version = f"{path}/batch_id={batch_id}"
        merged.write.mode("overwrite").parquet(version)
        if version not in written:
            written.append(version)
        if len(written) > 2:
            store.remove_staging(spark, written.pop(0))
    return write


def landing_sink(spark: SparkSession, telemetry_path: str, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """Parse each batch of landed lines; append loaded rows and quarantined lines per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = landing.parse_lines(batch).persist()
        try:
            landing.loaded_rows(parsed).write.mode("overwrite").parquet(f"{telemetry_path}/batch_id={batch_id}")
            landing.quarantined_rows(parsed).write.mode("overwrite").parquet(
                f"{quarantine_path}/batch_id={batch_id}")
        finally:
            parsed.unpersist()
    return write


def anomaly_sink(spark: SparkSession, stats_path: str, out_path: str, as_of: datetime,
                 lookback_days: int, threshold: float = anomalies.Z_THRESHOLD) -> Callable[[DataFrame, int], None]:
    """Score each batch against running per-turbine power statistics.

    Statistics are kept as sums (count, sum, sum of squares), which merge by
    addition; each batch adds its own partial sums, then its readings are
    scored against the updated all-history mean and sample deviation and
    the anomalies are appended for the batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = fact_batch(batch, as_of, lookback_days).persist()
        try:
            v = nan_to_null("power_output_mw")
            part = rows.groupBy("turbine_id").agg(F.count(v).alias("n"), F.sum(v).alias("s"),
                                                  F.sum(v * v).alias("ss"))
            stats_now = f"{stats_path}/batch_id={batch_id}"
            if batch_id > 0 and store.table_exists(spark, f"{stats_path}/batch_id={batch_id - 1}"):
                prev = spark.read.parquet(f"{stats_path}/batch_id={batch_id - 1}")
                part = prev.unionByName(part).groupBy("turbine_id").agg(
                    F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"))
            part.write.mode("overwrite").parquet(stats_now)
            stats = spark.read.parquet(stats_now)
            mean = F.col("s") / F.col("n")
            var = F.try_divide(F.col("ss") - F.col("s") * F.col("s") / F.col("n"), (F.col("n") - 1).cast("double"))
            stats = stats.select(F.col("turbine_id").alias("_tid"), mean.alias("avg_power"),
                                 F.sqrt(F.greatest(var, F.lit(0.0))).alias("std_power"))
            scored = rows.join(stats, rows["turbine_id"].eqNullSafe(stats["_tid"]), "left").drop("_tid")
            z = F.try_divide(v - F.col("avg_power"), F.nullif(F.col("std_power"), F.lit(0.0)))
            out = scored.withColumn("z_score", z).where(F.abs(F.col("z_score")) > F.lit(threshold))
            out.select(*facts.FACT_V2_COLUMNS, "received_at", "avg_power", "std_power", "z_score").write.mode(
                "overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        finally:
            rows.unpersist()
    return write
