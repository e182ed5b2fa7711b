"""Structured Streaming forms of the staging, fact, metric and monitoring jobs."""

from fleetlens.streaming.pipeline import (
    anomaly_sink,
    append_batches,
    fact_batch,
    finish_fact,
    landing_sink,
    landing_stream,
    last_seen,
    newest_version,
    readings_stream,
    refresh_window_metrics,
    replace_rows_sink,
    run_to_end,
    stage_stream,
    start,
    stored_fact,
    upsert_sink,
    window_metrics_stream,
)

__all__ = [
    "anomaly_sink", "append_batches", "fact_batch", "finish_fact", "landing_sink", "landing_stream", "last_seen",
    "newest_version", "readings_stream", "refresh_window_metrics", "replace_rows_sink", "run_to_end", "stage_stream", "start", "stored_fact",
    "upsert_sink", "window_metrics_stream",
]
