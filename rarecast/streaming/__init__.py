"""Streaming jobs. Each takes the same arguments as the batch jobs and returns its output table.

A job processes all available data and then stops, unless ``stream_interval`` is set. When
restarted with the same ``out_dir``, it resumes from its checkpoint.
"""

from rarecast.streaming.exports import stream_ingest_exports
from rarecast.streaming.monitoring import (
    stream_category_target_counts,
    stream_model_metrics,
    stream_scaler_statistics,
)
from rarecast.streaming.requests import (
    stream_daily_predictions,
    stream_latest_risk,
    stream_score_requests,
)

__all__ = [
    "stream_category_target_counts",
    "stream_daily_predictions",
    "stream_ingest_exports",
    "stream_latest_risk",
    "stream_model_metrics",
    "stream_scaler_statistics",
    "stream_score_requests",
]
