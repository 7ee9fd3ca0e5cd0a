"""Streaming jobs that score incoming requests.

Requests can arrive days late or be redelivered and must still be counted exactly once, so these
streams use no watermark and keep their keys in state indefinitely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.operators.metrics import with_prediction
from rarecast.session import output_folder
from rarecast.settings import CLINIC, DEFAULTS, Settings
from rarecast.sources.model_store import read_logistic
from rarecast.sources.tables import stream_table
from rarecast.streaming.sinks import append_to, upsert_into

SECONDS_PER_DAY = 86_400


def _score_request_stream(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    score = read_logistic(spark, data_dir, settings.age_bins).score.alias("score")
    requests_df = stream_table(
        spark, data_dir, "score_requests", settings.stream_files_per_batch
    )
    scored_df = requests_df.select(
        "request_id", "patient_id", CLINIC, "requested_at", score
    )
    return with_prediction(scored_df)


def _deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    return requests_df.dropDuplicates(["request_id"])


def _utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Score requests with the logistic model and append the deduplicated results to a table."""
    scored_df = _score_request_stream(spark, data_dir, settings).drop(CLINIC)
    path = f"{output_folder(spark, out_dir, 'stream')}/scored_requests"
    return append_to(_deduplicate_requests(scored_df), path, settings)


def stream_latest_risk(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert each patient's latest risk score by event time, regardless of arrival order."""
    latest_request = F.max(
        F.struct("requested_at", "request_id", "score", "prediction")
    )
    latest_risk_df = (
        _score_request_stream(spark, data_dir, settings)
        .filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(latest_request.alias("latest"))
        .select("patient_id", "latest.*")
        .select("patient_id", "request_id", "requested_at", "score", "prediction")
    )
    path = f"{output_folder(spark, out_dir, 'stream')}/current_risk"
    return upsert_into(latest_risk_df, ["patient_id"], path, settings)


def stream_daily_predictions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert daily request and prediction aggregates per clinic. Late data updates past days."""
    daily_df = (
        _deduplicate_requests(_score_request_stream(spark, data_dir, settings))
        .groupBy(CLINIC, _utc_date("requested_at").alias("request_day"))
        .agg(
            F.count("*").alias("requests"),
            F.sum("prediction").alias("predicted_positive"),
            F.avg("score").alias("mean_score"),
        )
    )
    path = f"{output_folder(spark, out_dir, 'stream')}/daily_predictions"
    return upsert_into(daily_df, [CLINIC, "request_day"], path, settings)
