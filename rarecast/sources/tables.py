"""Schemas and readers for the input tables in a data folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Schema of a labelled record, in export column order.
RECORD_TYPES = {
    "id": "bigint",
    "gender": "string",
    "age": "double",
    "hypertension": "int",
    "heart_disease": "int",
    "ever_married": "string",
    "work_type": "string",
    "residence_type": "string",
    "avg_glucose_level": "double",
    "bmi": "double",
    "smoking_status": "string",
    "stroke": "int",
}
FEATURE_TYPES = {
    name: dtype for name, dtype in RECORD_TYPES.items() if name not in ("id", "stroke")
}

COLUMN_TYPES = {
    "patients": {**RECORD_TYPES, "clinic_id": "bigint"},
    "score_requests": {
        "request_id": "bigint",
        "patient_id": "bigint",
        "clinic_id": "bigint",
        "requested_at": "timestamp",
        "received_at": "timestamp",
        **FEATURE_TYPES,
    },
    "holdout_scores": {
        "run_id": "bigint",
        "model_family": "string",
        "patient_id": "bigint",
        "label": "int",
        "score": "double",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a file or a folder. Raises if it does not exist."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def as_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in column_types.items())


def file_stream(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    reader = file_stream(spark, files_per_batch).schema(as_ddl(COLUMN_TYPES[name]))
    # The file source accepts a plain path only if it is a folder; a glob also matches one file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
