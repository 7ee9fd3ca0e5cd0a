"""Append-only Parquet tables partitioned by batch ID, with exactly-once writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarecast.session import unique_folder_path
from rarecast.sources.outputs import exists, move

BATCH_ID_COLUMN = "batch_id"


def append_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Atomically append ``df`` as a batch partition, unless that partition already exists."""
    spark = df.sparkSession
    partition_path = f"{path}/{BATCH_ID_COLUMN}={batch_id}"
    if not exists(spark, partition_path):
        # Readers ignore names that start with an underscore.
        staging_path = unique_folder_path(path, "_pending")
        df.write.parquet(staging_path)
        move(spark, staging_path, partition_path)


def read_appended(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read all batches. With a ``schema``, a table with no batches is empty, not an error."""
    folders = [] if schema and not exists(spark, path) else [path]
    return spark.read.load(folders, "parquet", schema).drop(BATCH_ID_COLUMN)
