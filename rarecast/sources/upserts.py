"""Merge-on-read keyed tables, where an upsert writes only the changed rows as a new version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarecast.functions.frames import union_all
from rarecast.sources.outputs import JobVersionTracker, Version, complete_versions

# Readers merge at most this many versions; the next write compacts them into a full snapshot.
MAX_VERSIONS_TO_MERGE = 10


def _versions_since_snapshot(spark: SparkSession, path: str) -> list[Version]:
    """Return the latest full snapshot and all later versions, newest first."""
    active_versions = []
    for version in complete_versions(spark, path):
        active_versions.append(version)
        if version.manifest["whole"]:
            break
    return active_versions


def _get_latest_per_key(
    dfs_newest_first: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    if len(dfs_newest_first) == 1:
        return dfs_newest_first[0]
    union_df = union_all(
        df.withColumn("_age", F.lit(age)) for age, df in enumerate(dfs_newest_first)
    )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("_age"))
    return (
        union_df.withColumn("_rank", rank)
        .filter(F.col("_rank") == 1)
        .drop("_age", "_rank")
    )


class UpsertWriter:
    """Upserts rows into the table at ``path`` for the duration of one job run."""

    def __init__(self, spark: SparkSession, keys: Sequence[str], path: str):
        self._keys = list(keys)
        self._path = path
        self._own = JobVersionTracker(spark, path)

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows by key. ``updates_df`` must contain one row per key."""
        spark = updates_df.sparkSession
        active_versions = _versions_since_snapshot(spark, self._path)
        is_snapshot = (
            not active_versions or len(active_versions) >= MAX_VERSIONS_TO_MERGE
        )
        existing_dfs = (
            [spark.read.parquet(version.folder) for version in active_versions]
            if is_snapshot
            else []
        )
        merged_df = _get_latest_per_key([updates_df, *existing_dfs], self._keys)
        self._own.write(merged_df, keys=self._keys, whole=is_snapshot)
        # Retain recently superseded versions, since concurrent readers may still be using them.
        self._own.retire(keep=2 * MAX_VERSIONS_TO_MERGE)


def read_upserted(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest row for each key of a table written by :class:`UpsertWriter`."""
    active_versions = _versions_since_snapshot(spark, path)
    if not active_versions:
        raise FileNotFoundError(f"No complete table at {path}")
    version_dfs = [spark.read.parquet(version.folder) for version in active_versions]
    return _get_latest_per_key(version_dfs, active_versions[0].manifest["keys"])
