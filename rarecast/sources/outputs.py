"""Versioned outputs for safe overwrites: write a new version, then commit it with a manifest.

An output is a folder of versions ``v000001``, ``v000002``, ... The latest one that has a
manifest is current. A run that fails midway therefore leaves the previous version current, and
a job can read the output it is replacing. Versions written by earlier runs are never deleted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rarecast.session import run_concurrently, unique_folder_path

MANIFEST = "_manifest.json"


@dataclass(frozen=True)
class Version:
    number: int
    folder: str
    manifest: dict


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path, which support any storage Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{MANIFEST}")


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def _version_numbers(spark: SparkSession, path: str) -> list[int]:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name))


def _version_folder(path: str, number: int) -> str:
    return f"{path}/v{number:06d}"


def _next_version_folder(spark: SparkSession, path: str) -> str:
    return _version_folder(path, max(_version_numbers(spark, path), default=0) + 1)


@contextmanager
def new_version(spark: SparkSession, path: str, **manifest: object) -> Iterator[str]:
    """Yield a new version folder, and commit it if the block exits without an error."""
    folder = _next_version_folder(spark, path)
    yield folder
    _mark_complete(spark, folder, manifest)


@contextmanager
def replace_output(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging folder, then rename it to ``path`` so external tools get a stable path.

    The previous output is archived as a version under ``<path>_earlier``.
    """
    path = path.rstrip("/")
    if exists(spark, path) and not is_complete(spark, path):
        raise FileExistsError(f"{path} exists, and is no earlier output")
    staging_path = unique_folder_path(f"{path}_earlier", "_pending")
    archive_path = f"{path}_earlier"
    yield staging_path
    _mark_complete(spark, staging_path, {})
    if exists(spark, path):
        move(spark, path, _next_version_folder(spark, archive_path))
    move(spark, staging_path, path)


def _mark_complete(spark: SparkSession, folder: str, manifest: dict) -> None:
    fs, staging_path = _resolve_hadoop_path(spark, f"{folder}/{MANIFEST}.pending")
    stream = fs.create(staging_path, False)
    try:
        stream.write(json.dumps(manifest).encode())
    finally:
        stream.close()
    move(spark, f"{folder}/{MANIFEST}.pending", f"{folder}/{MANIFEST}")


def complete_versions(spark: SparkSession, path: str) -> Iterator[Version]:
    """Yield the committed versions of an output, newest first."""
    for number in reversed(_version_numbers(spark, path)):
        folder = _version_folder(path, number)
        fs, manifest_path = _resolve_hadoop_path(spark, f"{folder}/{MANIFEST}")
        if fs.exists(manifest_path):
            stream = fs.open(manifest_path)
            try:
                manifest = json.loads(stream.readAllBytes())
            finally:
                stream.close()
            yield Version(number, folder, manifest)


def current_version(spark: SparkSession, path: str) -> Version | None:
    return next(complete_versions(spark, path), None)


class JobVersionTracker:
    """Tracks the versions written by one job run, so that it only ever deletes its own."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._folders = []

    def write(self, rows: DataFrame, **manifest: object) -> None:
        with new_version(self._spark, self._path, **manifest) as folder:
            rows.write.parquet(folder)
        self._folders.append(folder)

    def retire(self, keep: int) -> None:
        """Delete all but the latest ``keep`` versions, manifest first to prevent partial reads."""
        while len(self._folders) > keep:
            folder = self._folders.pop(0)
            for path in (f"{folder}/{MANIFEST}", folder):
                fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
                fs.delete(hadoop_path, True)


def publish(
    rows: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Write ``rows`` as the current version of the Parquet table at ``path`` and read it back."""
    spark = rows.sparkSession
    with new_version(spark, path) as folder:
        rows.write.options(**options).partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def publish_all(
    tables: Mapping[str, DataFrame], folder: str, *partition_by: str, **options: str
) -> dict[str, DataFrame]:
    """Publish independent tables concurrently, each to ``<folder>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(publish, df, f"{folder}/{name}", *partition_by, **options)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions)))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by :func:`publish`."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"No complete table at {path}")
    return spark.read.parquet(version.folder)
