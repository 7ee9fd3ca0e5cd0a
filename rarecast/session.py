"""Spark session setup, shared storage and the size thresholds used by query plans."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK_KEY = "spark.rarecast.rowsPerTask"
BROADCAST_BYTES_KEY = "spark.rarecast.broadcastBytes"
# The JVM does not JIT-compile methods above this size, so keep generated methods within it.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
COMPILED_METHOD_BYTES = "8000"


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults; spark-submit sets an omitted master."""
    builder = SparkSession.builder.appName("rarecast").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            METHOD_LIMIT: COMPILED_METHOD_BYTES,
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.checkpoint.compress": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(options or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def set_default_huge_method_limit(spark: SparkSession) -> None:
    """Set ``hugeMethodLimit`` on an externally created session, unless already configured."""
    if spark.conf.get(METHOD_LIMIT, None) is None:
        spark.conf.set(METHOD_LIMIT, COMPILED_METHOD_BYTES)


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group is treated as skewed and split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "250000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes for tables that grow with the input."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 << 20)))


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rarecast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(parent: str, name: str) -> str:
    return f"{parent}/{name}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return ``out_dir`` if given, otherwise a unique path in the shared folder."""
    return out_dir or unique_folder_path(shared_folder(spark), job_name)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet to allow column and partition pruning."""
    spark = df.sparkSession
    folder = unique_folder_path(shared_folder(spark), name)
    df.write.partitionBy(*partition_by).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def compute_once[T](func: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``func`` across threads: the first caller computes it while the others block."""
    lock, cached_func = threading.Lock(), cache(func)

    def get_or_compute() -> T:
        with lock:
            return cached_func()

    return get_or_compute


def was_cancelled(error: Exception) -> bool:
    """Return whether ``error`` is a Spark job cancellation, which callers must not suppress."""
    return re.search(r"\bJob \d+ cancelled\b", str(error)) is not None
