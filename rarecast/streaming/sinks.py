"""Streaming table sinks with exactly-once results across restarts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rarecast.settings import Settings
from rarecast.sources.upserts import UpsertWriter, read_upserted

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless a provider is already configured.

    Late rows are never dropped, so state grows with the number of keys and must stay off-heap.
    """
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_PROVIDER_KEY)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, path: str, settings: Settings
) -> None:
    """Run a streaming query until it terminates, checkpointing next to the table at ``path``."""
    interval = settings.stream_interval
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _use_rocksdb_state_store(spark):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{path}_progress")
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to(df: DataFrame, path: str, settings: Settings) -> DataFrame:
    """Append a stream to the Parquet table at ``path``, and return that table."""
    spark = df.sparkSession
    run_stream(
        spark, df.writeStream.format("parquet").option("path", path), path, settings
    )
    return spark.read.schema(df.schema).parquet(path)


def upsert_into(
    df: DataFrame, keys: Sequence[str], path: str, settings: Settings
) -> DataFrame:
    """Upsert a streaming aggregate into the table at ``path``, and return that table.

    Each micro-batch writes only the rows it changed. These hold totals rather than increments,
    so replaying a batch after a crash is idempotent.
    """
    spark = df.sparkSession
    sink = UpsertWriter(spark, keys, path)
    writer = df.writeStream.outputMode("update")
    run_stream(
        spark,
        writer.foreachBatch(lambda batch_df, _: sink.upsert(batch_df)),
        path,
        settings,
    )
    try:
        return read_upserted(spark, path)
    except FileNotFoundError:
        return spark.createDataFrame([], df.schema)
