"""Streaming ingestion of CSV exports from a landing folder."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from rarecast.operators import exports
from rarecast.session import output_folder
from rarecast.settings import DEFAULTS, Settings
from rarecast.sources.appends import append_batch, read_appended
from rarecast.sources.csv_files import number_lines, with_origin
from rarecast.sources.tables import as_ddl, file_stream
from rarecast.streaming.sinks import run_stream

# Lineage columns: the source file path and line number of each loaded record.
ORIGIN_TYPES = {"file_id": "string", "line_no": "bigint"}


def stream_ingest_exports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Append valid records from incoming CSV files to a typed table; quarantine rejected lines.

    Files must be placed in ``export_folder`` atomically, for example by moving them there.
    """
    if not settings.export_folder:
        raise ValueError(
            "Set export_folder to the folder in which the CSV files arrive"
        )
    folder = output_folder(spark, out_dir, "stream")
    records_path = f"{folder}/loaded_records"
    quarantine_path = f"{folder}/quarantined_lines"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as cleanup:
            # Persist so that line counting, header detection and parsing do not reread the files.
            batch_df.persist(StorageLevel.DISK_ONLY)
            cleanup.callback(batch_df.unpersist)
            validated_df = exports.check_lines(
                number_lines(batch_df), settings
            ).persist()
            cleanup.callback(validated_df.unpersist)
            append_batch(exports.valid_records(validated_df), batch_id, records_path)
            append_batch(
                exports.rejected_lines(validated_df), batch_id, quarantine_path
            )

    reader = file_stream(spark, settings.stream_files_per_batch)
    stream_df = with_origin(reader.text(f"{data_dir}/{settings.export_folder}"))
    run_stream(
        spark, stream_df.writeStream.foreachBatch(process_batch), records_path, settings
    )
    return read_appended(
        spark, records_path, as_ddl(ORIGIN_TYPES | exports.record_types(settings))
    )
