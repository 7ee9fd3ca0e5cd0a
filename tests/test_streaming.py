"""Tests that streaming matches batch results regardless of micro-batch boundaries or restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from rarecast import DEFAULTS, streaming
from rarecast.sources import upserts
from rarecast.sources.appends import read_appended
from rarecast.streaming import monitoring_sql, requests_sql
from tests.odd_tables import HEADER
from tests.support import assert_matches_sql, job_name

STREAMS = [
    (streaming.stream_score_requests, "score_requests", requests_sql.REQUEST_SCORES),
    (streaming.stream_latest_risk, "score_requests", requests_sql.LATEST_RISK),
    (
        streaming.stream_daily_predictions,
        "score_requests",
        requests_sql.DAILY_PREDICTIONS,
    ),
    (streaming.stream_scaler_statistics, "patients", monitoring_sql.SCALER_STATISTICS),
    (
        streaming.stream_category_target_counts,
        "patients",
        monitoring_sql.CATEGORY_COUNTS,
    ),
    (
        streaming.stream_model_metrics,
        "holdout_scores",
        monitoring_sql.THRESHOLD_METRICS,
    ),
]
ONE_FILE_PER_BATCH_SETTINGS = replace(
    DEFAULTS, stream_files_per_batch=1, export_folder="inbox"
)


def delete_last_commit(out_dir):
    """Simulate a crash after writing the last batch but before committing it to the checkpoint."""
    (commits_dir,) = out_dir.glob("*_progress/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(("job", "table", "sql"), STREAMS, ids=job_name)
def test_stream_output_is_exactly_once_across_restarts(
    spark, odd_dir, tmp_path, job, table, sql
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    source_dir = data_dir / f"{table}.parquet"
    source_dir.mkdir(parents=True)
    for name in ("saved_terms", "saved_nodes"):
        shutil.copy(f"{odd_dir}/{name}.parquet", data_dir)
    rows = pq.read_table(f"{odd_dir}/{table}.parquet")

    pq.write_table(rows.slice(0, 100), source_dir / "first.parquet")
    assert_matches_sql(
        job(spark, data_dir, ONE_FILE_PER_BATCH_SETTINGS, out_dir), sql, data_dir
    )

    delete_last_commit(out_dir)
    pq.write_table(rows.slice(100, 1), source_dir / "second.parquet")
    pq.write_table(rows.slice(101), source_dir / "third.parquet")
    assert_matches_sql(
        job(spark, data_dir, ONE_FILE_PER_BATCH_SETTINGS, out_dir), sql, data_dir
    )


def test_processing_time_trigger_publishes_until_stopped(spark, odd_dir, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    (data_dir / "holdout_scores.parquet").mkdir(parents=True)
    settings = replace(DEFAULTS, stream_interval="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_model_metrics, spark, data_dir, settings, out_dir
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for name in ("first", "second"):
                staged_file = shutil.copy(
                    f"{odd_dir}/holdout_scores.parquet", tmp_path / name
                )
                staged_file.rename(
                    data_dir / "holdout_scores.parquet" / f"{name}.parquet"
                )
                query.processAllAvailable()
                metrics_df = upserts.read_upserted(spark, f"{out_dir}/model_metrics")
                assert_matches_sql(
                    metrics_df, monitoring_sql.THRESHOLD_METRICS, data_dir
                )
            assert "rocksdb" in query.lastProgress.json
        finally:
            query.stop()
        assert future.result().count() == metrics_df.count()


def test_each_export_file_is_ingested_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    out_dir = tmp_path / "out"
    inbox.mkdir()

    def ingest_and_collect():
        records_df = streaming.stream_ingest_exports(
            spark, tmp_path, ONE_FILE_PER_BATCH_SETTINGS, out_dir
        )
        return sorted((row.id, row.stroke, row.line_no) for row in records_df.collect())

    assert ingest_and_collect() == []
    # These exports, including the malformed records, are synthetic test data.
    monday_csv = (
        f'{HEADER}\n1,Male,61,0,1,Yes,Office,Urban,90,N/A,never,1\n2,"cut off\n'
    )
    (inbox / "monday.csv").write_text(monday_csv)
    assert ingest_and_collect() == [(1, 1, 2)]

    delete_last_commit(out_dir)
    (inbox / "monday again.csv").write_text(monday_csv)
    (inbox / "tuesday.csv").write_text(
        "STROKE,id,heart_disease,hypertension\r\n\r\n0,3,0,0\r\n"
    )
    (inbox / "empty.csv").write_text("")
    assert ingest_and_collect() == [(1, 1, 2), (1, 1, 2), (3, 0, 3)]
    quarantined_rows = (
        read_appended(spark, f"{out_dir}/quarantined_lines").drop("file_id").collect()
    )
    assert quarantined_rows == [(3, "malformed", '2,"cut off')] * 2


def test_compaction_preserves_upserts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_VERSIONS_TO_MERGE", 2)
    path, expected = f"{tmp_path}/table", {}
    writer = upserts.UpsertWriter(spark, ["key"], path)
    for updates in (
        {1: "a", 2: "b"},
        {2: "c", None: "d"},
        {3: "e"},
        {None: "f", 1: "g"},
    ):
        updates_df = spark.createDataFrame(updates.items(), "key int, value string")
        writer.upsert(updates_df)
        expected |= updates
        actual = upserts.read_upserted(spark, path).collect()
        assert len(actual) == len(expected) and dict(actual) == expected


def test_long_running_writer_deletes_only_its_own_old_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_VERSIONS_TO_MERGE", 5)
    upserts.UpsertWriter(spark, ["id"], str(tmp_path)).upsert(spark.range(-1, 0))
    writer = upserts.UpsertWriter(spark, ["id"], str(tmp_path))
    for batch_id in range(50):
        writer.upsert(spark.range(batch_id, batch_id + 1, numPartitions=1))
    retained_versions = sorted(int(path.name[1:]) for path in tmp_path.iterdir())
    assert retained_versions == [1, *range(42, 52)]
    assert upserts.read_upserted(spark, str(tmp_path)).count() == 51
