"""Tests for file scans in streaming ingestion. All exports and malformed records are synthetic."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from rarecast import DEFAULTS
from rarecast.sources import read_appended
from rarecast.streaming import exports
from tests.support import temporary_spark_conf

INBOX_SETTINGS = replace(DEFAULTS, export_folder="inbox")
HEADER = "id,stroke,hypertension,heart_disease,gender"
FILES = {
    "long.csv": [HEADER, *["1,0,0,0,Male"] * 40],
    "odd.csv": [HEADER, "", "2,1,0,0,N/A", ",0,0,0,Male", '3,"cut off'],
    "headless.csv": ["", "4,0,0,0,Male"],
    "header only.csv": [HEADER],
    "empty.csv": [],
}


@pytest.fixture
def ingest(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, lines in FILES.items():
        (tmp_path / "inbox" / name).write_text("".join(f"{line}\n" for line in lines))
    with temporary_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        yield lambda: exports.stream_ingest_exports(
            spark, tmp_path, INBOX_SETTINGS, tmp_path / "out"
        )


def test_each_input_line_is_read_once(ingest, monkeypatch):
    def record_counts_and_stop(query):
        input_row_counts.extend(batch.numInputRows for batch in query.recentProgress)
        original_stop(query)

    input_row_counts = []
    original_stop = StreamingQuery.stop
    monkeypatch.setattr(StreamingQuery, "stop", record_counts_and_stop)
    ingest()
    assert sum(input_row_counts) == sum(map(len, FILES.values()))


def test_duplicate_and_malformed_lines_keep_line_numbers_across_splits(
    spark, tmp_path, ingest
):
    records = sorted(ingest().select("id", "line_no", "gender").collect())
    assert records == [
        *[(1, line_no, "Male") for line_no in range(2, 42)],
        (2, 3, None),
    ]
    quarantined_df = read_appended(spark, f"{tmp_path}/out/quarantined_lines").drop(
        "file_id"
    )
    assert sorted(quarantined_df.collect()) == [
        (2, "too_many_fields", "4,0,0,0,Male"),
        (4, "bad_id", ",0,0,0,Male"),
        (5, "malformed", '3,"cut off'),
    ]


def test_batch_is_unpersisted_on_write_success_and_failure(spark, ingest, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("No space left")

    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="No space"
    ):
        patch.setattr(exports, "append_batch", raise_disk_full)
        ingest()
    assert ingest().count() == 41
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
