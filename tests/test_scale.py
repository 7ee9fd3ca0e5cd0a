"""Scalability tests: bounded task sizes, efficient query plans and state recovery."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from rarecast import plans
from rarecast.operators import blocks, logistic, neighbors
from rarecast.operators.ordered import (
    SLICE_COLUMN,
    with_running_sums,
    slice_by_sorting,
    slice_by_value,
)
from rarecast.operators.skew import join_lookup
from rarecast.session import (
    BROADCAST_BYTES_KEY,
    CHECKPOINT_DIR_KEY,
    ROWS_PER_TASK_KEY,
    output_folder,
    shared_folder,
)
from tests.support import assert_same_rows, temporary_spark_conf, job_name


@pytest.fixture
def skewed(spark):
    """Yield 9,000 rows, a third of them with key 0, targeting about 200 rows per task."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 200).cast("bigint")
    conf = {
        ROWS_PER_TASK_KEY: "200",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_spark_conf(spark, conf):
        yield spark.range(9000).withColumn("key", key)


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def max_group_size(df, *keys):
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("slicing", [slice_by_value, slice_by_sorting], ids=job_name)
def test_skewed_running_sums_use_small_slices_and_match_window_functions(
    skewed, slicing
):
    sliced = slicing(skewed, ["key"], -F.col("id"))
    assert max_group_size(sliced.rows, "key", SLICE_COLUMN) < 400

    window = Window.partitionBy("key")
    expected = {
        "id_through": F.sum("id").over(window.orderBy(F.desc("id"))),
        "id_total": F.sum("id").over(window),
        "id_next": F.lead("id").over(window.orderBy(F.desc("id"))),
    }
    sums_df = with_running_sums(sliced, {"id": F.col("id")}, look_ahead=True)
    assert_same_rows(
        sums_df.select("id", "key", *expected).toArrow(),
        skewed.withColumns(expected).toArrow(),
    )


def test_large_lookup_is_not_broadcast_and_hot_key_is_salted(spark, skewed, capsys):
    lookup_df = spark.range(150).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    keys_df = skewed.drop("id")
    assert "BroadcastHashJoin" in capture_plan(
        join_lookup(keys_df, lookup_df, ["key"]), capsys
    )
    with temporary_spark_conf(spark, {BROADCAST_BYTES_KEY: "100"}):
        joined_df = join_lookup(keys_df, lookup_df, ["key"], "left")
    assert "SortMergeJoin" in capture_plan(joined_df, capsys)
    assert (
        max_group_size(
            joined_df.withColumn("task", F.spark_partition_id()), "key", "task"
        )
        <= 1500
    )
    assert_same_rows(
        joined_df.toArrow(), keys_df.join(lookup_df, "key", "left").toArrow()
    )


def test_duplicate_points_are_capped_before_shuffle(skewed, capsys):
    point_columns = {
        "fit": F.col("id") % 2,
        "measures": F.array(F.col("key") / 2),
        "bits": F.array("key"),
    }
    plan = capture_plan(
        neighbors._cap_duplicates(skewed.withColumns(point_columns), 5), capsys
    )
    assert "row_number(), 6, Partial" in plan


def test_shared_folder_is_default_output_and_required_on_cluster(spark, monkeypatch):
    assert output_folder(spark, None, "job").startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )
    monkeypatch.setattr(spark.conf, "get", lambda _, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(spark)


def test_updated_blocks_are_recovered_after_cache_loss(spark, monkeypatch):
    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 2)
    df = spark.range(100, numPartitions=2).withColumn("fit", F.lit(0))
    with blocks.CachedBlocks(df, lambda table: table["id"].to_numpy()) as cached_blocks:
        for num_updates in range(1, 6):
            cached_blocks.update(lambda pair: (pair[0], pair[1] + 1))
            sums = cached_blocks.reduce(
                lambda pair: [(pair[0], np.sum(pair[1]))], keys=1, values=1
            )
            assert sums == {0: 4950 + 100 * num_updates}
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist(True)


def test_tree_sum_limits_fan_in_per_task(spark, monkeypatch):
    def add_and_track_fan_in(*partial_sums):
        """Add the partial sums and track the maximum number merged by a single task."""
        task_id = TaskContext.get().taskAttemptId()
        totals, task_ids, counts, max_fan_ins = zip(*partial_sums)
        fan_in = sum(
            count if source_id == task_id else 1
            for source_id, count in zip(task_ids, counts)
        )
        return sum(totals), task_id, fan_in, max(fan_in, *max_fan_ins)

    monkeypatch.setattr(blocks, "FAN_IN", 3)
    monkeypatch.setattr(blocks, "operator", SimpleNamespace(add=add_and_track_fan_in))
    pairs = spark.sparkContext.parallelize(
        [(0, (n, None, 1, 1)) for n in range(20)], 20
    )
    ((_, (total, *_, max_fan_in)),) = blocks.tree_sum_by_key(pairs, keys=1).collect()
    assert (total, max_fan_in) == (190, 3)
