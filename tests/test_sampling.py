"""Tests for data splits, nearest neighbours and oversampling against their definitions."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rarecast.operators import neighbors, splits
from tests import brute_force
from tests.support import to_sorted_pandas

CLASS_SIZES = st.dictionaries(
    st.sampled_from([0, 1]), st.integers(1, 10**13), min_size=1
)


def make_labelled_rows(spark, count, step=1):
    return spark.range(0, count * step, step).withColumn(
        "y", (F.col("id") % 7 == 0).cast("int")
    )


def held_out(split_df):
    return {row.id for row in split_df.where(F.col("split") == splits.TEST).collect()}


@given(CLASS_SIZES)
def test_holdout_counts_are_proportional_and_sum_to_holdout_size(sizes):
    total = sum(sizes.values())
    counts = splits.allocate_holdout_counts(sizes, 0.2)
    holdout_size = -(-total // 5)
    assert sum(counts.values()) == holdout_size
    assert all(
        abs(counts[label] * total - size * holdout_size) < total
        for label, size in sizes.items()
    )


@given(CLASS_SIZES, st.integers(2, 10))
def test_folds_differ_by_at_most_one_row(sizes, folds):
    fold_sizes = splits.allocate_fold_sizes(sizes, folds)
    assert {label: sum(counts) for label, counts in fold_sizes.items()} == sizes
    assert all(
        np.ptp(counts) <= 1
        for counts in [*fold_sizes.values(), np.sum(list(fold_sizes.values()), axis=0)]
    )


def test_round_robin_fold_allocation_continues_across_classes():
    assert splits.allocate_fold_sizes({0: 13, 1: 7}, 5) == {
        0: [3, 3, 3, 2, 2],
        1: [1, 1, 1, 2, 2],
    }


def test_split_depends_on_fraction_and_seed_but_not_row_order(spark):
    df = make_labelled_rows(spark, 20_000)
    holdout_ids = held_out(splits.stratified_split(df, "id", "y", 0.3, 1))
    assert len(holdout_ids) == 6000
    assert np.abs(np.bincount([key // 2000 for key in holdout_ids]) - 600).max() < 90
    assert holdout_ids == held_out(
        splits.stratified_split(df.repartition(3), "id", "y", 0.3, 1)
    )
    assert (
        len(holdout_ids & held_out(splits.stratified_split(df, "id", "y", 0.3, 2)))
        < 2100
    )


@pytest.mark.parametrize("step", [1, 5, 2**32])
def test_stable_split_preserves_assignments_when_rows_are_added(spark, step):
    ids_before = held_out(
        splits.stable_split(make_labelled_rows(spark, 3000, step), "id", 0.2, 42)
    )
    ids_after = held_out(
        splits.stable_split(make_labelled_rows(spark, 6000, step), "id", 0.2, 42)
    )
    assert ids_before == {key for key in ids_after if key < 3000 * step}
    assert abs(len(ids_before) - 600) <= 2 * math.sqrt(3000)


def load_minority_features_and_distances(data_dir):
    """Return the scaled features and pairwise distances of the positive rows, indexed by id."""
    features, labels = brute_force.model_inputs(data_dir)
    points = brute_force.standardise(features, features)[labels == 1]
    return points, pd.DataFrame(
        brute_force.pairwise_distances(points), points.index, points.index
    )


def between(distances, source_ids, target_ids):
    return distances.to_numpy()[
        distances.index.get_indexer(source_ids), distances.index.get_indexer(target_ids)
    ]


def validate_and_get_distances(neighbors_df, data_dir):
    """Validate the neighbour lists and return actual and brute-force distances, one row per id."""
    actual, (_, distances) = to_sorted_pandas(
        neighbors_df, "id", "neighbor_no"
    ), load_minority_features_and_distances(data_dir)
    assert list(actual.id) == list(distances.index.repeat(5))
    assert list(actual.neighbor_no) == [1, 2, 3, 4, 5] * len(distances)
    assert actual.neighbor_id.isin(distances.index).all()
    assert not actual.duplicated(["id", "neighbor_id"]).any()
    np.testing.assert_allclose(
        actual.distance, between(distances, actual.id, actual.neighbor_id)
    )
    return actual.distance.to_numpy().reshape(-1, 5), np.sort(distances)[:, :5]
