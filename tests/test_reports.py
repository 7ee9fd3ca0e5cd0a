"""Tests for the supporting tables written by the profile and evaluation reports."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from rarecast import DEFAULTS, plans
from rarecast.plans import profiling_sql
from rarecast.sources import read_published
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_sorted_pandas,
    write_tables,
)

PROFILE_TABLES = {
    "class_balance": profiling_sql.CLASS_BALANCE,
    "measure_histograms": profiling_sql.HISTOGRAMS,
    "measure_densities": profiling_sql.DENSITIES,
    "target_correlations": profiling_sql.TARGET_CORRELATIONS,
    "top_correlation_matrix": profiling_sql.TOP_CORRELATION_MATRIX,
    "indicator_target_counts": profiling_sql.INDICATOR_COUNTS,
    "box_statistics": profiling_sql.BOX_STATISTICS,
    "box_outliers": profiling_sql.BOX_OUTLIERS,
    "age_group_target_counts": profiling_sql.AGE_GROUP_COUNTS,
}


def write_patients_without_columns(odd_dir, tmp_path, *columns):
    patients = pq.read_table(f"{odd_dir}/patients.parquet")
    return write_tables(tmp_path, patients=patients.drop_columns(list(columns)))


def test_profile_writes_source_table_for_each_chart(spark, odd_dir, tmp_path):
    plans.profile_report(spark, odd_dir, out_dir=tmp_path)
    for name, sql in PROFILE_TABLES.items():
        published_df = read_published(spark, f"{tmp_path}/profile/{name}")
        assert_matches_sql(published_df, sql, odd_dir)


def test_saved_stage_reproduces_profile_without_source_data(spark, odd_dir, tmp_path):
    first_dir = f"{tmp_path}/first"
    second_dir = f"{tmp_path}/second"
    summary = plans.profile_saved_stage(spark, odd_dir, out_dir=first_dir).toArrow()
    rerun_df = plans.profile_saved_stage(
        spark, "", out_dir=second_dir, saved=f"{first_dir}/stages/final"
    )
    assert_same_rows(rerun_df.toArrow(), summary)
    totals = summary.to_pandas().groupby("table_name").sum()
    for name, sql in PROFILE_TABLES.items():
        published_df = read_published(spark, f"{second_dir}/profile/{name}")
        assert_matches_sql(published_df, sql, odd_dir)
        assert totals.table_rows[name] == published_df.count()
    assert (
        totals.value_sum["age_group_target_counts"] == totals.value_sum["class_balance"]
    )
    with pytest.raises(FileNotFoundError, match="No complete stage"):
        plans.profile_saved_stage(spark, odd_dir, saved=f"{second_dir}/stages/final")


def test_profile_skips_missing_features(spark, odd_dir, tmp_path):
    data_dir = write_patients_without_columns(
        odd_dir, tmp_path, "bmi", "gender", "heart_disease", "work_type"
    )
    summary = to_sorted_pandas(plans.profile_report(spark, data_dir, out_dir=tmp_path))
    assert set(summary.feature) == {"age", "avg_glucose_level", "hypertension"}
    assert read_published(spark, f"{tmp_path}/profile/failures").isEmpty()


def test_profile_writes_partial_output_when_target_is_missing(spark, odd_dir, tmp_path):
    data_dir = write_patients_without_columns(odd_dir, tmp_path, "stroke")
    assert plans.profile_report(spark, data_dir, out_dir=tmp_path).isEmpty()
    failed_tables = to_sorted_pandas(
        read_published(spark, f"{tmp_path}/profile/failures")
    ).profile_table
    assert set(PROFILE_TABLES) - set(failed_tables) == {
        "measure_histograms",
        "measure_densities",
    }


def test_correlations_can_be_ranked_by_magnitude(spark, odd_dir):
    settings = replace(DEFAULTS, rank_by_magnitude=True)
    ranked = to_sorted_pandas(
        plans.target_correlations(spark, odd_dir, settings), "rank_no"
    ).correlation
    assert (
        ranked.abs().round(9).is_monotonic_decreasing
        and not ranked.is_monotonic_decreasing
    )
