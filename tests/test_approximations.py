"""Test that approximate jobs stay within their documented error bounds."""

import numpy as np
import pyarrow as pa
import pytest

from rarecast import plans
from rarecast.operators import roc
from rarecast.plans import profiling_sql
from rarecast.session import ROWS_PER_TASK_KEY
from rarecast.settings import BOOSTING, FOREST, LOGISTIC
from rarecast.sources.tables import COLUMN_TYPES, read_table
from tests import brute_force, odd_tables
from tests.support import temporary_spark_conf, to_sorted_pandas, run_sql, write_tables

MODEL_KEYS = ["run_id", "model_family"]


def assert_is_near_quantile(estimate, values, quantile, rank_error):
    assert (values < estimate - 1e-9).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values > estimate + 1e-9).sum() <= (1 - quantile + rank_error) * len(
        values
    ) + 1


def test_approx_quartiles_are_within_rank_error(spark, data_dir):
    keys = ["clinic_id", "stroke", "measure"]
    values = brute_force.load_cleaned_patients(data_dir).melt(
        keys[:2], brute_force.MEASURES, "measure"
    )
    groups = values.dropna().groupby(keys).value
    box_stats = to_sorted_pandas(
        plans.approx_box_statistics(spark, data_dir), *keys
    ).set_index(keys)
    assert list(box_stats.index) == list(groups.groups)
    for key, group in groups:
        stats = box_stats.loc[key]
        assert stats.value_count == len(group)
        assert (stats.minimum, stats.maximum) == pytest.approx(
            (group.min(), group.max())
        )
        assert stats.drop("value_count").is_monotonic_increasing
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert_is_near_quantile(stats[name], group, quantile, 0.001)


def test_approx_densities_match_exact_within_tolerance(spark, data_dir):
    keys = ["measure", "point_no"]
    approx = to_sorted_pandas(plans.approx_measure_densities(spark, data_dir), *keys)
    exact = run_sql(profiling_sql.DENSITIES, data_dir).to_pandas().sort_values(keys)
    peaks = exact.groupby("measure").density.transform("max").to_numpy()
    np.testing.assert_allclose(approx.x, exact.x, atol=1e-9)
    assert (np.abs(approx.density - exact.density.to_numpy()) <= 0.01 * peaks).all()
    ages = brute_force.load_cleaned_patients(data_dir).age.dropna()
    assert approx.bandwidth[0] == pytest.approx(ages.std() * len(ages) ** -0.2)


@pytest.fixture(params=["odd", "large"])
def scores_dir(request, spark, odd_dir, tmp_path):
    """Yield a directory of edge-case scores, or of enough dispersed, clustered and tied scores to bin."""
    if request.param == "odd":
        yield odd_dir
        return
    rng = np.random.default_rng(3)
    labels = (rng.random(20_000) < 0.3).astype(int)
    base_scores = 1 / (1 + np.exp(-rng.normal(labels, 1.0)))
    scores_by_family = {
        LOGISTIC: base_scores,
        FOREST: 0.5 + base_scores * 1e-7,
        BOOSTING: base_scores.round(2),
    }
    rows = [
        (1, family, 0, label, score)
        for family, scores in scores_by_family.items()
        for label, score in zip(labels.tolist(), scores.tolist())
    ]
    holdout_scores = odd_tables.table(rows, COLUMN_TYPES["holdout_scores"])
    with temporary_spark_conf(spark, {ROWS_PER_TASK_KEY: "3000"}):
        yield write_tables(tmp_path, holdout_scores=holdout_scores)


@pytest.mark.parametrize("scores_dir", ["large"], indirect=True)
def test_binning_merges_dispersed_but_not_clustered_scores(spark, scores_dir):
    binned_counts = roc.count_binned_scores(
        read_table(spark, scores_dir, "holdout_scores"), MODEL_KEYS
    )
    n_distinct = (
        to_sorted_pandas(binned_counts.rows).groupby("model_family").score.nunique()
    )
    assert n_distinct[LOGISTIC] <= roc.SCORE_BINS < n_distinct[FOREST]
