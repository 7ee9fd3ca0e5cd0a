"""Tests for the learners against brute-force reference fits and on holdout data."""

from dataclasses import replace

import numpy as np
import pytest

from rarecast import DEFAULTS
from rarecast.kernels.logistic import (
    Penalty,
    TrainingView,
    compute_loss_terms,
    minimise,
)
from rarecast.kernels.splits import RowSampler
from rarecast.operators import trees as tree_growing
from rarecast.operators.learners import Candidate, Learner
from rarecast.operators.splits import allocate_fold_sizes
from rarecast.operators.training_sets import FINAL_FIT
from rarecast.plans import cohort
from rarecast.session import BROADCAST_BYTES_KEY, ROWS_PER_TASK_KEY
from rarecast.settings import BOOSTING, FOREST
from tests import brute_force
from tests.odd_tables import make_patient, patients_table
from tests.support import temporary_spark_conf, to_sorted_pandas, write_tables


@pytest.fixture(scope="module")
def coarse_dir(tmp_path_factory):
    """Write a class-balanced, low-cardinality dataset that SMOTE and binning leave unchanged."""
    rng = np.random.default_rng(5)
    rows = [
        make_patient(
            key,
            stroke=key % 2,
            age=10.0 * rng.integers(1 + key % 2, 7 + key % 2),
            bmi=float(rng.integers(20, 26)),
            hypertension=int(rng.random() < 0.2 + 0.3 * (key % 2)),
            smoking_status=rng.choice(["never", "former", "current"]),
        )
        for key in range(1500)
    ]
    return write_tables(
        tmp_path_factory.mktemp("coarse"), patients=patients_table(rows)
    )


@pytest.fixture(scope="module")
def learner(spark, coarse_dir):
    return Learner(cohort.build_model_inputs(spark, coarse_dir, DEFAULTS), DEFAULTS)


def collect_scores(model, spark, data_dir):
    scored_df = cohort.load_patients(spark, data_dir).select(
        "id", model.score.alias("score")
    )
    return to_sorted_pandas(scored_df, "id").score.to_numpy()


@pytest.mark.parametrize(("trees", "depth"), [(12, 3), (2, 5)])
def test_boosting_matches_exhaustive_split_search(
    spark, coarse_dir, learner, trees, depth
):
    features, labels = (
        data.to_numpy() for data in brute_force.model_inputs(coarse_dir)
    )
    expected = brute_force.boosted_scores(features, labels, 0.2, trees, depth)
    model = learner.train(BOOSTING, learning_rate=0.2, trees=trees, max_depth=depth)
    np.testing.assert_allclose(
        collect_scores(model, spark, coarse_dir), expected, atol=1e-5
    )


def test_deep_forest_learns_positive_rate_per_group(spark, coarse_dir, learner):
    features, labels = brute_force.model_inputs(coarse_dir)
    residuals = labels - collect_scores(learner.train(FOREST), spark, coarse_dir)
    assert (
        residuals.groupby([features.age, features.hypertension]).mean().abs().max()
        < 0.05
    )


@pytest.mark.parametrize(
    "candidate",
    [
        Candidate(FOREST, {"trees": 5, "max_depth": 6}),
        Candidate(BOOSTING, {"trees": 7}),
    ],
    ids=lambda candidate: candidate.family,
)
def test_trees_are_independent_of_partitioning(spark, learner, candidate, monkeypatch):
    (few_tasks_model,) = learner.fit([candidate])[FINAL_FIT]
    monkeypatch.setattr(tree_growing, "HISTOGRAM_BYTES", 10_000)
    with temporary_spark_conf(
        spark, {ROWS_PER_TASK_KEY: "12", BROADCAST_BYTES_KEY: "0"}
    ):
        (many_tasks_model,) = learner.fit([candidate])[FINAL_FIT]
    np.testing.assert_equal(tuple(many_tasks_model.trees), tuple(few_tasks_model.trees))


@pytest.mark.parametrize("family", [FOREST, BOOSTING])
def test_model_is_unchanged_when_fitted_with_larger_candidates(learner, family):
    small = Candidate(family, {"trees": 3, "max_depth": 2})
    larger = [Candidate(family, {"trees": 6, "max_depth": depth}) for depth in (2, 4)]
    features = np.random.default_rng(0).normal(
        0.5, 1, (200, len(learner.sets.layout.terms))
    )
    standalone_model = learner.fit([small])[FINAL_FIT][0]
    batched_model = learner.fit([*larger, small])[FINAL_FIT][-1]
    np.testing.assert_array_equal(
        standalone_model.predict(features), batched_model.predict(features)
    )


def test_feature_importances_match_hand_computed_values(spark, tmp_path):
    """Of 40 rows, the 10 with hypertension and another 10 with heart disease are positive.

    The root squared error is 10. Splitting on hypertension leaves 20/3, then on heart disease, 0.
    """
    rows = [
        make_patient(key, hypertension=int(key < 10), heart_disease=int(key > 29))
        for key in range(40)
    ]
    rows = [
        row | {"stroke": row["hypertension"] + row["heart_disease"]} for row in rows
    ]
    data_dir = write_tables(tmp_path, patients=patients_table(rows))
    training_sets = cohort.build_model_inputs(spark, data_dir, DEFAULTS)
    ensemble = Learner(training_sets, DEFAULTS).train(BOOSTING, trees=1).predictor
    importances = dict(
        zip(
            training_sets.layout.names,
            ensemble.importances(len(training_sets.layout.names)),
        )
    )
    expected = {"remainder__hypertension": 1 / 3, "remainder__heart_disease": 2 / 3}
    assert {
        name: value for name, value in importances.items() if value
    } == pytest.approx(expected)

    (tree,) = ensemble.trees
    forest = ensemble._replace(trees=[tree, tree.cut_off(1)], boosted=False)
    assert sorted(forest.importances(len(importances)))[-2:] == pytest.approx(
        [1 / 3, 2 / 3]
    )
    assert forest.importances(len(importances))[tree.feature[0]] == pytest.approx(2 / 3)


@pytest.mark.parametrize("rows", [1, 7, 65, 10**7 + 3])
@pytest.mark.parametrize(("share", "with_replacement"), [(1.0, True), (0.3, False)])
def test_sampler_matches_expected_distribution_across_cell_sizes(
    rows, share, with_replacement
):
    hashes = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    sampler = RowSampler(np.full(len(hashes), rows), hashes, share, with_replacement)
    counts, mean = sampler.draw(42, 0), rows * share
    assert counts.mean() == pytest.approx(mean, rel=0.015)
    assert counts.var() == pytest.approx(
        mean if with_replacement else mean * (1 - share), rel=0.02
    )
    assert abs(np.corrcoef(counts, sampler.draw(42, 1))[0, 1]) < 0.01


def test_l1_solution_satisfies_kkt_conditions_and_is_sparse():
    rng = np.random.default_rng(1)
    measures = rng.normal(size=(500, 8))
    labels = (measures[:, 0] - measures[:, 1] + rng.logistic(size=500) > 0).astype(int)
    block = {"measures": measures, "label": labels, "bits": np.zeros((500, 1), int)}
    (optimum,) = minimise(
        lambda _, coefs: compute_loss_terms(block, TrainingView(), coefs),
        [Penalty(0.05, True)],
        10,
    )
    gradient = 0.05 * compute_loss_terms(block, TrainingView(), optimum[None])[0, 2:11]
    nonzero = optimum[1:] != 0
    np.testing.assert_allclose(
        gradient[nonzero], -np.sign(optimum[1:][nonzero]), atol=1e-6
    )
    assert (
        (np.abs(gradient[~nonzero]) <= 1).all()
        and nonzero[:2].all()
        and nonzero.sum() < 5
    )
