"""Tests for grid search, model family selection and the end-to-end run."""

from dataclasses import replace

import numpy as np
import pytest

from rarecast import DEFAULTS
from rarecast.operators.learners import Candidate, Learner, expand_grid
from rarecast.plans import cohort
from rarecast.settings import BOOSTING, FOREST, LOGISTIC
from tests.odd_tables import make_patient, patients_table
from tests.support import write_tables

SMALL_GRID_SETTINGS = replace(
    DEFAULTS,
    grids={
        LOGISTIC: {"c": (0.01, 1.0)},
        FOREST: {"max_depth": (2, 4), "trees": (5, 10)},
        BOOSTING: {"learning_rate": (0.1, 0.2), "trees": (5, 10)},
    },
)


def test_last_grid_parameter_varies_fastest():
    grid = [
        (c["max_depth"], c["trees"])
        for c in expand_grid(FOREST, DEFAULTS.grids[FOREST])
    ]
    assert grid == [(5, 100), (5, 200), (5, 300), (10, 100), (10, 200), (10, 300)]


def test_rejects_unknown_families_and_parameters():
    with pytest.raises(ValueError, match="Unknown model family"):
        Candidate("neural_network", {})
    with pytest.raises(ValueError, match="cannot take solver"):
        Candidate(LOGISTIC, {"solver": 1}).validate()


def test_validation_rows_do_not_leak_into_fold_model(spark, tmp_path_factory):
    def fit_trees_by_fold(age_offset):
        """Fit one tree per fold after shifting ages in fold 0, the first fifth of rows by key."""
        ages = [key * 37 % 90 + 0.5 + age_offset * (key < 60) for key in range(300)]
        rows = [
            make_patient(key, age=age, stroke=int(key % 4 == 0))
            for key, age in enumerate(ages)
        ]
        data_dir = write_tables(
            tmp_path_factory.mktemp("folds"), patients=patients_table(rows)
        )
        training_sets = cohort.build_model_inputs(
            spark, data_dir, DEFAULTS, cross_validate=True
        )
        models_by_fold = Learner(training_sets, DEFAULTS).fit(
            [Candidate(FOREST, {"trees": 1, "max_depth": 4})]
        )
        return {fold: models[0].trees[0] for fold, models in models_by_fold.items()}

    baseline = fit_trees_by_fold(0)
    shifted = fit_trees_by_fold(7.3)
    np.testing.assert_allclose(np.array(shifted[0]), np.array(baseline[0]), rtol=1e-12)
    assert list(shifted[1].threshold) != list(baseline[1].threshold)
