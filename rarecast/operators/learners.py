"""Hyperparameter definitions and model training on oversampled training sets."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.kernels.logistic import Penalty, TrainingView
from rarecast.kernels.predictors import Ensemble, LinearPredictor
from rarecast.kernels.splits import TreeParams
from rarecast.operators.blocks import limit_partition_size
from rarecast.operators.deep_forests import grow_deep_forests
from rarecast.operators.logistic import fit_logistic
from rarecast.operators.models import Model, Predictor
from rarecast.operators.oversampling import (
    generate_synthetic_rows,
    union_with_synthetic,
)
from rarecast.operators.training_sets import FINAL_FIT, TrainingSets
from rarecast.operators.trees import (
    train_boosted_trees,
    train_random_forests,
    aggregate_into_cells,
)
from rarecast.session import compute_once
from rarecast.settings import (
    BOOSTING,
    FOREST,
    LOGISTIC,
    Settings,
    validate_model_family,
)


class ParameterSpec(NamedTuple):
    default: object
    sql_type: str
    allows: Callable[[object], bool]


def _int_parameter(default: int, *special_values: float) -> ParameterSpec:
    return ParameterSpec(
        default,
        "int",
        lambda x: type(x) is int and 0 < x < 2**31 or x in special_values,
    )


def _float_parameter(default: float | None, max_value: float) -> ParameterSpec:
    return ParameterSpec(
        default, "double", lambda x: type(x) in (int, float) and 0 < x <= max_value
    )


# If feature_share is unset, each split considers sqrt(number of features) features.
PARAMETERS = {
    LOGISTIC: {
        "c": _float_parameter(1.0, 1e9),
        "penalty": ParameterSpec("l2", "string", lambda x: x in ("l1", "l2")),
    },
    FOREST: {
        "max_depth": _int_parameter(10, math.inf),
        "trees": _int_parameter(100),
        "feature_share": _float_parameter(None, 1),
        "min_leaf_rows": _int_parameter(1),
        "row_share": _float_parameter(1.0, 1),
    },
    BOOSTING: {
        "learning_rate": _float_parameter(0.1, 1),
        "max_depth": _int_parameter(3),
        "trees": _int_parameter(100),
        "feature_share": _float_parameter(1.0, 1),
        "min_leaf_rows": _int_parameter(1),
        "row_share": _float_parameter(1.0, 1),
    },
}

# Maps each fit ID to one predictor per candidate.
PredictorsByFit = dict[int, list[Predictor]]


@dataclass(frozen=True)
class Candidate:
    """A model family and its hyperparameter overrides."""

    family: str
    chosen: Mapping[str, object]

    def __post_init__(self) -> None:
        validate_model_family(self.family)
        for name in self.chosen.keys() - PARAMETERS[self.family]:
            supported = ", ".join(PARAMETERS[self.family])
            raise ValueError(f"{self.family} cannot take {name}; it has {supported}")

    def __getitem__(self, name: str):
        return self.chosen.get(name, PARAMETERS[self.family][name].default)

    def __str__(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in self.chosen.items())

    @property
    def is_usable(self) -> bool:
        return all(
            PARAMETERS[self.family][name].allows(self[name]) for name in self.chosen
        )

    def validate(self) -> None:
        if not self.is_usable:
            raise ValueError(f"{self.family} cannot take {self}")

    def listed(self, name: str) -> object:
        """Return an override's value for reporting, or None if unset, invalid or infinite."""
        if name not in self.chosen or self[name] == math.inf:
            return None
        return self[name] if PARAMETERS[self.family][name].allows(self[name]) else None


def expand_grid(family: str, grid: Mapping[str, Sequence]) -> list[Candidate]:
    """Return a candidate per combination of grid values, with the last parameter varying fastest."""
    return [
        Candidate(family, dict(zip(grid, values))) for values in product(*grid.values())
    ]


def fit_linear(
    sets: TrainingSets, penalties: Sequence[Penalty], synthetic: DataFrame | None = None
) -> PredictorsByFit:
    """Train logistic regression for every fit that contains both classes.

    Classes are balanced with the ``synthetic`` rows if given, or with class weights otherwise.
    Real rows are stored in one part per fold, shared across fits. Each fit's synthetic rows
    are stored in a separate part with a negative ID.
    """
    rows = sets.rows.filter(F.col("fold") != FINAL_FIT).withColumnRenamed(
        "fold", "part"
    )
    rows = limit_partition_size(rows.drop("id"))
    if synthetic is not None:
        rows = union_with_synthetic(
            rows, synthetic.withColumn("part", FINAL_FIT - 1 - F.col("fit"))
        )
    views = {}
    for fit_id, fit in sets.fits.items():
        if fit.minority_rows:
            parts = [*(set(range(sets.folds)) - {fit_id}), FINAL_FIT - 1 - fit_id]
            weights = fit.class_weights if synthetic is None else (1.0, 1.0)
            views[fit_id] = TrainingView(
                parts, fit.scaler.centers, fit.scaler.spreads, weights
            )
    solutions = fit_logistic(rows, views, penalties, len(sets.layout.terms))
    return {
        fit: [LinearPredictor(float(row[0]), row[1:]) for row in coefs]
        for fit, coefs in solutions.items()
    }


class Learner:
    """Trains candidates on SMOTE-balanced rows shared by all model families."""

    def __init__(self, sets: TrainingSets, settings: Settings):
        self.sets, self.settings = sets, settings
        self._synthetic = generate_synthetic_rows(sets, settings)
        self._balanced = union_with_synthetic(sets.fitting_rows(), self._synthetic)
        self._cells = compute_once(
            lambda: aggregate_into_cells(sets, self._balanced, settings)
        )

    def fit(self, candidates: Sequence[Candidate]) -> PredictorsByFit:
        """Train a batch of candidates from the same model family for every fit."""
        for candidate in candidates:
            candidate.validate()
        trainers = {
            LOGISTIC: self._logistic,
            FOREST: self._forests,
            BOOSTING: self._boosted,
        }
        return trainers[candidates[0].family](candidates)

    def final_model(self, family: str, predictor: Predictor) -> Model:
        """Build a model from a final-fit predictor and that fit's preprocessing."""
        terms = self.sets.fits[FINAL_FIT].scaler.scale_terms(self.sets.layout.terms)
        return Model(family, terms, self.settings.age_bins, predictor)

    def train(self, family: str, **parameters: object) -> Model:
        """Train one model with the given hyperparameters on all training rows."""
        return self.final_model(
            family, self.fit([Candidate(family, parameters)])[FINAL_FIT][0]
        )

    def _logistic(self, candidates: Sequence[Candidate]) -> PredictorsByFit:
        penalties = [
            Penalty(candidate["c"], candidate["penalty"] == "l1")
            for candidate in candidates
        ]
        return fit_linear(self.sets, penalties, self._synthetic)

    def _growth(self, candidate: Candidate) -> TreeParams:
        num_features = len(self.sets.layout.terms)
        fraction = candidate["feature_share"]
        return TreeParams(
            candidate["trees"],
            candidate["max_depth"],
            max(int(num_features * fraction if fraction else num_features**0.5), 1),
            candidate["min_leaf_rows"],
            candidate["row_share"],
            candidate["learning_rate"] if candidate.family == BOOSTING else 1.0,
            self.settings.seed,
        )

    def _forests(self, candidates: Sequence[Candidate]) -> PredictorsByFit:
        """Train forests, deriving depth-limited ones that differ only in size from the largest."""
        tree_params = [self._growth(candidate) for candidate in candidates]
        ensembles, depth_limited = {}, [
            params for params in tree_params if params.max_depth < math.inf
        ]
        for params in sorted({*tree_params} - {*depth_limited}):
            deep_forests = grow_deep_forests(self._cells(), self._balanced, params)
            ensembles |= {(fit, params): forest for fit, forest in deep_forests.items()}
        for group in _group_tree_params(depth_limited, trees=0, max_depth=0):
            depths = {params.max_depth for params in group}
            max_params = max(group)._replace(max_depth=max(depths))
            for fit, trees in train_random_forests(self._cells(), max_params).items():
                pruned = {
                    depth: [tree.cut_off(depth) for tree in trees] for depth in depths
                }
                for params in group:
                    ensembles[fit, params] = Ensemble(
                        pruned[params.max_depth][: params.trees], False
                    )
        return {
            fit: [ensembles[fit, params] for params in tree_params]
            for fit in self.sets.fits
        }

    def _boosted(self, candidates: Sequence[Candidate]) -> PredictorsByFit:
        """Train boosted ensembles; those differing only in tree count are prefixes of the longest."""
        tree_params = [self._growth(candidate) for candidate in candidates]
        groups = _group_tree_params(tree_params, trees=0)
        ensembles = {
            (fit, params): Ensemble(trees[: params.trees], boosted=True)
            for fit, trees_per_group in train_boosted_trees(
                self._cells(), [max(g) for g in groups]
            ).items()
            for trees, group in zip(trees_per_group, groups)
            for params in group
        }
        return {
            fit: [ensembles[fit, params] for params in tree_params]
            for fit in self.sets.fits
        }


def _group_tree_params(
    tree_params: Sequence[TreeParams], **ignored_fields: int
) -> list[list[TreeParams]]:
    groups = {}
    for params in tree_params:
        groups.setdefault(params._replace(**ignored_fields), []).append(params)
    return list(groups.values())
