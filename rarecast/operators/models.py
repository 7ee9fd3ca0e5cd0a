"""Fitted models bundled with their preprocessing, and scoring helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.bins import Bins
from rarecast.functions.frames import create_local_df, union_all
from rarecast.functions.numbers import balanced_sum, sigmoid
from rarecast.kernels.batches import build_feature_matrix, list_array_to_matrix
from rarecast.kernels.predictors import Ensemble, LinearPredictor, predict_by_fit
from rarecast.operators.deep_forests import DeepForest
from rarecast.operators.features import INTERCEPT, FeatureLayout, FeatureSpec
from rarecast.settings import AGE_GROUP

Predictor = LinearPredictor | Ensemble | DeepForest


def scores_by_fit(
    rows: DataFrame,
    predictors: Mapping[int, Sequence[Predictor]],
    layout: FeatureLayout,
) -> DataFrame:
    """Score each scaled row once per predictor of its ``fit``, adding ``slot`` and ``score``."""
    scorers = {
        LinearPredictor: _linear_scores,
        Ensemble: _tree_scores,
        DeepForest: _deep_forest_scores,
    }
    by_type = {}
    for fit, fit_predictors in predictors.items():
        for slot, predictor in enumerate(fit_predictors):
            by_type.setdefault(type(predictor), {}).setdefault(fit, {})[
                slot
            ] = predictor
    scored_dfs = [
        scorers[predictor_type](rows, fitted, layout)
        for predictor_type, fitted in by_type.items()
    ]
    return union_all(df.select(*rows.columns, "slot", "score") for df in scored_dfs)


def _linear_scores(
    rows: DataFrame, fitted: Mapping[int, Mapping], layout: FeatureLayout
) -> DataFrame:
    coef_rows = [
        (fit, slot, *predictor)
        for fit, by_slot in fitted.items()
        for slot, predictor in by_slot.items()
    ]
    schema = "fit int, slot int, intercept double, weights array<double>"
    products = [
        value * F.col("weights")[i] for i, value in enumerate(layout.values(rows))
    ]
    joined = rows.join(
        F.broadcast(create_local_df(rows.sparkSession, coef_rows, schema)), "fit"
    )
    return joined.withColumn(
        "score", sigmoid(balanced_sum([F.col("intercept"), *products]))
    )


def _tree_scores(
    rows: DataFrame, fitted: Mapping[int, Mapping], layout: FeatureLayout
) -> DataFrame:
    ensembles = {fit: list(by_slot.values()) for fit, by_slot in fitted.items()}
    slots = list(next(iter(fitted.values())))
    bit_count = layout.bit_count

    def predict(fit: pa.Array, measures: pa.Array, bits: pa.Array) -> pa.Array:
        return predict_by_fit(
            ensembles, fit.to_numpy(), build_feature_matrix(measures, bits, bit_count)
        )

    scores = F.arrow_udf(predict, "array<double>")("fit", "measures", "bits")
    # Sort by fit: tree scoring is several times faster on single-fit batches than on mixed ones.
    sorted_rows = rows.sortWithinPartitions("fit") if len(fitted) > 1 else rows
    exploded = sorted_rows.select("*", F.posexplode(scores).alias("place", "score"))
    return exploded.withColumn("slot", F.lit(slots)[F.col("place")])


def _deep_forest_scores(
    rows: DataFrame, fitted: Mapping[int, Mapping], layout: FeatureLayout
) -> DataFrame:
    features = layout.values(rows)
    return union_all(
        forest.score(rows.filter(F.col("fit") == fit), features).withColumn(
            "slot", F.lit(slot)
        )
        for fit, by_slot in fitted.items()
        for slot, forest in by_slot.items()
    )


@dataclass(frozen=True)
class Model:
    """Scores raw records, using ``terms`` and ``age_bins`` to build the predictor's features."""

    family: str
    terms: tuple[FeatureSpec, ...]
    age_bins: Bins
    predictor: Predictor

    def with_score(self, records: DataFrame) -> DataFrame:
        """Add a ``score`` column for any predictor type. Missing input columns are treated as null."""
        source_columns = {
            term.source_column for term in self.terms if term.kind != INTERCEPT
        }
        missing_columns = sorted(
            source_columns
            - {AGE_GROUP, *map(str.lower, records.columns), *records.columns}
        )
        records = records.withColumns(
            dict.fromkeys(missing_columns, F.lit(None).cast("string"))
        )
        if isinstance(self.predictor, DeepForest):
            features = [term.value(self.age_bins) for term in self.terms]
            return self.predictor.score(records, features).drop(*missing_columns)
        return records.withColumn("score", self.score).drop(*missing_columns)

    @property
    def score(self) -> Column:
        """The predicted probability of the outcome. Linear models run in the JVM without a UDF."""
        features = [term.value(self.age_bins) for term in self.terms]
        predictor = self.predictor
        if isinstance(predictor, DeepForest):
            raise TypeError(
                "A forest without a depth limit scores by a join; use with_score"
            )
        if isinstance(predictor, Ensemble):
            predict = F.arrow_udf(
                lambda rows: pa.array(predictor.predict(list_array_to_matrix(rows))),
                "double",
            )
            return predict(F.array(*features))
        products = [
            value * weight
            for value, weight in zip(features, predictor.weights.tolist())
        ]
        return sigmoid(balanced_sum([F.lit(predictor.intercept), *products]))


def score_with_models(
    records: DataFrame, models: Sequence[Model], keep_columns: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns`` and one score column per model, named by family, in a single scan."""
    return records.select(
        *keep_columns, *[model.score.alias(model.family) for model in models]
    )


def unpivot_scores_by_family(
    scored: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Unpivot :func:`score_with_models` output into (model_family, keep_columns..., score) rows."""
    unpivoted = scored.unpivot(list(keep_columns), None, "model_family", "score")
    return unpivoted.select("model_family", *keep_columns, "score")
