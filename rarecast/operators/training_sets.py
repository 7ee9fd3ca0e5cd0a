"""Training data for multiple fits: one per cross-validation fold, plus the final fit.

Every example has a ``fold``, which is ``FINAL_FIT`` for holdout rows. Fit f is trained on the
training rows outside fold f and evaluated on fold f. The final fit is therefore trained on all
training rows and evaluated on the holdout set, and one Spark job can serve all fits.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.frames import spread
from rarecast.operators.features import Examples, FeatureLayout, Scaler
from rarecast.operators.levels import outcome_counts
from rarecast.operators.splits import TEST, TRAIN, stratified_fold, stratified_split
from rarecast.session import set_default_huge_method_limit, checkpoint_to_parquet
from rarecast.settings import Settings

FINAL_FIT = -1
EXAMPLE_COLUMNS = ("id", "label", "measures", "bits")


@dataclass(frozen=True)
class FitStatistics:
    """Class counts and scaler for one fit's training rows, before any resampling."""

    negatives: int
    positives: int
    scaler: Scaler

    @property
    def rows(self) -> int:
        return self.negatives + self.positives

    @property
    def minority(self) -> int:
        """The minority class label, or 1 on a tie."""
        return int(self.positives <= self.negatives)

    @property
    def minority_rows(self) -> int:
        return min(self.negatives, self.positives)

    @property
    def shortfall(self) -> int:
        return abs(self.negatives - self.positives)

    @property
    def class_weights(self) -> tuple[float, float]:
        """Weights, indexed by label, that balance the classes without resampling."""
        return self.rows / (2 * self.negatives), self.rows / (2 * self.positives)


@dataclass(frozen=True)
class TrainingSets:
    """Examples with their ``fold`` assignments, and ``fits`` statistics keyed by fit ID.

    If the measures still contain nulls, each fit imputes them with its own training mean.
    """

    rows: DataFrame
    layout: FeatureLayout
    fits: Mapping[int, FitStatistics]
    folds: int
    has_gaps: bool

    @property
    def scalers(self) -> dict[int, Scaler]:
        return {fit_id: fit.scaler for fit_id, fit in self.fits.items()}

    def with_split(self) -> DataFrame:
        """Return every example once, with a ``split`` column of train or test."""
        return self.rows.withColumn(
            "split", F.when(F.col("fold") == FINAL_FIT, TEST).otherwise(TRAIN)
        )

    def fitting_rows(self) -> DataFrame:
        """Return each training row once for every ``fit`` trained on it."""
        return self._filled(_explode_by_fit(self.rows, list(self.fits)))

    def validation_rows(self) -> DataFrame:
        """Return the rows that each ``fit`` is evaluated on."""
        validation_df = self.rows.filter(F.col("fold").isin(list(self.fits)))
        return validation_df.select(F.col("fold").alias("fit"), *EXAMPLE_COLUMNS)

    def minority_rows(self) -> DataFrame:
        """Return each fit's minority training rows. The first filter is pushed down to the scan."""
        label = F.col("label")
        candidates_df = self.fitting_rows().filter(
            label.isin({fit.minority for fit in self.fits.values()})
        )
        return candidates_df.filter(label == self.per_fit(lambda fit: fit.minority))

    @property
    def scaler_by_row(self) -> Scaler:
        """A scaler whose parameters are column expressions looked up by each row's fit."""
        indices = range(self.layout.measure_count)
        return Scaler(
            [self.per_fit(lambda fit, i=i: fit.scaler.centers[i]) for i in indices],
            [self.per_fit(lambda fit, i=i: fit.scaler.spreads[i]) for i in indices],
        )

    def scaled(self, df: DataFrame) -> DataFrame:
        """Standardise each row's measures using the scaler of its fit."""
        standardised = F.array(*self.scaler_by_row.standardise(self.layout.measures))
        return self._filled(df).withColumn("measures", standardised)

    def per_fit(
        self, get_value: Callable[[FitStatistics], float], fit_col: str = "fit"
    ) -> Column:
        """Return a column that maps the fit ID in ``fit_col`` to ``get_value`` of that fit."""
        values_by_fit = {fit_id: get_value(fit) for fit_id, fit in self.fits.items()}
        lookup = [
            values_by_fit.get(fit_id)
            for fit_id in range(FINAL_FIT, max(values_by_fit, default=FINAL_FIT) + 1)
        ]
        return F.get(F.lit(lookup), F.col(fit_col) - FINAL_FIT)

    def _filled(self, df: DataFrame) -> DataFrame:
        if not self.has_gaps:
            return df
        imputed = map(F.coalesce, self.layout.measures, self.scaler_by_row.centers)
        return df.withColumn("measures", F.array(*imputed))


def _explode_by_fit(df: DataFrame, fit_ids: Sequence[int]) -> DataFrame:
    training_fit_ids = F.array_remove(
        F.lit(list(fit_ids)).cast("array<int>"), F.col("fold")
    )
    train_df = df.filter(F.col("fold") != FINAL_FIT)
    return train_df.select(F.explode(training_fit_ids).alias("fit"), *EXAMPLE_COLUMNS)


def build_training_sets(
    examples: Examples,
    settings: Settings,
    hold_out: bool = False,
    cross_validate: bool = False,
) -> TrainingSets:
    """Optionally hold out test rows and assign folds, then fit a scaler to each training set.

    With neither option there is a single, final fit on all rows.
    """
    set_default_huge_method_limit(examples.rows.sparkSession)
    df, is_training = examples.rows, F.lit(True)
    if hold_out:
        df = stratified_split(df, "id", "label", settings.test_share, settings.seed)
        is_training = F.col("split") == TRAIN
    fold, fit_ids = F.lit(0), [FINAL_FIT]
    if cross_validate:
        fold = stratified_fold(df.filter(is_training), "id", "label", settings.folds)
        fit_ids = [*range(settings.folds), *([FINAL_FIT] if hold_out else [])]

    folds_df = df.withColumn(
        "fold", F.when(is_training, fold).otherwise(FINAL_FIT)
    ).drop("split")
    # All downstream steps read these narrow rows, and oversampling reads only one class.
    folds_df = checkpoint_to_parquet(spread(folds_df, "id"), "examples", "label")
    summaries = (
        _explode_by_fit(folds_df, fit_ids)
        .groupBy("fit")
        .agg(*outcome_counts("label"), *Scaler.aggregates(examples.layout.measures))
        .collect()
    )
    fits = {
        row.fit: FitStatistics(
            row.negatives,
            row.positives,
            examples.layout.scaler(row.centers, row.spreads),
        )
        for row in sorted(summaries)
    }
    has_nullable_measures = len(settings.required_measures) < len(settings.measures)
    num_folds = settings.folds if cross_validate else 1
    return TrainingSets(
        folds_df, examples.layout, fits, num_folds, has_nullable_measures
    )
