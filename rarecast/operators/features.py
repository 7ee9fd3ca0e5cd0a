"""Model features: their definitions, ordering and scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.bins import Bins
from rarecast.functions.bits import get_bit, pack_bits
from rarecast.functions.frames import column_names, quoted_col, require_columns
from rarecast.functions.numbers import finite_or_null, mean, stddev_or_one
from rarecast.operators.cleaning import is_complete, with_age_group
from rarecast.operators.encoding import Encoding
from rarecast.settings import AGE, AGE_GROUP, GENDER, NO_AGE_GROUP, Settings

NUMBER = "number"
INDICATOR = "indicator"
INTERCEPT = "intercept"


@dataclass(frozen=True)
class FeatureSpec:
    """A model feature, defined on raw records so that it can be computed when scoring new data."""

    term: str
    kind: str
    source_column: str = ""
    source_value: str | None = ""
    center: float = 0.0
    spread: float = 1.0
    if_missing: float = 0.0

    def value(self, age_bins: Bins) -> Column:
        """Compute the feature. Missing numbers use ``if_missing``; null and unseen text set no indicator."""
        if self.kind == INTERCEPT:
            return F.lit(1.0)
        is_derived = self.source_column == AGE_GROUP
        source = (
            age_bins.label(F.col(AGE)) if is_derived else quoted_col(self.source_column)
        )
        if self.kind == INDICATOR:
            return source.eqNullSafe(self.source_value).cast("double")
        scaled = (finite_or_null(source.cast("double")) - self.center) / self.spread
        return F.coalesce(scaled, F.lit(self.if_missing))


@dataclass(frozen=True)
class Scaler:
    """Standardise measures using their means and population standard deviations."""

    centers: Sequence[float | Column]
    spreads: Sequence[float | Column]

    @staticmethod
    def aggregates(measures: Sequence[Column]) -> list[Column]:
        return [
            F.array(*[mean(value) for value in measures]).alias("centers"),
            F.array(*[stddev_or_one(value) for value in measures]).alias("spreads"),
        ]

    @classmethod
    def fit(cls, df: DataFrame, measures: Sequence[Column]) -> Scaler:
        return cls(*df.agg(*cls.aggregates(measures)).first())

    def standardise(self, measures: Sequence[Column]) -> list[Column]:
        measure_stats = zip(measures, self.centers, self.spreads, strict=True)
        return [
            (value - F.lit(center)) / stddev for value, center, stddev in measure_stats
        ]

    def scale_terms(self, specs: Sequence[FeatureSpec]) -> tuple[FeatureSpec, ...]:
        spec_stats = zip(specs, self.centers, self.spreads)
        scaled = [
            replace(spec, center=center, spread=stddev)
            for spec, center, stddev in spec_stats
        ]
        return (*scaled, *specs[len(scaled) :])


@dataclass(frozen=True)
class FeatureLayout:
    """The ordered model features: ``measure_count`` numeric features, followed by binary features.

    Numeric features are stored in the ``measures`` array and binary features are packed in ``bits``.
    The first ``scaled_count`` numeric features are standardised, and the rest are passed through.
    """

    terms: tuple[FeatureSpec, ...]
    measure_count: int
    scaled_count: int

    def scaler(self, means: Sequence[float], stddevs: Sequence[float]) -> Scaler:
        scaled = slice(self.scaled_count)
        num_unscaled = self.measure_count - self.scaled_count
        return Scaler(
            [*means[scaled], *[0.0] * num_unscaled],
            [*stddevs[scaled], *[1.0] * num_unscaled],
        )

    @property
    def bit_count(self) -> int:
        return len(self.terms) - self.measure_count

    @property
    def measures(self) -> list[Column]:
        return [F.col("measures")[i] for i in range(self.measure_count)]

    @property
    def names(self) -> list[str]:
        """Feature names prefixed by transformation: scaled, one-hot encoded or passed through."""
        unscaled_specs = self.terms[self.scaled_count :]
        prefixes = ["num"] * self.scaled_count
        prefixes += [
            "cat" if spec.source_column == AGE_GROUP else "remainder"
            for spec in unscaled_specs
        ]
        return [f"{prefix}__{spec.term}" for prefix, spec in zip(prefixes, self.terms)]

    @property
    def columns(self) -> list[str]:
        """Feature column names in the output of :meth:`matrix`."""
        return column_names(self.names)

    def values(self, df: DataFrame) -> list[Column]:
        """Unpack all features. Synthetic rows are interpolated towards ``neighbor_bits`` by ``gap``."""
        indices = range(self.bit_count)
        if "gap" not in df.columns:
            return [*self.measures, *[get_bit("bits", i, "int") for i in indices]]
        gap = F.coalesce("gap", F.lit(0.0))
        bit_pairs = [
            (get_bit("bits", i, "double"), get_bit("neighbor_bits", i, "double"))
            for i in indices
        ]
        return [
            *self.measures,
            *[base + gap * (neighbor - base) for base, neighbor in bit_pairs],
        ]

    def matrix(self, df: DataFrame, *extra_cols: str | Column) -> DataFrame:
        """Select ``extra_cols``, followed by one column per feature."""
        return df.select(
            *extra_cols, *[v.alias(n) for v, n in zip(self.values(df), self.columns)]
        )


@dataclass(frozen=True)
class Examples:
    """Labelled, unscaled ``rows`` with the columns (id, label, measures, bits)."""

    rows: DataFrame
    layout: FeatureLayout


def to_examples(cleaned_df: DataFrame, settings: Settings) -> Examples:
    """Convert the complete rows of a cleaned cohort to labelled examples.

    Features are ordered as measures, other numeric columns, age-group indicators, encoded gender,
    flags and category indicators. Missing values in the other numeric columns are mean-imputed.
    """
    require_columns(
        cleaned_df, settings.key, settings.target, *settings.measures, *settings.flags
    )
    complete_df = cleaned_df.filter(is_complete(settings.required_measures))
    df = with_age_group(complete_df, settings, NO_AGE_GROUP)
    encoding = Encoding.fit(
        df, replace(settings, categories=(*settings.categories, AGE_GROUP))
    )

    age_features, other_features = {}, {}
    if encoding.gender_codes:
        match = GENDER, encoding.gender_codes[1]
        other_features[FeatureSpec(GENDER, INDICATOR, *match)] = match
    other_features.update(
        {FeatureSpec(name, NUMBER, name): (name, 1) for name in settings.flags}
    )
    for indicator in encoding.indicators:
        match = indicator.column, indicator.value
        # At scoring time, an age outside every group maps to null instead of a placeholder label.
        value = None if match == (AGE_GROUP, NO_AGE_GROUP) else indicator.value
        feature_group = (
            age_features if indicator.column == AGE_GROUP else other_features
        )
        feature_group[
            FeatureSpec(indicator.name, INDICATOR, indicator.column, value)
        ] = match
    binary_features = age_features | other_features

    passthrough = _build_passthrough_features(df, settings.numbers)
    values = [quoted_col(name).cast("double") for name in settings.measures]
    values += [spec.value(settings.age_bins) for spec in passthrough]
    examples_df = df.select(
        F.col(settings.key).cast("bigint").alias("id"),
        F.col(settings.target).cast("int").alias("label"),
        F.array(*values).alias("measures"),
        pack_bits(list(binary_features.values())).alias("bits"),
    )
    measures = [FeatureSpec(name, NUMBER, name) for name in settings.measures]
    return Examples(
        examples_df,
        FeatureLayout(
            (*measures, *passthrough, *binary_features), len(values), len(measures)
        ),
    )


def _build_passthrough_features(
    df: DataFrame, columns: Sequence[str]
) -> list[FeatureSpec]:
    if not columns:
        return []
    means = df.agg(
        *[mean(finite_or_null(quoted_col(name).cast("double"))) for name in columns]
    ).first()
    return [
        FeatureSpec(name, NUMBER, name, if_missing=avg or 0.0)
        for name, avg in zip(columns, means)
    ]
