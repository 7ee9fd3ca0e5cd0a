"""Cohort cleaning: drop unused columns, impute one measure, then filter out excluded genders."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.frames import filter_existing_columns
from rarecast.functions.numbers import finite_or_null, mean
from rarecast.operators.quantiles import quantiles, value_counts
from rarecast.settings import AGE, AGE_GROUP, GENDER, TRAINING_MEAN, Settings

log = logging.getLogger(__name__)

# The sketch's rank error is at most 1 / accuracy.
MEDIAN_SKETCH_ACCURACY = 5000


def nullify_non_finite(df: DataFrame, settings: Settings) -> DataFrame:
    measures = [name for name in settings.measures if name in df.columns]
    return df.withColumns(
        {name: finite_or_null(F.col(name).cast("double")) for name in measures}
    )


def fill_aggregate(value: Column, settings: Settings) -> Column:
    """Return a single-pass aggregate for the fill value. An unknown strategy warns and yields null."""
    strategy = settings.fill_strategy
    if strategy == "mean":
        return mean(value)
    if strategy == "approx_median":
        return F.percentile_approx(value, 0.5, MEDIAN_SKETCH_ACCURACY)
    if strategy == "median":
        raise ValueError(
            "The exact median takes more than one pass; use approx_median here"
        )
    if strategy != TRAINING_MEAN:
        log.warning(
            "Unknown fill strategy %r: %s is not filled", strategy, settings.fill_column
        )
    return F.lit(None).cast("double")


def compute_group_fill_values(
    df: DataFrame, settings: Settings, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``fill`` per group: the 'mean', 'median' or 'approx_median' of the fill column."""
    fill_col = settings.fill_column
    values_df = df.select(
        *group_cols, finite_or_null(F.col(fill_col).try_cast("double")).alias(fill_col)
    )
    if settings.fill_strategy == "median":
        counts_df = value_counts(values_df, [fill_col], group_cols)
        return quantiles(counts_df, [*group_cols, "measure"], {"fill": 0.5}).select(
            *group_cols, "fill"
        )
    return values_df.groupBy(*group_cols).agg(
        fill_aggregate(F.col(fill_col), settings).alias("fill")
    )


def compute_fill_value(df: DataFrame, settings: Settings) -> float | None:
    """Return the value to impute in the fill column, or None to leave nulls unfilled."""
    if not filter_existing_columns(df, [settings.fill_column], "Filling"):
        return None
    row = compute_group_fill_values(df, settings).first()
    return row.fill if row else None


def fill_missing(
    df: DataFrame, settings: Settings, fill_value: float | None
) -> DataFrame:
    """Replace non-finite measures with null, then impute the fill column with ``fill_value``."""
    df = nullify_non_finite(df, settings)
    return df if fill_value is None else df.fillna(fill_value, [settings.fill_column])


def is_included(gender: Column, settings: Settings) -> Column:
    """Return false only for exact matches of an excluded gender; nulls are included."""
    return gender.isNull() | ~gender.isin(*settings.excluded_genders)


def filter_included_genders(df: DataFrame, settings: Settings) -> DataFrame:
    if not filter_existing_columns(df, [GENDER], "The gender filter"):
        return df
    return df.filter(is_included(F.col(GENDER), settings))


def clean(df: DataFrame, settings: Settings) -> DataFrame:
    """Impute, then filter. The order matters: excluded rows still contribute to the fill value."""
    return filter_included_genders(
        fill_missing(df, settings, compute_fill_value(df, settings)), settings
    )


def drop_unused_columns(df: DataFrame, settings: Settings) -> DataFrame:
    """Drop the configured columns, except the key, which splits and folds depend on."""
    unused_cols = [name for name in settings.drop_columns if name != settings.key]
    return df.drop(*filter_existing_columns(df, unused_cols, "Dropping columns"))


def is_complete(measures: Sequence[str]) -> Column:
    """Return whether all measures are non-null, which is required to train on a row."""
    condition = F.lit(True)
    for name in measures:
        condition &= F.col(name).isNotNull()
    return condition


def with_age_group(
    df: DataFrame, settings: Settings, default_label: str | None = None
) -> DataFrame:
    if not filter_existing_columns(df, [AGE], "Age grouping"):
        return df
    return df.withColumn(AGE_GROUP, settings.age_bins.label(F.col(AGE), default_label))
