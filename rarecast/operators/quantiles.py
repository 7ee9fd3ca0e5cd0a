"""Exact quantiles from value counts.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Aggregating to
value counts and computing running sums in slices gives the same results for groups of any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.operators.ordered import with_running_sums, slice_by_value
from rarecast.session import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``measures`` to long format: (id_cols..., measure, value)."""
    numeric_df = df.select(
        *id_cols, *[F.col(name).cast("double").alias(name) for name in measures]
    )
    return numeric_df.unpivot(list(id_cols), list(measures), "measure", "value")


def value_counts(
    df: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count non-null values as (keys..., measure, value, weight), checkpointed for reuse."""
    values_df = unpivot_measures(df, measures, keys).filter(F.col("value").isNotNull())
    return checkpoint(
        values_df.groupBy(*keys, "measure", "value").agg(F.count("*").alias("weight"))
    )


def _cumulative_weights(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_running_sums(
        slice_by_value(counts_df, keys, F.col("value")), {"weight": F.col("weight")}
    )


def _interpolate_quantile(probability: float) -> Column:
    rank = F.floor(probability * (F.col("weight_total") - 1))
    lower = F.min(F.when(F.col("weight_through") > rank, F.col("value")))
    upper = F.min(F.when(F.col("weight_through") > rank + 1, F.col("value")))
    position = probability * (F.sum("weight") - 1)
    return lower + (position - F.floor(position)) * (F.coalesce(upper, lower) - lower)


def quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return value_count, minimum, maximum and each p-quantile (interpolated at p(n - 1)) per group."""
    return (
        _cumulative_weights(counts_df, keys)
        .groupBy(*keys)
        .agg(
            F.sum("weight").alias("value_count"),
            F.min("value").alias("minimum"),
            *[
                _interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ],
            F.max("value").alias("maximum"),
        )
    )


def equal_frequency_edges(
    counts_df: DataFrame, keys: Sequence[str], num_bins: int
) -> DataFrame:
    """Return up to ``num_bins - 1`` inclusive upper edges of roughly equal-weight bins per group."""
    cumulative = F.col("weight_through")
    total = F.col("weight_total")
    preceding = cumulative - F.col("weight")
    is_bin_edge = F.floor(num_bins * cumulative / total) > F.floor(
        num_bins * preceding / total
    )
    return (
        _cumulative_weights(counts_df, keys)
        .filter(is_bin_edge & (cumulative < total))
        .select(*keys, "value")
    )
