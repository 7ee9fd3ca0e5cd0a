"""Numeric expressions that handle missing values, empty groups and constant columns."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank at this precision to ignore floating-point differences caused by summation order.
RANK_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Test finiteness with predicates that push down to Parquet. Spark sorts NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percent(numerator: Column, denominator: Column) -> Column:
    return F.try_divide(100.0 * numerator, denominator)


def balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum as a balanced tree, since thousands of chained additions overflow Spark's analyser."""
    middle = len(terms) // 2
    return (
        balanced_sum(terms[:middle]) + balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-log_odds))


def is_non_constant(value: Column) -> Column:
    """Aggregate: whether any values differ. Avoids variance, which may be just rounding error."""
    return F.min(value) < F.max(value)


def mean(value: Column) -> Column:
    """Aggregate: the mean, with no rounding error for a constant column."""
    return F.when(is_non_constant(value), F.avg(value)).otherwise(F.min(value))


def stddev_or_one(value: Column) -> Column:
    """Aggregate: the population standard deviation, or 1 if it is zero or null."""
    return F.when(
        is_non_constant(value) & (F.stddev_pop(value) > 0), F.stddev_pop(value)
    ).otherwise(1.0)


def pearson(value: Column, target: Column) -> Column:
    """Aggregate: correlation over rows with non-null ``value``; null if either side is constant."""
    target = F.when(value.isNotNull(), target)
    stddev_product = F.stddev_pop(value) * F.stddev_pop(target)
    return F.when(
        is_non_constant(value) & is_non_constant(target),
        F.try_divide(F.covar_pop(value, target), stddev_product),
    )


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random bigint that, unlike ``rand``, is stable across retries and shuffles.

    The hash is collision-free for a single bigint key, so different keys never tie.
    """
    return F.xxhash64(F.lit(seed), *keys)


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-random double in [0, 1) that depends only on the seed and the keys."""
    return F.shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(1 << 53)
