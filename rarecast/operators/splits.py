"""Exact stratified splits and folds without sorting or shuffling the rows.

Selecting the first r rows of a class is a simple filter once the r-th sort value is known.
That value is found with a few histogram passes, each narrowing the search range by a factor
of 4,096. This avoids ranking a class's rows, and in particular doing so in a single task.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.frames import bounded_collect, require_columns
from rarecast.functions.numbers import balanced_sum, seeded_hash, seeded_uniform
from rarecast.operators.levels import class_counts

log = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
BITS_PER_PASS = 12
MAX_CLASSES = 2


class _PositionRange(NamedTuple):
    """A histogram bucket of ``size`` rows from one class, with positions in [low, high]."""

    label: int
    low: int
    high: int
    size: int


def _count_ranges(
    positions_df: DataFrame, bucket: Column, num_parent_ranges: int
) -> list[_PositionRange]:
    histogram_df = (
        positions_df.withColumn("part", bucket)
        .filter(F.col("part").isNotNull())
        .groupBy("label", "part")
        .agg(F.min("position"), F.max("position"), F.count("*"))
        .drop("part")
    )
    max_rows = num_parent_ranges * (2**BITS_PER_PASS + 1)
    histogram_rows = bounded_collect(
        histogram_df, max_rows, "ranges of rows; is the target binary?"
    )
    return sorted(_PositionRange(*row) for row in histogram_rows)


def _subdivide_ranges(
    positions_df: DataFrame, parent_ranges: set[_PositionRange]
) -> list[_PositionRange]:
    position = F.col("position")
    bucket_exprs = []
    for i, parent in enumerate(parent_ranges):
        shift = max(0, (parent.high - parent.low).bit_length() - BITS_PER_PASS)
        in_range = (F.col("label") == parent.label) & position.between(
            parent.low, parent.high
        )
        bucket = F.shiftright(position, shift) - (parent.low >> shift)
        bucket_exprs.append(F.when(in_range, bucket * len(parent_ranges) + i))
    return _count_ranges(positions_df, F.coalesce(*bucket_exprs), len(parent_ranges))


def _locate_rank(
    ranges: Sequence[_PositionRange], parent: _PositionRange, rank: int
) -> tuple[_PositionRange, int]:
    """Return the subrange containing the row at ``rank`` in ``parent``, and the row's rank in it."""
    for subrange in ranges:
        if subrange.label == parent.label and parent.low <= subrange.low <= parent.high:
            if rank <= subrange.size:
                return subrange, rank
            rank -= subrange.size
    raise RuntimeError("The rows changed while they were being counted")


def positions_at_ranks(
    df: DataFrame,
    target_col: str,
    position: Column,
    choose_ranks: Callable[[dict[int, int]], Mapping[int, Sequence[int]]],
) -> dict[int, list[int | None]]:
    """Return the bigint ``position`` at each rank selected by ``choose_ranks``, per class.

    ``choose_ranks`` receives the class sizes. Ranks are 1-based; rank 0 maps to None.
    """
    labelled_df = df.filter(F.col(target_col).isNotNull())
    positions_df = labelled_df.select(
        F.col(target_col).alias("label"), position.alias("position")
    )
    ranges = _count_ranges(
        positions_df, F.shiftright("position", 64 - BITS_PER_PASS), MAX_CLASSES
    )
    class_sizes: dict[int, int] = {}
    for subrange in ranges:
        class_sizes[subrange.label] = class_sizes.get(subrange.label, 0) + subrange.size
    ranks_by_class = choose_ranks(class_sizes)

    locations = {
        (label, rank): _locate_rank(
            ranges, _PositionRange(label, -(2**63), 2**63, class_sizes[label]), rank
        )
        for label, ranks in ranks_by_class.items()
        for rank in ranks
        if rank
    }
    while unresolved := {
        key: loc for key, loc in locations.items() if loc[0].low < loc[0].high
    }:
        ranges = _subdivide_ranges(
            positions_df, {subrange for subrange, _ in unresolved.values()}
        )
        locations.update(
            {key: _locate_rank(ranges, *loc) for key, loc in unresolved.items()}
        )
    return {
        label: [locations[label, rank][0].low if rank else None for rank in ranks]
        for label, ranks in ranks_by_class.items()
    }


def _count_boundaries_passed(
    target_col: str, position: Column, bounds_by_class: Mapping[int, Sequence]
) -> Column:
    """Count the boundaries of a row's class that its position exceeds; None is always exceeded."""
    count_exprs = [F.lit(None).cast("int")]
    for label, bounds in bounds_by_class.items():
        exceeded = [
            F.lit(1) if bound is None else (position > bound).cast("int")
            for bound in bounds
        ]
        count_exprs.append(F.when(F.col(target_col) == label, balanced_sum(exceeded)))
    return F.coalesce(*count_exprs)


def allocate_holdout_counts(
    class_sizes: Mapping[int, int], test_fraction: float
) -> dict[int, int]:
    """Allocate ceil(test_fraction x rows) proportionally across classes, by largest remainder."""
    total = sum(class_sizes.values())
    holdout_size = math.ceil(Fraction(str(test_fraction)) * total)
    counts = {
        label: size * holdout_size // total for label, size in class_sizes.items()
    }
    by_remainder = sorted(
        counts, key=lambda label: (-(class_sizes[label] * holdout_size % total), label)
    )
    for label in by_remainder[: holdout_size - sum(counts.values())]:
        counts[label] += 1
    return counts


def allocate_fold_sizes(
    class_sizes: Mapping[int, int], num_folds: int
) -> dict[int, list[int]]:
    """Return fold sizes per class, using a round-robin allocation that continues across classes."""
    fold_sizes, offset = {}, 0
    for label, size in sorted(class_sizes.items()):
        fold_sizes[label] = [
            len(range((fold - offset) % num_folds, size, num_folds))
            for fold in range(num_folds)
        ]
        offset += size
    return fold_sizes


def stratified_split(
    df: DataFrame, key_col: str, target_col: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add ``split``, assigning an exact number of pseudo-random rows per class to the test set."""
    require_columns(df, key_col, target_col)

    def get_last_test_ranks(class_sizes: dict[int, int]) -> dict[int, list[int]]:
        test_counts = allocate_holdout_counts(class_sizes, test_fraction)
        train_counts = {
            label: class_sizes[label] - count for label, count in test_counts.items()
        }
        log.info(
            "Rows per class: all %s, train %s, test %s",
            class_sizes,
            train_counts,
            test_counts,
        )
        return {label: [count] for label, count in test_counts.items()}

    position = seeded_hash(seed, key_col)
    bounds_by_class = positions_at_ranks(df, target_col, position, get_last_test_ranks)
    is_test = _count_boundaries_passed(target_col, position, bounds_by_class) == 0
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def stable_split(
    df: DataFrame, key_col: str, test_fraction: float, seed: int
) -> DataFrame:
    """Add ``split`` by hashing the key. Sizes are approximate, but a row's split never changes."""
    is_test = seeded_uniform(seed, key_col) < test_fraction
    return df.withColumn("split", F.when(is_test, TEST).otherwise(TRAIN))


def subset_counts(split_df: DataFrame, target_col: str) -> DataFrame:
    """Return the row count and percentage of each class per ``subset``: all, train and test."""
    subsets_df = split_df.withColumn(
        "subset", F.explode(F.array(F.lit("all"), "split"))
    )
    return class_counts(subsets_df, target_col, ["subset"])


def stratified_fold(
    df: DataFrame, key_col: str, target_col: str, num_folds: int
) -> Column:
    """Return a fold index column that splits each class into contiguous folds by ascending key."""
    require_columns(df, key_col, target_col)

    def get_fold_end_ranks(class_sizes: dict[int, int]) -> dict[int, list[int]]:
        fold_sizes = allocate_fold_sizes(class_sizes, num_folds)
        return {
            label: list(accumulate(sizes[:-1])) for label, sizes in fold_sizes.items()
        }

    position = F.col(key_col).cast("bigint")
    return _count_boundaries_passed(
        target_col,
        position,
        positions_at_ranks(df, target_col, position, get_fold_end_ranks),
    )


def with_class_weights(df: DataFrame, target_col: str) -> DataFrame:
    """Add a ``weight`` column that balances the classes and sums to the row count."""
    require_columns(df, target_col)
    class_sizes = dict(
        bounded_collect(df.groupBy(target_col).count(), MAX_CLASSES, "target classes")
    )
    total = sum(class_sizes.values())
    target = F.col(target_col)
    weights = [
        F.when(target == label, total / (len(class_sizes) * size))
        for label, size in class_sizes.items()
    ]
    return df.withColumn("weight", F.coalesce(*weights, F.lit(None).cast("double")))
