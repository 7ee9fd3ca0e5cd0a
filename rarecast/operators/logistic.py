"""Batched logistic regression over multiple datasets and penalties.

Newton's method needs about ten passes over the data, where a quasi-Newton method needs dozens.
Each pass is shared by all folds and penalties.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarecast.functions.bits import pack_bits
from rarecast.functions.frames import create_local_df, union_all
from rarecast.kernels.batches import group_indices_by_value
from rarecast.kernels.logistic import (
    Penalty,
    TrainingView,
    build_sorted_blocks,
    fit_group,
    compute_keyed_loss_terms,
    minimise,
)
from rarecast.operators.blocks import CachedBlocks
from rarecast.operators.cleaning import is_complete
from rarecast.operators.features import Scaler
from rarecast.operators.levels import outcome_counts
from rarecast.operators.skew import join_lookup
from rarecast.session import checkpoint, rows_per_task
from rarecast.settings import Settings

INPUT_COLUMNS = ("part", "label", "measures", "bits", "weight", "neighbor_bits", "gap")
LARGE_GROUPS_PER_BATCH = 20_000


def fit_logistic(
    df: DataFrame,
    views: Mapping[int, TrainingView],
    penalties: Sequence[Penalty],
    num_features: int,
) -> dict[int, np.ndarray]:
    """Return a coefficient matrix for each fit in ``views``: one row per penalty, intercept first.

    ``df`` must have the ``INPUT_COLUMNS``, of which the last three are optional. Each row is
    cached once, regardless of how many fits read its part. Every fit must contain both classes.
    """
    if not views:
        return {}
    fits, num_coefs = sorted(views), num_features + 1
    fit_by_problem = np.repeat(fits, len(penalties))
    inputs = df.select(*[name for name in INPUT_COLUMNS if name in df.columns])

    with CachedBlocks(inputs, build_sorted_blocks, key="part") as blocks:

        def evaluate(problems: np.ndarray, trial_coefs: np.ndarray) -> np.ndarray:
            active_fits = group_indices_by_value(fit_by_problem[problems])
            fits_by_part = {}
            for fit, indices in active_fits.items():
                for part in views[fit].parts:
                    fits_by_part.setdefault(part, []).append(
                        (fit, views[fit], trial_coefs[indices])
                    )
            compute_loss = partial(compute_keyed_loss_terms, fits_by_part)
            totals = blocks.reduce(
                compute_loss, len(active_fits), len(penalties) * (num_coefs + 1) ** 2
            )
            return np.concatenate([totals[fit] for fit in active_fits])

        solutions = minimise(evaluate, list(penalties) * len(fits), num_coefs)
    return dict(zip(fits, solutions.reshape(len(fits), len(penalties), num_coefs)))


def _standardise_per_group(
    df: DataFrame, group_stats: DataFrame, settings: Settings
) -> DataFrame:
    """Scale and class-weight the rows of each group in ``group_stats`` using its own statistics."""
    label = F.col("label")
    group_size = F.col("group_rows")
    scaled = [
        (F.col(name) - F.col("centers")[i]) / F.col("spreads")[i]
        for i, name in enumerate(settings.measures)
    ]
    class_size = F.when(label == 1, F.col("positives")).otherwise(F.col("negatives"))
    return join_lookup(
        df, group_stats, ["fit"], row_bytes=96 + 16 * len(scaled)
    ).select(
        "fit",
        label,
        (group_size / (2 * class_size)).alias("weight"),
        F.array(*scaled).alias("measures"),
        pack_bits([(name, 1) for name in settings.flags]).alias("bits"),
    )


def fit_per_group(
    df: DataFrame, group_column: str, settings: Settings, c: float
) -> DataFrame:
    """Fit a class-weighted model on the complete rows of each group that has both classes.

    Returns ``group_column``, group_rows and coefficients. Groups small enough for one task are
    fitted within it, so thousands can run in parallel. Larger groups are fitted with distributed
    passes over their partitions.
    """
    spark = df.sparkSession
    schema = "fit bigint, coefficients array<double>"
    features = (*settings.measures, *settings.flags)
    df = df.filter(is_complete(settings.measures)).select(
        F.col(group_column).cast("bigint").alias("fit"),
        F.col(settings.target).alias("label"),
        *features,
    )
    group_stats = checkpoint(
        df.groupBy("fit")
        .agg(
            F.count("*").alias("group_rows"),
            *outcome_counts("label"),
            *Scaler.aggregates([F.col(name) for name in settings.measures]),
        )
        .filter((F.col("negatives") > 0) & (F.col("positives") > 0))
    )
    is_large = F.col("group_rows") > rows_per_task(spark)
    small_groups = _standardise_per_group(
        df, group_stats.filter(~is_large), settings
    ).groupBy("fit")
    results = [
        small_groups.applyInArrow(
            lambda table: fit_group(table, c, len(features) + 1), schema
        )
    ]

    num_batches = math.ceil(
        group_stats.filter(is_large).count() / LARGE_GROUPS_PER_BATCH
    )
    for batch in range(num_batches):
        large_groups = group_stats.filter(
            is_large & (F.pmod(F.xxhash64("fit"), F.lit(num_batches)) == batch)
        )
        fits = [row.fit for row in large_groups.select("fit").collect()]
        batch_df = _standardise_per_group(df, large_groups, settings).withColumnRenamed(
            "fit", "part"
        )
        solutions = fit_logistic(
            batch_df,
            {fit: TrainingView([fit]) for fit in fits},
            [Penalty(c)],
            len(features),
        )
        results.append(
            create_local_df(
                spark, [(fit, solutions[fit][0].tolist()) for fit in fits], schema
            )
        )

    joined = union_all(results).join(group_stats.hint("merge"), "fit")
    return joined.select(F.col("fit").alias(group_column), "group_rows", "coefficients")
