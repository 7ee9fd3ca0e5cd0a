"""SMOTE (Chawla et al., 2002): oversample the minority class by interpolating between neighbours."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarecast.functions.bits import count_packed_words
from rarecast.functions.frames import union_all
from rarecast.functions.numbers import seeded_hash, seeded_uniform
from rarecast.operators.neighbors import nearest_neighbors
from rarecast.operators.ordered import with_row_number, slice_by_value
from rarecast.operators.training_sets import TrainingSets
from rarecast.session import broadcast_bytes, checkpoint, rows_per_task
from rarecast.settings import Settings

MAX_DRAW_TASKS = 50_000
# Draws are narrow rows, so this many count as one regular row when sizing tasks.
DRAWS_PER_ROW = 4


def minority_neighbors(
    training_sets: TrainingSets,
    minority_df: DataFrame,
    settings: Settings,
    miss_tolerance: float = 0.0,
) -> DataFrame:
    """Find nearest neighbours within ``minority_df``, which holds the minority rows of every fit."""
    minority_counts = {
        fit_id: fit.minority_rows for fit_id, fit in training_sets.fits.items()
    }
    return nearest_neighbors(
        minority_df.drop("label"),
        minority_counts,
        training_sets.scalers,
        training_sets.layout.bit_count,
        settings.neighbors,
        miss_tolerance,
    )


def _task_count(spark: SparkSession, num_draws: int, num_fits: int = 1) -> int:
    """Return the task count needed to sort the draws in memory and use one fit's share of cores."""
    num_tasks = min(
        math.ceil(num_draws / (DRAWS_PER_ROW * rows_per_task(spark))), MAX_DRAW_TASKS
    )
    return max(num_tasks, math.ceil(spark.sparkContext.defaultParallelism / num_fits))


def _generate_draw_numbers(training_sets: TrainingSets) -> DataFrame:
    """Return ``synthetic_no`` and ``drawn_for`` (the fit ID) for each synthetic row to generate."""
    spark = training_sets.rows.sparkSession
    draw_dfs = []
    for fit_id, fit in training_sets.fits.items():
        num_tasks = _task_count(spark, fit.shortfall, len(training_sets.fits))
        range_df = spark.range(1, fit.shortfall + 1, numPartitions=num_tasks).toDF(
            "synthetic_no"
        )
        draw_dfs.append(range_df.withColumn("drawn_for", F.lit(fit_id)))
    return union_all(draw_dfs)


def _build_neighbor_pairs(training_sets: TrainingSets, settings: Settings) -> DataFrame:
    """Pair each minority row with each of its nearest neighbours.

    ``id`` becomes a 1-based row number, which is unique per fit even if ``key`` has duplicates.
    """
    minority_df = training_sets.minority_rows().withColumnRenamed("id", "key")
    numbered_df = checkpoint(
        with_row_number(slice_by_value(minority_df, ["fit"], F.col("key")), "id")
    )
    return checkpoint(minority_neighbors(training_sets, numbered_df, settings))


def _sample_draws(training_sets: TrainingSets, settings: Settings) -> DataFrame:
    """Sample a neighbour pair and an interpolation factor (``gap``) for each synthetic row.

    Both are derived from the draw number, so the sampled values need not be shuffled.
    """

    def hash_inputs(purpose: str) -> tuple:
        return settings.seed, F.lit(purpose), "drawn_for", "synthetic_no"

    minority_count = training_sets.per_fit(lambda fit: fit.minority_rows, "drawn_for")
    neighbor_index = F.pmod(
        seeded_hash(*hash_inputs("neighbor")), F.lit(settings.neighbors)
    )
    join_keys = {
        "fit": F.col("drawn_for"),
        "id": F.pmod(seeded_hash(*hash_inputs("base")), minority_count) + 1,
        "neighbor_no": neighbor_index.cast("int") + 1,
    }
    spark = training_sets.rows.sparkSession
    pairs_df = _build_neighbor_pairs(training_sets, settings)
    draws_df = _generate_draw_numbers(training_sets)
    num_pairs = settings.neighbors * sum(
        fit.minority_rows for fit in training_sets.fits.values()
    )
    bytes_per_pair = 16 * (
        training_sets.layout.measure_count
        + count_packed_words(training_sets.layout.bit_count)
        + 9
    )
    # Draws are uniform over pairs, so either the pairs fit in a broadcast or no join key is hot.
    if num_pairs * bytes_per_pair <= broadcast_bytes(spark):
        pairs_df = F.broadcast(pairs_df)
    else:
        num_draws = sum(fit.shortfall for fit in training_sets.fits.values())
        num_tasks = _task_count(spark, max(num_draws, DRAWS_PER_ROW * num_pairs))
        draws_df = draws_df.repartition(num_tasks, *join_keys.values())
        pairs_df = pairs_df.repartition(num_tasks, *join_keys).hint("merge")
    joined_df = draws_df.join(
        pairs_df, [expr == F.col(name) for name, expr in join_keys.items()]
    )
    return joined_df.withColumn("gap", seeded_uniform(*hash_inputs("gap")))


def generate_synthetic_rows(
    training_sets: TrainingSets, settings: Settings
) -> DataFrame:
    """Generate enough synthetic minority rows to balance the classes of every fit.

    Columns: fit, synthetic_no, label, base_id, neighbor_id, gap, the unscaled measures, and the
    source pair's bits and neighbor_bits. Every random choice is a hash of the row number, so
    retries and reruns are deterministic and only the neighbour pairs need to be materialised.
    """
    base_measures = enumerate(training_sets.layout.measures)
    interpolated = [
        base + F.col("gap") * (F.col("neighbor_measures")[i] - base)
        for i, base in base_measures
    ]
    return _sample_draws(training_sets, settings).select(
        "fit",
        "synthetic_no",
        training_sets.per_fit(lambda fit: fit.minority).alias("label"),
        F.col("key").alias("base_id"),
        F.col("neighbor_key").alias("neighbor_id"),
        "gap",
        F.array(*interpolated).alias("measures"),
        "bits",
        "neighbor_bits",
    )


def union_with_synthetic(real_df: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Union real rows with :func:`generate_synthetic_rows` output, adding a ``synthetic`` flag."""
    real_defaults = {
        "synthetic": F.lit(False),
        "gap": F.lit(0.0),
        "neighbor_bits": F.col("bits"),
    }
    flagged_df = synthetic_df.withColumn("synthetic", F.lit(True))
    return real_df.withColumns(real_defaults).unionByName(
        flagged_df, allowMissingColumns=True
    )
