"""ROC curves and AUC for many models at once, with heavily skewed row counts per model.

Rows are aggregated by score before sorting, and large models are processed in slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarecast.functions.frames import explode_records
from rarecast.kernels.ranking import Scorer, to_slices, wins_in_slice
from rarecast.operators.levels import outcome_counts
from rarecast.operators.metrics import predict_label
from rarecast.operators.ordered import (
    SLICE_COLUMN,
    SlicedFrame,
    with_row_number,
    with_running_sums,
    slice_by_value,
)
from rarecast.operators.skew import join_lookup
from rarecast.session import checkpoint

CLASSES = ("negatives", "positives")
# A downsampled curve keeps one point each time fpr + tpr increases by 1/200.
PLOT_STEPS = 200

SCORE_BINS = 8192
MAX_MERGE_FRACTION = 0.001


def _count_labels_per_score(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return scores_df.groupBy(*keys, "score").agg(*outcome_counts("label"))


def count_scores(
    scores_df: DataFrame, keys: Sequence[str], checkpoint_counts: bool = False
) -> SlicedFrame:
    """Count negatives and positives per model and finite score, sliced by descending score.

    ``scores_df`` is rescanned to find the large models. Set ``checkpoint_counts`` if it is
    expensive to recompute or the counts will be reused.
    """
    counts_df = _count_labels_per_score(scores_df, keys)
    if checkpoint_counts:
        return slice_by_value(checkpoint(counts_df), keys, -F.col("score"))
    return slice_by_value(counts_df, keys, -F.col("score"), sized_by=scores_df)


def compute_ranking_metrics(sliced: SlicedFrame) -> DataFrame:
    """Compute tp, fp, fn, tn and exact roc_auc (null if either class is missing) per model.

    AUC is the fraction of correctly ordered positive-negative pairs, with ties counting as half.
    It is computed from the number of positives above each negative, without enumerating pairs.
    """
    keys = sliced.keys
    negatives = F.col("negatives")
    positives = F.col("positives")
    predicted = predict_label(F.col("score"))
    running_window = sliced.within_slice.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_totals_df = (
        sliced.rows.withColumn(
            "above", F.sum(positives).over(running_window) - positives / 2
        )
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            F.sum(negatives * F.col("above")).alias("wins"),
            F.sum(negatives).alias("negatives"),
            F.sum(positives).alias("positives"),
            F.sum(positives * predicted).alias("tp"),
            F.sum(negatives * predicted).alias("fp"),
        )
    )
    positives_above = (F.sum(positives).over(sliced.across_slices) - positives).cast(
        "double"
    )
    concordant_pairs = F.sum(F.col("wins") + negatives * F.col("above"))
    return (
        slice_totals_df.withColumn("above", positives_above)
        .groupBy(*keys)
        .agg(
            F.sum("tp").alias("tp"),
            F.sum("fp").alias("fp"),
            F.sum(positives - F.col("tp")).alias("fn"),
            F.sum(negatives - F.col("fp")).alias("tn"),
            F.try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
        )
    )


def compute_slice_boundaries(
    sample_df: DataFrame, num_slices: int
) -> dict[int, list[float]]:
    """Return approximate quantiles that split each ``model``'s sampled scores into equal slices."""
    probabilities = F.lit([i / num_slices for i in range(1, num_slices)])
    boundaries = F.percentile_approx("score", probabilities, 20 * num_slices)
    return dict(sample_df.groupBy("model").agg(boundaries).collect())


def compute_roc_aucs(
    df: DataFrame, scorer: Scorer, boundaries: Mapping[int, Sequence[float]]
) -> dict[int, float | None]:
    """Return exact ROC AUC by model ID for a few models, using ``scorer`` to score the rows.

    When most scores are distinct this is far cheaper than :func:`compute_ranking_metrics`: they are
    shuffled once, in packed batches. ``boundaries`` affects only load balancing, not the results.
    """
    packed_schema = (
        "model long, label long, slice_no long, scores binary, counts binary"
    )
    totals_schema = (
        "model long, slice_no long, wins double, negatives double, positives double"
    )
    negatives = F.col("negatives")
    positives = F.col("positives")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy("model").orderBy("slice_no"))
        - negatives
    )
    concordant_pairs = F.sum(F.col("wins") + positives * F.col("below"))
    return dict(
        df.mapInArrow(partial(to_slices, scorer, boundaries), packed_schema)
        .groupBy("model", "slice_no")
        .applyInArrow(wins_in_slice, totals_schema)
        .withColumn("below", negatives_below)
        .groupBy("model")
        .agg(F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)))
        .collect()
    )


def _cumulative_rate(class_col: str, exclusive: bool = False) -> Column:
    """Return the fraction of a class scoring >= the row's score, or > if ``exclusive``."""
    running_count = (
        F.col(f"{class_col}_through") - F.col(class_col)
        if exclusive
        else F.col(f"{class_col}_through")
    )
    return F.try_divide(running_count, F.col(f"{class_col}_total"))


def _to_roc_points(thresholds: SlicedFrame) -> DataFrame:
    """Convert thresholds to ROC points numbered from 1; the first also emits the origin, point 0."""
    point_no = F.col("point_no")
    fpr = _cumulative_rate("negatives")
    tpr = _cumulative_rate("positives")
    point = {"point_no": point_no, "threshold": F.col("score"), "fpr": fpr, "tpr": tpr}
    origin = {
        "point_no": F.when(point_no == 1, point_no - 1),
        "threshold": None,
        "fpr": fpr * 0,
        "tpr": tpr * 0,
    }
    points_df = with_row_number(thresholds, "point_no").select(
        *thresholds.keys, explode_records([origin, point])
    )
    return points_df.filter(point_no.isNotNull())


def roc_curve(sliced: SlicedFrame) -> DataFrame:
    """Return the exact curve (point_no, threshold, fpr, tpr), dropping points between equal steps."""
    cumulative_df = with_running_sums(
        sliced, {name: F.col(name) for name in CLASSES}, look_ahead=True
    )

    def counts_equal(suffix: str) -> Column:
        negatives_equal, positives_equal = (
            F.equal_null(name, f"{name}_{suffix}") for name in CLASSES
        )
        return negatives_equal & positives_equal

    is_highest_score = counts_equal("through")
    return _to_roc_points(
        sliced.with_rows(cumulative_df.filter(is_highest_score | ~counts_equal("next")))
    )


def downsampled_roc_curve(sliced: SlicedFrame) -> DataFrame:
    """Return at most 401 exact ROC points for each model that has both classes.

    Every dropped point is within 0.005 of a retained point.
    """
    cumulative_df = with_running_sums(sliced, {name: F.col(name) for name in CLASSES})

    def step_index(exclusive: bool) -> Column:
        return F.floor(
            PLOT_STEPS
            * (
                _cumulative_rate("negatives", exclusive)
                + _cumulative_rate("positives", exclusive)
            )
        )

    return _to_roc_points(
        sliced.with_rows(
            cumulative_df.filter(
                step_index(exclusive=False) > step_index(exclusive=True)
            )
        )
    )


def count_binned_scores(scores_df: DataFrame, keys: Sequence[str]) -> SlicedFrame:
    """Like :func:`count_scores`, but first bin each model's scores into a few thousand values.

    Distinct scores are merged only if their bin holds at most 0.1% of each class, so dense
    ranges keep full resolution. AUC changes by at most 0.0005, and every remaining score is
    an observed score whose FPR and TPR are unchanged.
    """
    keys, model_window = list(keys), Window.partitionBy(*keys)
    clipped_score = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    binned_df = scores_df.select(
        *keys, "label", "score", F.floor(clipped_score * SCORE_BINS).alias("bin")
    )
    within_limit = [
        F.col(name) <= MAX_MERGE_FRACTION * F.sum(name).over(model_window)
        for name in CLASSES
    ]
    bin_stats_df = checkpoint(
        binned_df.groupBy(*keys, "bin")
        .agg(
            F.min("score").alias("score"),
            F.max("score").alias("top"),
            *outcome_counts("label"),
        )
        .withColumn(
            "merged",
            within_limit[0] & within_limit[1] | (F.col("score") == F.col("top")),
        )
    )
    unmerged_df = join_lookup(
        binned_df,
        bin_stats_df.filter("NOT merged").select(*keys, "bin"),
        [*keys, "bin"],
    )
    counts_df = (
        bin_stats_df.filter("merged")
        .select(*keys, "score", *CLASSES)
        .union(_count_labels_per_score(unmerged_df, keys))
    )
    return slice_by_value(checkpoint(counts_df), keys, -F.col("score"))
