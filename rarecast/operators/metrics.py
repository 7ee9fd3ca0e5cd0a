"""Evaluate predictions at the 0.5 threshold: confusion counts, metrics and per-class reports.

Inputs are a DataFrame with ``label`` and ``score`` columns and the grouping ``keys`` that identify
each model. Only plain aggregations are used, so these functions also work on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.frames import explode_records
from rarecast.functions.numbers import is_finite, ratio_or_zero

DECISION_THRESHOLD = 0.5
# Each cell of the confusion matrix as (actual, predicted).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def predict_label(score: Column) -> Column:
    """Return 1 for a score above the decision threshold and 0 for a score at or below it."""
    return (score > DECISION_THRESHOLD).cast("int")


def with_prediction(scores: DataFrame) -> DataFrame:
    return scores.withColumn("prediction", predict_label(F.col("score")))


def filter_finite_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(is_finite(F.col("score")))


def confusion_cells(negatives: Column, positives: Column) -> list[Column]:
    """Return aggregate expressions for tp, fp, fn and tn, weighted by each row's class counts."""
    prediction = predict_label(F.col("score"))
    counts_by_class = (negatives, positives)
    return [
        F.sum(
            F.when(prediction == predicted, counts_by_class[actual]).otherwise(0)
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_counts(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count tp, fp, fn and tn for each model."""
    return scores.groupBy(*keys).agg(
        *confusion_cells(1 - F.col("label"), F.col("label"))
    )


def _class_metrics(tp_column: str, fp_column: str, fn_column: str) -> dict[str, Column]:
    tp = F.col(tp_column)
    fp = F.col(fp_column)
    fn = F.col(fn_column)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add scored_rows, positives, accuracy and the precision, recall and F1 of class 1."""
    correct = F.col("tp") + F.col("tn")
    incorrect = F.col("fp") + F.col("fn")
    return counts.withColumns(
        {
            "scored_rows": correct + incorrect,
            "positives": F.col("tp") + F.col("fn"),
            "accuracy": ratio_or_zero(correct, correct + incorrect),
            **_class_metrics("tp", "fp", "fn"),
        }
    )


def confusion_matrix(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return four (actual, predicted, row_count) rows per model, including zero counts."""
    cells = [
        {"actual": a, "predicted": p, "row_count": F.col(n)}
        for n, (a, p) in CONFUSION_CELLS.items()
    ]
    return counts.select(*keys, explode_records(cells))


def classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return five rows per model: each class, accuracy, and the macro and weighted averages."""
    neg_metrics = _class_metrics("tn", "fn", "fp")
    pos_metrics = _class_metrics("tp", "fp", "fn")
    negatives = F.col("tn") + F.col("fp")
    positives = F.col("tp") + F.col("fn")
    total = negatives + positives
    accuracy = {
        "precision": None,
        "recall": None,
        "f1_score": (F.col("tp") + F.col("tn")) / total,
    }
    macro = {name: (neg_metrics[name] + pos_metrics[name]) / 2 for name in pos_metrics}
    weighted = {
        name: (neg_metrics[name] * negatives + pos_metrics[name] * positives) / total
        for name in pos_metrics
    }
    entries = [
        {"entry": "0", **neg_metrics, "support": negatives},
        {"entry": "1", **pos_metrics, "support": positives},
        {"entry": "accuracy", **accuracy, "support": total},
        {"entry": "macro avg", **macro, "support": total},
        {"entry": "weighted avg", **weighted, "support": total},
    ]
    return counts.select(*keys, explode_records(entries))
