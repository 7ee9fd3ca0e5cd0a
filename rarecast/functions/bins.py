"""Labelled bins for numeric columns."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bins:
    """Contiguous half-open intervals ``[lower, upper)``, each with a label."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self) -> None:
        is_increasing = all(low < high for low, high in pairwise(self.edges))
        if not is_increasing or len(self.edges) != len(self.labels) + 1:
            raise ValueError(
                "Bins need rising edges and one label between each two of them"
            )

    def label(self, value: Column, default: str | None = None) -> Column:
        """Return the bin label for ``value``, or ``default`` if it is null, NaN or out of range."""
        fallback = F.lit(default).cast("string")
        case_expr = F.when(value < self.edges[0], fallback)
        for upper, label in zip(self.edges[1:], self.labels):
            case_expr = case_expr.when(value < upper, label)
        return case_expr.otherwise(fallback)
