"""Array-backed fitted models and tree inference on batches of scaled feature rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rarecast.kernels.batches import (
    matrix_to_list_array,
    take_unchecked,
    group_indices_by_value,
)

# Up to this depth, evaluating every node is cheaper than looking up each row's node.
MASKED_LEVELS = 4


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


class TreeRouter(NamedTuple):
    """The subset of a :class:`Tree` needed to route rows to their leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    levels: int
    upper_splits: list[int]

    def leaves(self, columns, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf index for each of ``rows``, or for all rows by default.

        ``columns`` holds the values of all rows, indexed by feature.
        """
        node_ids = np.zeros(len(columns[0]), np.uint8)
        for parent in self.upper_splits:
            goes_right = (columns[self.feature[parent]] > self.threshold[parent]).view(
                np.uint8
            )
            is_at_parent = (node_ids == parent).view(np.uint8)
            node_ids += (
                goes_right + np.uint8(self.left[parent] - parent)
            ) * is_at_parent
        if rows is not None:
            node_ids = take_unchecked(node_ids, rows).astype(np.intp)
        if self.levels > MASKED_LEVELS:
            rows = np.arange(len(node_ids)) if rows is None else rows
            columns = np.asarray(columns)
            left = self.left.astype(np.intp)
            column_offsets = self.feature.astype(np.intp) * columns.shape[1]
            for _ in range(MASKED_LEVELS, self.levels):
                values = take_unchecked(
                    columns, take_unchecked(column_offsets, node_ids) + rows
                )
                node_ids = take_unchecked(left, node_ids) + (
                    values > take_unchecked(self.threshold, node_ids)
                )
        return node_ids


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays in level order, with no slots for absent nodes.

    A row goes to node ``left``, or to ``left + 1`` if its ``feature`` value exceeds
    ``threshold``. A leaf has an infinite threshold and its ``left`` points to itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    depth: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    rows: np.ndarray

    @classmethod
    def of_leaves(cls, first_id=0, depth=(0,), value=(0.0,), row_counts=(0,)) -> Tree:
        """Create leaves numbered from ``first_id``. The defaults give a root-only tree."""
        num_leaves = len(depth)
        return cls(
            feature=np.zeros(num_leaves, np.int16),
            threshold=np.full(num_leaves, np.inf),
            left=np.arange(first_id, first_id + num_leaves, dtype=np.int32),
            depth=np.array(depth, np.int16),
            gain=np.zeros(num_leaves, np.float32),
            value=np.array(value, float),
            rows=np.array(row_counts, np.int64),
        )

    @property
    def is_leaf(self) -> np.ndarray:
        return self.threshold == np.inf

    def route(self, binned: bool = False) -> TreeRouter:
        upper_splits = np.flatnonzero(
            ~self.is_leaf & (self.depth < MASKED_LEVELS)
        ).tolist()
        threshold = (
            self.threshold.clip(max=255).astype(np.uint8) if binned else self.threshold
        )
        return TreeRouter(
            self.feature, threshold, self.left, int(self.depth[-1]), upper_splits
        )

    def cut_off(self, max_depth: float) -> Tree:
        start, end = self.depth.searchsorted([max_depth, max_depth + 1])
        last_level = [field[start:end] for field in (self.depth, self.value, self.rows)]
        leaves = Tree.of_leaves(start, *last_level)
        return Tree(
            *[
                np.append(field[:start], leaf_field)
                for field, leaf_field in zip(self, leaves)
            ]
        )


class LinearPredictor(NamedTuple):
    intercept: float
    weights: np.ndarray


class Ensemble(NamedTuple):
    """A random forest or boosted tree model. One ensemble may be a prefix of another."""

    trees: Sequence[Tree]
    boosted: bool

    def predict(self, features: np.ndarray, cache: dict | None = None) -> np.ndarray:
        """Score each row. A shared ``cache`` reuses the sums from a prefix of the same trees."""
        prefix_sums = ({} if cache is None else cache).setdefault(
            id(self.trees[0]), {0: 0.0}
        )
        start = max(
            num_trees for num_trees in prefix_sums if num_trees <= len(self.trees)
        )
        columns = np.ascontiguousarray(features.T)
        total = np.zeros(len(features)) + prefix_sums[start]
        for tree in self.trees[start:]:
            total += take_unchecked(tree.value, tree.route().leaves(columns))
        prefix_sums[len(self.trees)] = total
        return sigmoid(total) if self.boosted else total / len(self.trees)

    def importances(self, num_features: int) -> np.ndarray:
        """Return each feature's share of the impurity decrease. Forests weight trees equally."""
        gains = np.array(
            [np.bincount(tree.feature, tree.gain, num_features) for tree in self.trees]
        )
        return to_proportions(
            (gains if self.boosted else to_proportions(gains)).sum(axis=0)
        )

    def smallest_leaf(self) -> int:
        return int(min(tree.rows[tree.is_leaf].min() for tree in self.trees))


def to_proportions(values: np.ndarray) -> np.ndarray:
    totals = values.sum(axis=-1, keepdims=True)
    return values / np.where(totals > 0, totals, 1)


def predict_by_fit(
    ensembles: Mapping[int, Sequence[Ensemble]],
    fit_ids: np.ndarray,
    features: np.ndarray,
) -> pa.Array:
    """Return a list of scores per row, one from each ensemble in that row's fit."""
    scores = np.empty((len(features), len(next(iter(ensembles.values())))))
    for fit_id, rows in group_indices_by_value(fit_ids).items():
        fit_features, cache = features[rows], {}
        scores[rows] = np.column_stack(
            [ensemble.predict(fit_features, cache) for ensemble in ensembles[fit_id]]
        )
    return matrix_to_list_array(scores)
