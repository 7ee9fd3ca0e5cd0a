"""Row sampling, feature sampling and histogram-based split selection for decision trees.

A histogram has one row per statistic: the target sum, the row count and, for boosting, the
Hessian sum. It has one column per bin, ordered by node, then candidate feature, then bin.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rarecast.kernels.batches import take_unchecked
from rarecast.kernels.predictors import Tree

QUANTILE_BITS = 12


class Splits(NamedTuple):
    """The best split for each node, with ``sums`` indexed by statistic, node and side."""

    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    sums: np.ndarray

    def applied_to(self, tree: Tree, nodes: np.ndarray, shrinkage: float = 1.0) -> Tree:
        """Return the tree with two new leaves under each of ``nodes`` that has a positive gain."""

        def compute_leaf_stats(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return (
                shrinkage * sums[0] / np.where(sums[-1] > 0, sums[-1], np.inf),
                sums[1],
            )

        if len(tree.left) == 1:
            tree = Tree.of_leaves(0, [0], *compute_leaf_stats(self.sums.sum(axis=2)))
        has_gain, first_id = self.gain > 0, len(tree.left)
        parents = nodes[has_gain]
        child_sums = self.sums[:, has_gain].reshape(len(self.sums), -1)
        leaves = Tree.of_leaves(
            first_id, tree.depth[parents].repeat(2) + 1, *compute_leaf_stats(child_sums)
        )
        tree = Tree(*map(np.concatenate, zip(tree, leaves)))
        tree.feature[parents], tree.threshold[parents] = (
            self.feature[has_gain],
            self.threshold[has_gain],
        )
        tree.left[parents], tree.gain[parents] = leaves.left[::2], self.gain[has_gain]
        return tree


class TreeParams(NamedTuple):
    """Hyperparameters for training the trees of one ensemble."""

    trees: int
    max_depth: float
    features_per_split: int
    min_leaf_rows: int
    row_share: float
    learning_rate: float
    seed: int

    def may_split(self, tree: Tree) -> np.ndarray:
        return (tree.depth < self.max_depth) & (tree.rows >= 2 * self.min_leaf_rows)

    def candidates(
        self, tree_index: int, nodes: np.ndarray, num_features: int
    ) -> np.ndarray:
        """Sample candidate features for each node, deterministically across tasks and passes."""
        if self.features_per_split >= num_features:
            return np.tile(np.arange(num_features), (len(nodes), 1))
        draws = np.random.default_rng([self.seed, tree_index, 1]).random(
            (nodes.max() + 1, num_features)
        )
        return draws[nodes].argsort(axis=1)[:, : self.features_per_split]

    def gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute a split's reduction in squared error, equivalent to Gini for binary targets."""
        is_valid = np.minimum(left[1], right[1]) >= self.min_leaf_rows
        denominator = np.where(
            is_valid, left[1] * right[1] * (left[1] + right[1]), np.inf
        )
        return (left[0] * right[1] - right[0] * left[1]) ** 2 / denominator

    def best_splits(
        self,
        histogram: np.ndarray,
        candidates: np.ndarray,
        bins_per_feature: np.ndarray,
    ) -> Splits:
        """Find each node's highest-gain split. ``candidates`` has one row of features per node."""
        lengths = bins_per_feature[candidates].ravel()
        ends = lengths.cumsum()
        starts = ends - lengths
        cumulative = histogram.cumsum(axis=1, dtype=float)
        left = cumulative - np.repeat(
            cumulative[:, starts] - histogram[:, starts], lengths, axis=1
        )
        right = np.repeat(cumulative[:, ends - 1], lengths, axis=1) - cumulative

        gain = self.gain(left, right)
        best_bins = segmented_argmax(gain, starts[:: candidates.shape[1]])
        candidate_indices = ends.searchsorted(best_bins, side="right")
        sums = np.stack([left[:, best_bins], right[:, best_bins]], axis=2)
        return Splits(
            candidates.ravel()[candidate_indices],
            best_bins - starts[candidate_indices],
            gain[best_bins],
            sums,
        )


def segmented_argmax(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of the first maximum of each segment defined by ``starts``."""
    segment_max = np.maximum.reduceat(values, starts).repeat(
        np.diff(starts, append=len(values))
    )
    max_indices = np.flatnonzero(values == segment_max)
    return max_indices[max_indices.searchsorted(starts)]


class RowSampler:
    """Use each cell's hash to draw how many of its rows are in a tree's sample.

    For n identical rows, the count is Poisson with replacement and binomial without. Both
    distributions are additive, so a cell's size is decomposed into powers of two and their
    draws are summed.
    """

    def __init__(
        self,
        weight: np.ndarray,
        lot: np.ndarray,
        share: float,
        replace: bool,
        quantile_cache: dict | None = None,
    ):
        """Prepare to sample the fraction ``share`` of cells with sizes ``weight`` and hashes ``lot``.

        Samplers that share a ``quantile_cache`` compute each distribution only once.
        """
        self.size, cache = len(weight), {} if quantile_cache is None else quantile_cache
        powers = range(int(weight.max()).bit_length())
        distributions = [(2**power, share, replace) for power in powers]
        cache |= {
            params: _sample_count_quantiles(*params)
            for params in distributions
            if params not in cache
        }
        if (tables_key := tuple(distributions)) not in cache:
            tables = np.array([cache[params] for params in distributions])
            cache[tables_key] = tables.astype(
                np.min_scalar_type(int(tables.max(axis=1).sum()))
            )
        self.tables = cache[tables_key]

        # Powers whose cells are contiguous are sampled one slice at a time; the rest in one batch.
        self.stretches = []
        self.scattered = None
        scattered_by_power = {}
        for power in powers:
            (cells,) = (weight & 1 << power != 0).nonzero()
            if len(cells) and cells[-1] - cells[0] < len(cells):
                cells = slice(cells[0], cells[-1] + 1)
                self.stretches.append((power, cells, lot[cells]))
            elif len(cells):
                scattered_by_power[power] = cells
        if scattered_by_power:
            cells = np.concatenate(list(scattered_by_power.values()))
            power = np.repeat(
                list(scattered_by_power),
                [len(indices) for indices in scattered_by_power.values()],
            )
            self.scattered = power, cells, lot[cells], power << QUANTILE_BITS

    @staticmethod
    def quickest_order(weight: np.ndarray, lot: np.ndarray) -> np.ndarray:
        """Return an order in which cells with weight bit 0 set are contiguous, and likewise bit 1."""
        return np.lexsort(
            [lot.astype(np.uint8), np.array([0, 1, 3, 2], np.uint8)[weight & 3]]
        )

    @staticmethod
    def mixers(seed: int, tree_index: int) -> np.ndarray:
        """Generate odd multipliers, one per power of two, that map hashes to one tree's draws."""
        return (
            np.random.default_rng([seed, tree_index]).integers(
                2**64, size=64, dtype=np.uint64
            )
            | 1
        )

    def draw(self, seed: int, tree_index: int) -> np.ndarray:
        return self.draw_with(self.mixers(seed, tree_index)).astype(float)

    def draw_with(self, multipliers: np.ndarray) -> np.ndarray:
        """Return the sample counts in the smallest unsigned dtype that fits any possible count."""

        def to_quantile_indices(mixed_hashes: np.ndarray) -> np.ndarray:
            mixed_hashes >>= 64 - QUANTILE_BITS
            return mixed_hashes.view(np.int64)

        counts = np.zeros(self.size, self.tables.dtype)
        for power, cells, hashes in self.stretches:
            counts[cells] += take_unchecked(
                self.tables[power], to_quantile_indices(hashes * multipliers[power])
            )
        if self.scattered:
            power, cells, hashes, offsets = self.scattered
            np.add.at(
                counts,
                cells,
                take_unchecked(
                    self.tables,
                    offsets
                    + to_quantile_indices(hashes * take_unchecked(multipliers, power)),
                ),
            )
        return counts


def _sample_count_quantiles(num_rows: int, share: float, replace: bool) -> np.ndarray:
    """Return evenly spaced quantiles of the number of rows sampled from ``num_rows``."""
    mean = num_rows * share
    half_width = 8 * mean**0.5 + 8
    counts = np.arange(
        max(int(mean - half_width), 0), int(mean + half_width), dtype=float
    )
    odds = (
        mean
        if replace
        else np.maximum(num_rows + 1 - counts[1:], 0) * share / (1 - share)
    )
    cumulative_mass = np.append(1, odds / counts[1:]).cumprod().cumsum()
    probabilities = (np.arange(2**QUANTILE_BITS) + 0.5) / 2**QUANTILE_BITS
    return counts[cumulative_mass.searchsorted(probabilities * cumulative_mass[-1])]
