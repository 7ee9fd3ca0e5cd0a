"""Grow a size-bounded branch of a tree to full depth, using exact thresholds instead of bins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from rarecast.kernels.batches import (
    BLOCK_BYTES,
    Batches,
    change_mask,
    buffer_output,
    chunk_by_size,
    list_array_to_matrix,
    downcast_integers,
    take_unchecked,
    group_indices_by_value,
)
from rarecast.kernels.parcels import unpack_payloads, parcels
from rarecast.kernels.predictors import Tree
from rarecast.kernels.splits import TreeParams, RowSampler, Splits, segmented_argmax


class _PackedFeatures:
    """Packed feature rows: two flag bits per value in ``marks``, non-0/1 values in ``others``."""

    def __init__(self, values: np.ndarray):
        is_non_binary = (values != 0) & (values != 1)
        self.marks = np.packbits(np.hstack([values == 1, is_non_binary]), axis=1)
        self.others = values[is_non_binary]
        self.counts = is_non_binary.sum(axis=1)
        self.ends = self.counts.cumsum()

    def parcels(self, indices: np.ndarray, starts: np.ndarray) -> dict[str, pa.Array]:
        counts = self.counts[indices]
        ends = counts.cumsum()
        non_binary = take_unchecked(
            self.others,
            (self.ends[indices] - ends).repeat(counts) + np.arange(ends[-1]),
        )
        return {
            "marks": parcels(self.marks.take(indices, axis=0), starts),
            "others": parcels(non_binary, ends[starts] - counts[starts]),
        }


def unpack_features(payloads: pa.Table, n_features: int) -> np.ndarray:
    """Decode the feature rows from payloads produced by :func:`route_to_branches`."""
    flags = unpack_payloads(payloads["marks"], np.uint8).reshape(
        -1, -(-n_features // 4)
    )
    flags = np.unpackbits(flags, axis=1, count=2 * n_features).view(bool)
    values = flags[:, :n_features].astype(float)
    values.ravel()[np.flatnonzero(flags[:, n_features:])] = unpack_payloads(
        payloads["others"], float
    )
    return values


def route_to_branches(
    crowns: Mapping[int, Sequence[Tree]], growth: TreeParams | None, batches: Batches
) -> Batches:
    """Route rows through the top levels (``crowns``) of their fit's trees and pack them by leaf.

    With ``growth``, emit only each tree's bootstrap sample and skip leaves that are already
    pure. Each row is then tagged with ``2 * bootstrap count + label``. Without ``growth``, the
    tag is the row's ``point``.
    """

    def route_rows(table: pa.Table, fit_id: int) -> Batches:
        values = list_array_to_matrix(table["features"])
        columns = np.ascontiguousarray(values.T)
        packed = _PackedFeatures(values)
        base_tags = table["label" if growth else "point"].to_numpy().astype(np.int64)
        if growth:
            sampling_keys = table["lot"].to_numpy().astype(np.uint64)
            sampler = RowSampler(
                table["weight"].to_numpy(),
                sampling_keys,
                growth.row_share,
                replace=True,
            )
        for tree_no, top_tree in enumerate(crowns[fit_id]):
            tags = (
                2 * sampler.draw(growth.seed, tree_no).astype(np.int64) + base_tags
                if growth
                else base_tags
            )
            selected = np.flatnonzero(tags > 1) if growth else np.arange(len(table))
            leaves = find_leaves_unbalanced(top_tree, columns, selected)
            if growth:
                is_impure = (top_tree.value % 1 > 0)[leaves]
                selected = selected[is_impure]
                leaves = leaves[is_impure]
            if len(selected):
                order = downcast_integers(leaves).argsort(kind="stable")
                selected = selected[order]
                starts = np.flatnonzero(change_mask(leaves[order]))
                leaf_ids = leaves[order[starts]].astype(np.int32)
                tree_keys = {
                    "fit": np.full_like(leaf_ids, fit_id),
                    "tree_no": np.full_like(leaf_ids, tree_no),
                }
                payloads = {
                    "tags": parcels(tags[selected], starts),
                    **packed.parcels(selected, starts),
                }
                yield pa.record_batch({**tree_keys, "branch_no": leaf_ids, **payloads})

    chunks = map(
        pa.Table.from_batches,
        chunk_by_size(batches, lambda batch: batch.nbytes, BLOCK_BYTES),
    )
    routed_batches = (
        routed_batch
        for chunk in chunks
        for fit_id, indices in group_indices_by_value(chunk["fit"].to_numpy()).items()
        for routed_batch in route_rows(chunk.take(indices), fit_id)
    )
    return buffer_output(routed_batches, lambda batch: batch.nbytes)


def find_leaves_unbalanced(
    tree: Tree, columns: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return the leaf that each row in ``row_indices`` reaches in a highly unbalanced tree.

    Every few levels, rows that have reached a leaf are removed from the active set.
    """
    feature_stride, row_stride = np.array(columns.strides) // columns.itemsize
    values = columns.ravel("K")
    feature_offset = tree.feature * feature_stride
    left = tree.left.astype(np.intp)
    is_internal = ~tree.is_leaf
    leaves, node = np.zeros((2, len(row_indices)), np.intp)
    active = np.arange(len(row_indices))
    row_start = row_indices * row_stride
    while len(active):
        for _ in range(4):
            feature_values = take_unchecked(
                values, take_unchecked(feature_offset, node) + row_start
            )
            node = take_unchecked(left, node) + (
                feature_values > take_unchecked(tree.threshold, node)
            )
        leaves[active] = node
        remaining = np.flatnonzero(take_unchecked(is_internal, node))
        active = take_unchecked(active, remaining)
        row_start = take_unchecked(row_start, remaining)
        node = take_unchecked(node, remaining)
    return leaves


def _rank_features(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and a dense rank matrix, its width padded to a multiple of 8."""
    n_rows, n_features = features.shape
    is_one = features == 1
    non_binary_indices = np.flatnonzero((features != 0) & ~is_one)
    distinct, inverse = np.unique(
        np.append([0, 1], take_unchecked(features, non_binary_indices)),
        return_inverse=True,
    )
    inverse = downcast_integers(inverse)
    unpadded_ranks = inverse[0] + is_one * (inverse[1] - inverse[0])
    unpadded_ranks.put(non_binary_indices, inverse[2:])
    ranks = np.zeros((n_rows, n_features + -n_features % 8), inverse.dtype)
    ranks[:, :n_features] = unpadded_ranks
    return distinct, ranks


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each row of non-negative integers, returning the sorted keys and the sort indices.

    Sorting keys with their index packed into the low bits is several times faster than argsort.
    """
    index_bits = keys.shape[-1].bit_length()
    if keys.max() >> 63 - index_bits:
        return np.sort(keys), keys.argsort(kind="stable")
    packed = keys << index_bits
    packed |= np.arange(keys.shape[-1])
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def grow_branch(
    features: np.ndarray,
    counts: np.ndarray,
    growth: TreeParams,
    rng: np.random.Generator,
) -> Tree:
    """Grow a branch level by level until every leaf is pure or its rows have identical features.

    ``counts`` holds the positive and total counts represented by each row of ``features``. Each
    node samples split candidates from the features that are non-constant within it.
    """
    total, (distinct, ranks) = counts.sum(axis=1), _rank_features(features)
    tree = Tree.of_leaves(0, [0], [total[0] / total[1]], [total[1]])
    # Pack both counts into a complex number so they are gathered and summed in one operation.
    packed_counts = counts[0] + 1j * counts[1]
    node, depth = np.zeros(len(features), np.int64), 0
    while True:
        needs_split = (tree.depth == depth) & (tree.value > 0) & (tree.value < 1)
        active = np.flatnonzero(take_unchecked(needs_split, node))
        if not len(active):
            return tree
        node, order = _sort_with_indices(take_unchecked(node, active))
        active = take_unchecked(active, order)
        is_first = change_mask(node)
        ranks = ranks.take(active, axis=0)
        packed_counts = take_unchecked(packed_counts, active)
        starts = np.flatnonzero(is_first)
        node_index = is_first.cumsum() - 1

        changed = change_mask(ranks)
        changed[starts] = False
        is_non_constant = np.bitwise_or.reduceat(changed.view(np.uint64), starts).view(
            bool
        )
        is_non_constant = is_non_constant[:, : features.shape[1]]
        candidate_features = (
            rng.random(is_non_constant.shape) - is_non_constant
        ).argsort()[:, : growth.features_per_split]
        row_start = np.arange(0, ranks.size, ranks.shape[1])
        candidate_ranks = take_unchecked(
            ranks, candidate_features.T.take(node_index, axis=1) + row_start
        )

        splits = _best_splits(
            node_index * len(distinct) + candidate_ranks,
            packed_counts,
            starts,
            candidate_features,
            distinct,
            growth,
        )
        tree = splits.applied_to(tree, node[starts])
        depth = depth + 1
        values = take_unchecked(
            distinct,
            take_unchecked(ranks, take_unchecked(tree.feature, node) + row_start),
        )
        node = np.add(
            take_unchecked(tree.left, node),
            values > take_unchecked(tree.threshold, node),
            dtype=np.int64,
        )


def _best_splits(
    keys: np.ndarray,
    packed_counts: np.ndarray,
    starts: np.ndarray,
    candidate_features: np.ndarray,
    distinct: np.ndarray,
    growth: TreeParams,
) -> Splits:
    """Find the best split for each node. ``starts`` holds the offset of each node's first row.

    ``keys`` has one row per column of ``candidate_features``. Keys sort by node, then by rank
    among the ``distinct`` values. Splits are evaluated only where the key changes.
    """
    keys, order = _sort_with_indices(keys)
    is_last = np.ones(keys.shape, bool)
    np.not_equal(keys[:, 1:], keys[:, :-1], out=is_last[:, :-1])
    ends = np.flatnonzero(is_last)
    node_index = take_unchecked(keys, ends) // len(distinct)
    totals = np.add.reduceat(packed_counts, starts)
    left = take_unchecked(
        take_unchecked(packed_counts, order).cumsum(axis=1), ends
    ) - take_unchecked(totals.cumsum() - totals, node_index)
    right = take_unchecked(totals, node_index) - left
    left = np.array([left.real, left.imag])
    right = np.array([right.real, right.imag])

    is_valid = np.minimum(left[1], right[1]) >= growth.min_leaf_rows
    # Allow zero-gain splits, since they may enable useful splits deeper in the tree.
    gain = (growth.gain(left, right) + 1e-30) * is_valid
    segment_starts = np.arange(0, keys.size, keys.shape[1])[:, None] + starts
    best_per_feature = segmented_argmax(
        gain, ends.searchsorted(segment_starts.ravel())
    ).reshape(segment_starts.shape)
    best_candidate = gain[best_per_feature].argmax(axis=0)
    nodes = np.arange(len(starts))
    best = best_per_feature[best_candidate, nodes]
    lower, upper = (
        distinct[take_unchecked(keys, ends[best] + offset) % len(distinct)]
        for offset in (0, 1)
    )
    threshold = np.minimum((lower + upper) / 2, np.nextafter(upper, -np.inf))
    return Splits(
        candidate_features[nodes, best_candidate],
        threshold,
        gain[best],
        np.stack([left[:, best], right[:, best]], 2),
    )
