"""Partition the feature space into k-d tree cells and find nearest neighbours within a cell.

A point is a vector of numeric features (measures) followed by binary features. ``weights``
scale the numeric features.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rarecast.kernels.batches import (
    Batches,
    build_feature_matrix,
    chunk_by_size,
    matrix_to_list_array,
    list_array_to_matrix,
    group_indices_by_value,
)

LEAF_POINTS = 192
QUERY_BATCH = 512
OUTPUT_BATCH = 20_000


class KdSplit(NamedTuple):
    """A split sending values up to ``left_end`` to ``left``, and from ``right_start`` to ``left + 1``."""

    axis: int
    left_end: float
    right_start: float
    left: int


def _choose_split(points: np.ndarray, weights: np.ndarray, least: int) -> tuple | None:
    """Choose a split with at least ``least`` points per side, or return None if there is none.

    Binary features are preferred because their sides are a full unit apart. Otherwise, split
    near the median of the numeric feature with the largest weighted spread.
    """
    num_points = len(points)
    num_measures = len(weights)
    one_counts = points[:, num_measures:].sum(axis=0)
    min_child_sizes = np.minimum(one_counts, num_points - one_counts)
    if min_child_sizes.max(initial=0) >= least:
        return num_measures + int(min_child_sizes.argmax()), 0.0, 1.0
    spreads = points[:, :num_measures].std(axis=0) * weights
    for axis in np.argsort(-spreads).tolist():
        values, counts = np.unique(points[:, axis], return_counts=True)
        min_child_sizes = np.minimum(counts.cumsum(), num_points - counts.cumsum())
        if min_child_sizes.max() >= least:
            threshold = float(values[min_child_sizes.argmax()])
            return axis, threshold, threshold
    return None


def build_kd_tree(
    points: np.ndarray, weights: np.ndarray, least: int, most: int
) -> list[KdSplit | None]:
    """Build a k-d tree whose cells (the None entries) hold about ``least`` to ``most`` points."""
    nodes, stack = [None], [(0, points)]
    while stack:
        node, node_points = stack.pop()
        if len(node_points) <= most:
            continue
        if split_args := _choose_split(node_points, weights, least) or _choose_split(
            node_points, weights, 1
        ):
            split = nodes[node] = KdSplit(*split_args, len(nodes))
            goes_left = node_points[:, split.axis] <= split.left_end
            nodes += [None, None]
            stack += [
                (split.left, node_points[goes_left]),
                (split.left + 1, node_points[~goes_left]),
            ]
    return nodes


def assign_cells(nodes: list[KdSplit | None], points: np.ndarray) -> np.ndarray:
    cell_ids = np.zeros(len(points), np.int32)
    stack = [(0, np.arange(len(points)))]
    while stack:
        node, rows = stack.pop()
        split = nodes[node]
        if split is None:
            cell_ids[rows] = node
        elif len(rows):
            goes_left = points[rows, split.axis] <= split.left_end
            stack += [(split.left, rows[goes_left]), (split.left + 1, rows[~goes_left])]
    return cell_ids


def find_cells_within_radius(
    nodes: list[KdSplit | None],
    points: np.ndarray,
    weights: np.ndarray,
    squared_radii: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each cell, the rows whose search radius overlaps it, and their squared distances to it."""
    stack = [(0, np.arange(len(points)), np.zeros(len(points)), {})]
    while stack:
        node, rows, dists, bounds = stack.pop()
        in_radius = dists < squared_radii[rows]
        rows = rows[in_radius]
        dists = dists[in_radius]
        split = nodes[node]
        if not len(rows):
            continue
        if split is None:
            yield node, rows, dists
            continue
        x = points[rows, split.axis]
        weight = weights[split.axis] if split.axis < len(weights) else 1
        low, high = bounds.get(split.axis, (-np.inf, np.inf))
        axis_dists = (x - x.clip(low, high)) ** 2
        for child, interval in enumerate(
            [(low, split.left_end), (split.right_start, high)], split.left
        ):
            delta = ((x - x.clip(*interval)) ** 2 - axis_dists) * weight**2
            stack.append((child, rows, dists + delta, {**bounds, split.axis: interval}))


def _squared_distances(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between ``a`` and ``b``.

    Numeric features use differences and binary features use mismatch counts, so identical
    points give exactly 0.
    """
    bits_a = a[:, len(weights) :]
    bits_b = b[:, len(weights) :]
    total = bits_a.sum(axis=1)[:, None] + (1 - 2 * bits_a) @ bits_b.T
    for axis, weight in enumerate(weights):
        total += ((a[:, axis, None] - b[:, axis].copy()) * weight) ** 2
    return total


def _distance_lower_bounds(
    a: np.ndarray, b: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the squared distance from each point in ``a`` to the bounding box of ``b``.

    Even with floating-point rounding, this never exceeds the distance to a point in the box.
    """
    gaps = a - a.clip(b.min(axis=0), b.max(axis=0))
    total = np.abs(gaps[:, len(weights) :]).sum(axis=1)
    for axis, weight in enumerate(weights):
        total += (gaps[:, axis] * weight) ** 2
    return total


def _update_nearest_neighbors(
    points: np.ndarray,
    weights: np.ndarray,
    candidate_rows: np.ndarray,
    known_dists: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Search ``candidate_rows`` for closer neighbours than the sorted, squared ``known_dists``.

    Returns the updated distances and the neighbour indices, with -1 where a known distance was
    kept. As in the global search, each point checks its own leaf first, then the other leaves
    within its search radius.
    """
    k = known_dists.shape[1]
    best_dists = known_dists.copy()
    best_indices = np.full(known_dists.shape, -1, np.int32)
    if not len(candidate_rows) or not known_dists.any():
        return best_dists, best_indices
    nodes = build_kd_tree(points[candidate_rows], weights, 4 * k, LEAF_POINTS)
    leaf_ids = assign_cells(nodes, points)
    candidates_by_leaf = {
        leaf: candidate_rows[idx]
        for leaf, idx in group_indices_by_value(leaf_ids[candidate_rows]).items()
    }

    def update_top_k(candidates: np.ndarray, rows: np.ndarray) -> None:
        rows = rows[
            _distance_lower_bounds(points[rows], points[candidates], weights)
            < best_dists[rows, -1]
        ]
        for start in range(0, len(rows), QUERY_BATCH):
            batch = rows[start : start + QUERY_BATCH]
            dists = _squared_distances(points[batch], points[candidates], weights)
            dists[batch[:, None] == candidates] = np.inf
            has_closer = dists.min(axis=1) < best_dists[batch, -1]
            batch = batch[has_closer]
            dists = dists[has_closer]
            merged_dists = np.hstack([best_dists[batch], dists])
            merged_indices = np.hstack(
                [best_indices[batch], np.broadcast_to(candidates, dists.shape)]
            )
            for rank in range(k):
                nearest = np.arange(len(batch)), merged_dists.argmin(axis=1)
                best_dists[batch, rank], best_indices[batch, rank] = (
                    merged_dists[nearest],
                    merged_indices[nearest],
                )
                merged_dists[nearest] = np.inf

    for leaf, rows in group_indices_by_value(leaf_ids).items():
        update_top_k(candidates_by_leaf[leaf], rows[best_dists[rows, -1] > 0])
    for leaf, rows, _ in find_cells_within_radius(
        nodes, points, weights, best_dists[:, -1]
    ):
        update_top_k(candidates_by_leaf[leaf], rows[leaf_ids[rows] != leaf])
    return best_dists, best_indices


def _build_neighbor_batch(
    table: pa.Table, columns: Sequence[str], dists: np.ndarray, indices: np.ndarray
):
    rows, ranks = np.nonzero(np.isfinite(dists) & (indices >= 0))
    pairs = table.select(["fit", *columns]).take(rows)
    for name in columns:
        pairs = pairs.append_column(
            f"neighbor_{name}", table[name].take(indices[rows, ranks])
        )
    return pairs.append_column("distance", [np.sqrt(dists[rows, ranks])])


class NeighborSearch(NamedTuple):
    """A k-nearest-neighbour search, defined by its cells, per-fit weights and neighbour count.

    ``misses`` is the maximum fraction of a cell's neighbours that may be wrong; 0 gives an exact
    search. No cell has more than ``cell_limit`` points, and query points from other cells are
    processed in chunks of about that size.
    """

    nodes: list[KdSplit | None]
    weights: Mapping[int, np.ndarray]
    bit_count: int
    neighbors: int
    misses: float
    cell_limit: int

    def homes(self, fit_ids: pa.Array, measures: pa.Array, bits: pa.Array) -> pa.Array:
        """Return the ID of the cell containing each point (its home cell), unique across fits."""
        cell_ids = assign_cells(
            self.nodes, build_feature_matrix(measures, bits, self.bit_count)
        )
        return pa.array(fit_ids.to_numpy() * len(self.nodes) + cell_ids)

    def answer_at_home(self, columns: Sequence[str], batches: Batches) -> Batches:
        """Pair each point with its nearest neighbours in the same cell, ranked from 1."""
        table, _, _, local_dists, local_indices = self._search_home(batches)
        ranks = np.tile(np.arange(self.neighbors, dtype=np.int32) + 1, len(table))
        pairs = _build_neighbor_batch(
            table, columns, local_dists, local_indices
        ).append_column("neighbor_no", [ranks])
        yield from pairs.to_batches(OUTPUT_BATCH)

    def plan_visits(self, batches: Batches) -> Batches:
        """Emit each point once for its home cell and once for every other cell it must search.

        Each row includes the home cell results: the ``known`` squared distances and the
        neighbours' ``positions``.
        """
        table, points, weights, local_dists, local_indices = self._search_home(batches)
        fit_id, home_cell = divmod(table["cell"][0].as_py(), len(self.nodes))

        all_rows, rows_by_cell, boundary_dists = (
            np.arange(len(points)),
            {},
            np.full(len(points), np.inf),
        )
        for cell, rows, dists in find_cells_within_radius(
            self.nodes, points, weights, local_dists[:, -1]
        ):
            if cell != home_cell:
                rows_by_cell[cell], boundary_dists[rows] = rows, np.minimum(
                    boundary_dists[rows], dists
                )
        should_replicate = ~self._may_stay_home(local_dists, boundary_dists)
        rows_by_cell = {
            home_cell: all_rows,
            **{
                cell: rows[should_replicate[rows]]
                for cell, rows in rows_by_cell.items()
            },
        }

        query_rows = np.concatenate(list(rows_by_cell.values()))
        target_cells = np.repeat(
            list(rows_by_cell), [len(cell_rows) for cell_rows in rows_by_cell.values()]
        ).astype(np.int32)
        for start in range(0, len(query_rows), OUTPUT_BATCH):
            rows, cell_ids = (
                array[start : start + OUTPUT_BATCH]
                for array in (query_rows, target_cells)
            )
            yield from (
                table.drop_columns("cell")
                .take(rows)
                .append_column("cell", [fit_id * len(self.nodes) + cell_ids])
                .append_column("resident", [cell_ids == home_cell])
                .append_column("known", matrix_to_list_array(local_dists[rows]))
                .append_column("positions", matrix_to_list_array(local_indices[rows]))
                .to_batches()
            )

    def _may_stay_home(
        self, local_dists: np.ndarray, boundary_dists: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the points that can skip the cross-cell search.

        Selects as many points as the ``misses`` budget allows, assuming every uncertain neighbour
        is wrong. A local neighbour is uncertain only if another cell's boundary is closer.
        """
        uncertain_counts = np.where(
            np.isinf(local_dists), np.inf, local_dists > boundary_dists[:, None]
        ).sum(axis=1)
        order = np.argsort(uncertain_counts, kind="stable")
        can_skip = np.zeros(len(boundary_dists), bool)
        can_skip[order] = (
            uncertain_counts[order].cumsum() < self.misses * local_dists.size
        )
        return can_skip

    def answer_visits(self, columns: Sequence[str], batches: Batches) -> Batches:
        """Pair each point routed to a cell with its candidate neighbours in that cell.

        The cell's own points (``resident`` rows) arrive first, so all are in the first chunk.
        """
        resident_batches = []
        sort_keys = [("resident", "descending"), ("id", "ascending")]
        for chunk in chunk_by_size(batches, len, self.cell_limit):
            table, points, weights = self._unpack(
                pa.Table.from_batches(resident_batches + chunk), sort_keys
            )
            is_resident = table["resident"].to_numpy()
            known_dists = list_array_to_matrix(table["known"])
            # Resident rows have already searched this cell; zero their distances to skip them.
            query_dists = np.where(is_resident[:, None], 0, known_dists)
            best_dists, best_indices = _update_nearest_neighbors(
                points, weights, np.flatnonzero(is_resident), query_dists
            )
            if not resident_batches:
                resident_batches = table.filter(is_resident).to_batches()
                best_dists[is_resident] = known_dists[is_resident]
                best_indices[is_resident] = list_array_to_matrix(table["positions"])[
                    is_resident
                ]
            yield from _build_neighbor_batch(
                table, columns, best_dists, best_indices
            ).to_batches(OUTPUT_BATCH)

    def audit(self, probes: pa.Table, batches: Batches) -> Batches:
        """Pair ``probes`` with their nearest neighbours in each partition chunk, with cell IDs."""
        for chunk in chunk_by_size(batches, len, self.cell_limit):
            combined = pa.concat_tables(
                [probes.cast(chunk[0].schema), pa.Table.from_batches(chunk)]
            )
            points = build_feature_matrix(
                combined["measures"], combined["bits"], self.bit_count
            )
            initial_dists = np.zeros((len(combined), self.neighbors))
            initial_dists[: len(probes)] = np.inf
            weights = self.weights[combined["fit"][0].as_py()]
            nearest = _update_nearest_neighbors(
                points, weights, np.arange(len(probes), len(combined)), initial_dists
            )
            yield from _build_neighbor_batch(
                combined, ["id", "cell"], *nearest
            ).to_batches()

    def _search_home(self, batches: Batches) -> tuple:
        table, points, weights = self._unpack(
            pa.Table.from_batches(batches), [("id", "ascending")]
        )
        all_rows = np.arange(len(points))
        initial_dists = np.full((len(points), self.neighbors), np.inf)
        return (
            table,
            points,
            weights,
            *_update_nearest_neighbors(points, weights, all_rows, initial_dists),
        )

    def _unpack(
        self, table: pa.Table, sort_keys: list
    ) -> tuple[pa.Table, np.ndarray, np.ndarray]:
        """Return the sorted table, its feature matrix and the weights for its fit.

        Sorting makes row positions and tie-breaking between equidistant points deterministic.
        """
        table = table.sort_by(sort_keys)
        points = build_feature_matrix(table["measures"], table["bits"], self.bit_count)
        return table, points, self.weights[table["fit"][0].as_py()]
