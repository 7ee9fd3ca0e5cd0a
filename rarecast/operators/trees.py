"""Random forests and gradient boosting, trained level by level from aggregated histograms.

Two optimizations keep the cost down. Trees use only binned features, so rows with identical bins
are first aggregated into one weighted cell, which bounds the cell count as the data grows.
A single pass over the cells also serves every fit and hyperparameter setting, whereas a separate
estimator per fold and setting would need its own scan.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.bits import count_packed_words
from rarecast.functions.frames import create_local_df
from rarecast.functions.numbers import seeded_hash, seeded_uniform
from rarecast.kernels import boosting, forest
from rarecast.kernels.batches import group_indices_by_value
from rarecast.kernels.crossing import Crossing, Cut, table_shapes
from rarecast.kernels.predictors import Tree
from rarecast.kernels.splits import TreeParams, Splits
from rarecast.operators.blocks import PrepickledFunction, CachedRunBlocks
from rarecast.operators.quantiles import equal_frequency_edges, value_counts
from rarecast.operators.training_sets import FINAL_FIT, TrainingSets
from rarecast.session import checkpoint, rows_per_task
from rarecast.settings import Settings

# A fixed threshold for binary features stops trees from identifying synthetic rows by their
# fractional values.
BINARY_SPLIT_THRESHOLD = 0.5
# Histogram memory budget per fit, which limits the number of nodes processed in one pass.
HISTOGRAM_BYTES = 64 << 20
# Ensembles are sent to every task, so any with more nodes than this are rejected.
MAX_NODES = 1 << 24
# Minimum and maximum cells per partition, as multiples of the usual rows per task.
SMALLEST_PARTITION, LARGEST_PARTITION = 1 / 32, 8
# Each fit's cells are hashed into this many groups by their binary features.
GROUPS_PER_FIT = 64
# Boosting falls back to one level per pass if an ensemble's pairwise feature histograms exceed
# these limits on memory or multiplications per cell.
CROSSED_BYTES, CROSSED_WORK = 3 << 20, 100
# Reapplying trees is cheaper than updating the cached cells, until this many trees are pending.
TREES_PER_UPDATE = 3

NodesByTree = dict[forest.TreeKey, np.ndarray]


def _group_id() -> Column:
    return (F.col("fit") - FINAL_FIT) * GROUPS_PER_FIT + F.pmod(
        F.hash("bits"), F.lit(GROUPS_PER_FIT)
    )


def _count_cells_per_group(rows: DataFrame) -> dict[int, int]:
    return dict(rows.groupBy(_group_id()).count().collect())


@dataclass(frozen=True)
class BinnedCells:
    """Aggregated training ``rows`` with columns (fit, label, bins, bits, weight, lot).

    ``sizes`` holds the cell count per group, and ``edges`` holds each fit's bin edges by feature.
    ``lot`` is a per-cell hash that trees use for row sampling.
    """

    rows: DataFrame
    sizes: Mapping[int, int]
    edges: Mapping[int, Sequence[Sequence[float]]]
    sets: TrainingSets

    @property
    def bin_counts(self) -> np.ndarray:
        return np.max(
            [
                [len(feature_edges) + 1 for feature_edges in edges]
                for edges in self.edges.values()
            ],
            axis=0,
        )

    def partitioned(self) -> DataFrame:
        """Repartition the cells evenly across as many cores as the data size justifies.

        A partition emits histograms for every fit it holds, so groups get contiguous ranges to
        minimize the fits per partition. This also co-locates cells with identical binary
        features, which are aggregated together.
        """
        spark = self.rows.sparkSession
        total_cells = sum(self.sizes.values())
        full_tasks = total_cells / rows_per_task(spark)
        usable_cores = min(
            spark.sparkContext.defaultParallelism, full_tasks / SMALLEST_PARTITION
        )
        num_partitions = math.ceil(max(usable_cores, full_tasks / LARGEST_PARTITION))
        sizes = [self.sizes.get(group_id, 0) for group_id in range(max(self.sizes) + 1)]
        bounds = F.lit(
            [offset / total_cells for offset in accumulate(sizes, initial=0)]
        )
        group_id = _group_id()
        position = bounds[group_id] + seeded_uniform(0, "lot") * (
            bounds[group_id + 1] - bounds[group_id]
        )
        partitioned_df = self.rows.repartitionById(
            num_partitions, F.floor(position * num_partitions).cast("int")
        )
        return partitioned_df.sortWithinPartitions(
            F.shiftleft(group_id.cast("bigint"), 32) + F.hash("bits")
        )

    def unbin(self, fit: int, trees: Sequence[Tree]) -> list[Tree]:
        """Convert tree thresholds from bin indices to the fit's scaled feature values."""
        thresholds = np.full((len(self.bin_counts), self.bin_counts.max()), np.inf)
        for i, feature_edges in enumerate(self.edges[fit]):
            thresholds[i, : len(feature_edges)] = feature_edges
        scaler = self.sets.fits[fit].scaler
        for i, (center, scale) in enumerate(zip(scaler.centers, scaler.spreads)):
            thresholds[i] = (thresholds[i] - center) / scale
        bins = [
            np.where(tree.is_leaf, -1, tree.threshold).astype(int) for tree in trees
        ]
        return [
            t._replace(threshold=thresholds[t.feature, tree_bins])
            for t, tree_bins in zip(trees, bins)
        ]


def _compute_bin_edges(
    training_sets: TrainingSets, bins: int
) -> dict[int, list[list[float]]]:
    """Compute each fit's bin edges from its non-synthetic training rows, ignoring labels."""
    measure_cols = {
        f"measure_{i}": value for i, value in enumerate(training_sets.layout.measures)
    }
    counts_df = value_counts(
        training_sets.fitting_rows().withColumns(measure_cols),
        list(measure_cols),
        ["fit"],
    )
    edges = {fit: {name: [] for name in measure_cols} for fit in training_sets.fits}
    for fit, name, value in sorted(
        equal_frequency_edges(counts_df, ["fit", "measure"], bins).collect()
    ):
        edges[fit][name].append(value)
    return {fit: list(fit_edges.values()) for fit, fit_edges in edges.items()}


def _with_bins(
    rows: DataFrame, edges: Mapping[int, list], bin_cols: Sequence[str]
) -> DataFrame:
    """Add a bin index per measure: the number of its fit's edges below it, by binary search."""
    edges_df = create_local_df(
        rows.sparkSession, edges.items(), "fit int, edges array<array<double>>"
    )
    rows = rows.join(F.broadcast(edges_df), "fit").withColumns(
        dict.fromkeys(bin_cols, F.lit(0))
    )

    def advance_bin_index(measure_idx: int, step: int) -> Column:
        edge = F.get(
            F.col("edges")[measure_idx], F.col(bin_cols[measure_idx]) + (step - 1)
        )
        return F.col(bin_cols[measure_idx]) + F.when(
            F.col("measures")[measure_idx] > edge, step
        ).otherwise(0)

    max_edges = max(
        len(feature_edges)
        for fit_edges in edges.values()
        for feature_edges in fit_edges
    )
    for power in reversed(range(max_edges.bit_length())):
        rows = rows.withColumns(
            {name: advance_bin_index(i, 2**power) for i, name in enumerate(bin_cols)}
        )
    return rows


def aggregate_into_cells(
    training_sets: TrainingSets, balanced_df: DataFrame, settings: Settings
) -> BinnedCells:
    """Bin the unscaled real and synthetic rows, and aggregate duplicates into weighted cells."""
    edges = _compute_bin_edges(training_sets, settings.tree_bins)
    bin_cols = [f"bin_{i}" for i in range(training_sets.layout.measure_count)]
    nearest_bits = F.when(
        F.col("gap") < BINARY_SPLIT_THRESHOLD, F.col("bits")
    ).otherwise(F.col("neighbor_bits"))
    word_cols = {
        f"word_{i}": nearest_bits[i]
        for i in range(count_packed_words(training_sets.layout.bit_count))
    }

    cells_df = checkpoint(
        _with_bins(balanced_df, edges, bin_cols)
        .withColumns(word_cols)
        .groupBy("fit", "label", *bin_cols, *word_cols)
        .agg(F.count("*").alias("weight"))
        .withColumns(
            {
                "bins": F.array(*bin_cols).cast("array<tinyint>"),
                "bits": F.array(*word_cols),
            }
        )
        .withColumn("lot", seeded_hash(settings.seed, "label", "bins", "bits"))
        .drop(*bin_cols, *word_cols)
    )
    sizes = _count_cells_per_group(cells_df)
    bit_edges = [[BINARY_SPLIT_THRESHOLD]] * training_sets.layout.bit_count
    return BinnedCells(
        cells_df,
        sizes,
        {fit: fit_edges + bit_edges for fit, fit_edges in edges.items()},
        training_sets,
    )


def _check_node_limit(trees: Sequence[Tree]) -> None:
    if sum(len(tree.left) for tree in trees) > MAX_NODES:
        raise OverflowError(f"The trees outgrow {MAX_NODES} nodes; raise min_leaf_rows")


def _batch_nodes(nodes: NodesByTree, most: int) -> list[NodesByTree]:
    """Split the nodes, in order, into batches of up to ``most`` nodes per fit."""
    batches, offsets = defaultdict(dict), Counter()
    for key, node_ids in nodes.items():
        for batch_idx, indices in group_indices_by_value(
            (offsets[key[0]] + np.arange(len(node_ids))) // most
        ).items():
            batches[batch_idx][key] = node_ids[indices]
        offsets[key[0]] += len(node_ids)
    return [batches[batch_idx] for batch_idx in sorted(batches)]


def train_random_forests(
    cells: BinnedCells, params: TreeParams, split_row_threshold: int = 0
) -> dict[int, list[Tree]]:
    """Train one random forest (Breiman, 2001) per fit, level by level.

    Histograms are computed only for splittable nodes. A node falls back to all features if none
    of its sampled features yields a split. A tree depends only on its index and the seed, so the
    first trees of a forest, truncated at any depth, exactly match the forest trained with those
    smaller settings. Nodes with at most ``split_row_threshold`` rows remain leaves.
    """
    fits = cells.sets.fits
    bin_counts = cells.bin_counts
    tree_indices = range(params.trees)
    trees = {
        (fit, tree_idx): Tree.of_leaves() for fit in fits for tree_idx in tree_indices
    }

    def split_nodes(nodes: NodesByTree, num_features: int) -> NodesByTree:
        """Split each node using ``num_features`` candidates; return those that remain leaves."""
        values_per_node = 2 * np.sort(bin_counts)[-num_features:].sum()
        for batch in _batch_nodes(
            nodes, max(HISTOGRAM_BYTES // (8 * values_per_node), 1)
        ):
            forest_pass = forest.ForestPass(
                batch, params._replace(features_per_split=num_features), bin_counts
            )
            compute_histograms = partial(
                forest_pass.histograms,
                {key: trees[key].route(binned=True) for key in batch},
            )
            values_per_tree = (
                values_per_node * sum(map(len, batch.values())) // len(batch)
            )
            for key, splits in blocks.reduce(
                compute_histograms, len(batch), values_per_tree, forest_pass.splits
            ).items():
                trees[key] = splits.applied_to(trees[key], batch[key])
        return {
            key: node_ids[trees[key].is_leaf[node_ids]]
            for key, node_ids in nodes.items()
        }

    def get_splittable_nodes(tree: Tree, depth: int) -> np.ndarray:
        is_candidate = (
            (tree.value > 0) & (tree.value < 1) & (tree.rows > split_row_threshold)
        )
        return np.flatnonzero(
            (tree.depth == depth) & params.may_split(tree) & is_candidate
        )

    build_block = partial(forest.build_block, cells.sets.layout.bit_count)
    with CachedRunBlocks(cells.partitioned(), build_block) as blocks:
        nodes, depth = dict.fromkeys(trees, np.array([0])), 0
        while any(map(len, nodes.values())):
            for num_features in sorted({params.features_per_split, len(bin_counts)}):
                nodes = split_nodes(nodes, num_features)
            for fit in fits:
                _check_node_limit([trees[fit, tree_idx] for tree_idx in tree_indices])
            depth += 1
            nodes = {
                key: get_splittable_nodes(tree, depth) for key, tree in trees.items()
            }
    return {
        fit: cells.unbin(fit, [trees[fit, tree_idx] for tree_idx in tree_indices])
        for fit in fits
    }


class _BoostedTreeBuilder:
    """Builds one boosted tree using histogram subtraction.

    Only the smaller sibling's histogram is computed from its rows. The other is derived by
    subtracting it from the parent's, which is exact because the sums are quantized.
    """

    def __init__(self, tree_idx: int, params: TreeParams, bin_counts: np.ndarray):
        self.number = tree_idx
        self.growth = params
        self.bin_counts = bin_counts
        self.tree = Tree.of_leaves()
        # Queue of nodes that need a histogram, as (node, sibling, parent histogram).
        self.waiting: list[tuple] = [(0, None, None)]
        self.crossing: Crossing | None = None
        # The deepest available histograms, by node.
        self.frontier: dict[int, np.ndarray] = {}

    def wanted(self, most: int) -> tuple:
        return tuple(self.tree.route(binned=True)), [
            int(node) for node, *_ in self.waiting[:most]
        ]

    def split_all(self, crossing: Crossing, most: int) -> None:
        """Split as many levels as can be derived from the root's pairwise histograms."""
        self.crossing = crossing
        while self.waiting:
            paths_by_node = boosting.turns_by_node(self.tree.route(binned=True))
            paths = [paths_by_node[node] for node, *_ in self.waiting[:most]]
            if not all(map(crossing.reaches, paths)):
                return
            self.split(np.stack([crossing.histogram(path) for path in paths], axis=1))

    def split(self, batch_histograms: np.ndarray) -> None:
        histograms = {}
        for (node, sibling, parent), hist in zip(
            self.waiting, batch_histograms.swapaxes(0, 1)
        ):
            histograms |= (
                {node: hist} if parent is None else {node: hist, sibling: parent - hist}
            )
        del self.waiting[: batch_histograms.shape[1]]

        nodes = np.array(sorted(histograms))
        splits = self._best_splits(histograms, self.number)
        tree = self.tree = splits.applied_to(
            self.tree, nodes, self.growth.learning_rate
        )

        is_splittable = self.growth.may_split(tree)
        for parent in nodes[splits.gain > 0]:
            children = sorted(tree.left[parent] + [0, 1], key=tree.rows.__getitem__)
            if is_splittable[children[1]]:
                self.waiting.append((*children, histograms.pop(parent)))
        if self.crossing:
            self.frontier |= histograms

    def likely_next_cut(self) -> Cut:
        """Predict the next tree's root split.

        Residuals are estimated by subtracting each leaf's value times its Hessian. For sibling
        leaves without histograms, the parent's Hessian is divided in the root's proportions.
        """
        tree = self.tree
        first_feature_bins = slice(self.bin_counts[0])
        root_hist = self.crossing.histogram(frozenset())
        for node, (_, _, hessian) in self.frontier.items():
            step, left = tree.value[node], tree.left[node]
            if left != node:
                right_branch = int(tree.feature[node]), int(tree.threshold[node]), True
                right_hessian = self.crossing.histogram(frozenset([right_branch]))[2]
                weights = (
                    np.array([root_hist[2] - right_hessian, right_hessian])
                    + boosting.GRID
                )
                weights *= (
                    tree.rows[left : left + 2]
                    / weights[:, first_feature_bins].sum(axis=1)
                )[:, None]
                step = tree.value[left : left + 2] @ weights / weights.sum(axis=0)
            root_hist[0] -= step * hessian
        splits = self._best_splits({0: root_hist}, self.number + 1)
        return int(splits.feature[0]), int(splits.threshold[0])

    def _best_splits(
        self, histograms: Mapping[int, np.ndarray], tree_idx: int
    ) -> Splits:
        nodes = np.array(sorted(histograms))
        bin_counts = self.bin_counts
        candidate_features = np.sort(
            self.growth.candidates(tree_idx, nodes, len(bin_counts))
        )
        is_candidate = (
            candidate_features[:, :, None] == np.arange(len(bin_counts))
        ).any(axis=1)
        sums = np.stack([histograms[node] for node in nodes], axis=1)
        sums = sums[:, is_candidate.repeat(bin_counts, axis=1)]
        return self.growth.best_splits(sums, candidate_features, bin_counts)


class _SpeculativeSplitter:
    """Starts boosted trees from one pass of pairwise histograms on both sides of a predicted split.

    A misprediction costs an extra pass but never changes the resulting tree.
    """

    def __init__(self, cells: BinnedCells):
        layout = cells.sets.layout
        self.cells = cells
        self.sizes = cells.bin_counts[: layout.measure_count].tolist(), layout.bit_count
        self.values = 3 * 2 * sum(map(math.prod, table_shapes(*self.sizes).values()))
        self.guesses: dict[boosting.EnsembleKey, Cut] = defaultdict(lambda: (0, 0))
        # Row counts cached by (fit, cut). They are the same for all trees without row subsampling.
        self.rows: dict[tuple[int, Cut], np.ndarray] = {}

    def pays(self, blocks: CachedRunBlocks, num_ensembles: int) -> bool:
        """Return whether the histogram size and binary feature combinations are within budget."""
        size_bytes = 8 * (self.values + 3 * 2 * math.prod(self.sizes[0]))
        if size_bytes > min(CROSSED_BYTES, HISTOGRAM_BYTES / num_ensembles):
            return False
        num_patterns = sum(
            blocks.reduce(boosting.count_patterns, len(self.cells.edges), 1).values()
        )
        min_cells = blocks.partitions * rows_per_task(self.cells.rows.sparkSession)
        multiplications = num_patterns * math.prod(table_shapes(*self.sizes)[()])
        return multiplications <= CROSSED_WORK * max(
            sum(self.cells.sizes.values()), min_cells
        )

    def request(
        self, key: boosting.EnsembleKey, builder: _BoostedTreeBuilder
    ) -> tuple[Cut, bool]:
        cut = self.guesses[key]
        return cut, builder.growth.row_share < 1 or (key[0], cut) not in self.rows

    def crossing(
        self, key: boosting.EnsembleKey, builder: _BoostedTreeBuilder, sums: np.ndarray
    ) -> Crossing:
        cut, (residuals, hessian, *new_counts) = self.guesses[key], sums
        row_counts = new_counts[0] if new_counts else self.rows[key[0], cut]
        cache_has_capacity = len(self.rows) * row_counts.nbytes < HISTOGRAM_BYTES
        if new_counts and builder.growth.row_share == 1 and cache_has_capacity:
            self.rows[key[0], cut] = row_counts.copy()
        return Crossing(np.stack([residuals, row_counts, hessian]), cut, *self.sizes)


def train_boosted_trees(
    cells: BinnedCells, param_grid: Sequence[TreeParams]
) -> dict[int, list[list[Tree]]]:
    """Train one log-loss ensemble (Friedman, 2001) per fit and entry in ``param_grid``.

    Each tree fits the residuals of all earlier trees and takes a Newton step in every leaf. Its
    first pass builds up to three levels and each later pass builds one. Ensembles advance
    independently. The classes must be balanced, as boosting starts from zero log-odds.
    """
    fits = cells.sets.fits
    bin_counts = cells.bin_counts
    ensembles = {
        (fit, param_idx): [] for fit in fits for param_idx in range(len(param_grid))
    }
    values_per_node = 3 * bin_counts.sum()
    # During aggregation, a node needs a column for each pair of bins of two measures.
    pair_values = 3 * (bin_counts[: cells.sets.layout.measure_count] ** 2).sum()
    batch_size = max(
        HISTOGRAM_BYTES // (8 * (values_per_node + pair_values) * len(param_grid)), 1
    )

    def run_pass(trees: Mapping[boosting.EnsembleKey, _BoostedTreeBuilder]) -> None:
        speculative_keys = [
            key
            for key, builder in trees.items()
            if use_speculation and builder.crossing is None
        ]
        pairwise_requests = {
            key: splitter.request(key, trees[key]) for key in speculative_keys
        }
        node_requests = {
            key: builder.wanted(batch_size)
            for key, builder in trees.items()
            if key not in pairwise_requests
        }
        min_tree_idx = min(builder.number for builder in trees.values())
        offsets = {key: builder.number - min_tree_idx for key, builder in trees.items()}
        compute_histograms = partial(
            count_nodes,
            node_requests,
            min_tree_idx,
            crossed=pairwise_requests,
            ahead=offsets,
        )

        num_values = splitter.values * len(pairwise_requests)
        num_values += values_per_node * sum(
            len(nodes) for _, nodes in node_requests.values()
        )
        # Fits are partitioned contiguously, so each partition emits only this fraction of the sums.
        fraction = min(1 / len({fit for fit, _ in trees}) + 1 / blocks.partitions, 1)
        result_size = len(trees), math.ceil(fraction * num_values / len(trees))
        for key, sums in blocks.reduce(
            partial(after_trees, pending_trees, compute_histograms), *result_size
        ).items():
            if key in pairwise_requests:
                trees[key].split_all(
                    splitter.crossing(key, trees[key], sums), batch_size
                )
            else:
                trees[key].split(sums)

    build_block = partial(boosting.build_block, cells.sets.layout.bit_count, param_grid)
    count_nodes = PrepickledFunction(
        partial(boosting.count_nodes, param_grid, bin_counts)
    )
    add_trees, after_trees = map(
        PrepickledFunction, (boosting.add_trees, boosting.after_trees)
    )
    with CachedRunBlocks(cells.partitioned(), build_block) as blocks:
        splitter, pending_trees = _SpeculativeSplitter(cells), []
        use_speculation = splitter.pays(blocks, len(param_grid))
        builders = {
            key: _BoostedTreeBuilder(0, param_grid[key[1]], bin_counts)
            for key in ensembles
        }
        while builders:
            if len(pending_trees) == TREES_PER_UPDATE:
                blocks.update(
                    partial(
                        after_trees,
                        pending_trees[:-1],
                        partial(add_trees, pending_trees[-1]),
                    )
                )
                pending_trees = []
            run_pass(builders)
            finished = {
                key: builders.pop(key)
                for key in [*builders]
                if not builders[key].waiting
            }
            for key, builder in finished.items():
                ensembles[key].append(builder.tree)
                _check_node_limit(ensembles[key])
                if builder.number + 1 < builder.growth.trees:
                    builders[key] = _BoostedTreeBuilder(
                        builder.number + 1, builder.growth, bin_counts
                    )
                    if use_speculation:
                        splitter.guesses[key] = builder.likely_next_cut()
            if tree_fields := {
                key: tuple(builder.tree) for key, builder in finished.items()
            }:
                pending_trees.append(tree_fields)
    param_indices = range(len(param_grid))
    return {
        fit: [
            cells.unbin(fit, ensembles[fit, param_idx]) for param_idx in param_indices
        ]
        for fit in fits
    }
