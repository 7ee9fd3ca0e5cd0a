"""Random forests with no depth limit. They grow with the data, so most nodes are stored in a table.

The top of each tree (its crown) is trained from histograms until each node's rows fit in one task.
That task grows the remaining subtree (a branch), which is stored as one row of the table.
Scoring routes each row through the crowns and shuffles it to the matching branches.
Every row is shuffled once per tree, so rows with the same destination are packed into one payload.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarecast.functions.numbers import seeded_hash
from rarecast.kernels.batches import change_mask
from rarecast.kernels.branches import (
    grow_branch,
    route_to_branches,
    find_leaves_unbalanced,
    unpack_features,
)
from rarecast.kernels.parcels import unpack_payloads, parcels
from rarecast.kernels.predictors import Tree, to_proportions
from rarecast.kernels.splits import TreeParams
from rarecast.operators.skew import join_lookup
from rarecast.operators.trees import BinnedCells, train_random_forests
from rarecast.session import rows_per_task, checkpoint_to_parquet

# The crown stops splitting at nodes with this many rows.
BRANCH_ROWS = 25_000
BRANCH_SCHEMA = (
    "tree_no int, branch_no int, feature array<short>, threshold array<double>, left array<int>, "
    "depth array<short>, gain array<float>, value array<double>, rows array<long>"
)
# Leaf values are rounded to multiples of this so their mean is independent of summation order.
GRID = 2.0**-32
# Approximate number of leaf values averaged per chunk of consecutive points.
LEAVES_PER_CHUNK = 1 << 21


@dataclass(frozen=True)
class DeepForest:
    """A forest where each ``branches`` row is the subtree at leaf ``branch_no`` of crown ``tree_no``."""

    crowns: Sequence[Tree]
    branches: DataFrame

    def score(self, df: DataFrame, features: Sequence[Column]) -> DataFrame:
        """Add the ``score`` for the scaled features and their ``longest_path`` across all trees."""
        df = df.withColumn("features", F.array(*features).cast("array<double>"))
        points_df = df.select("features").distinct()
        scores_df = checkpoint_to_parquet(
            self._score_points(points_df, len(features)), "scored-points"
        )
        joined_df = join_lookup(
            df, scores_df, ["features"], row_bytes=8 * len(features) + 64
        )
        return joined_df.drop("features")

    def _score_points(self, points_df: DataFrame, num_features: int) -> DataFrame:
        crowns = self.crowns
        chunk_size = min(max(LEAVES_PER_CHUNK // len(crowns), 1), 1 << 16)

        def predict_leaves(key: tuple, points: pa.Table, branch: pa.Table) -> pa.Table:
            if not points.num_rows:
                return pa.table({})
            crown = crowns[key[0].as_py()]
            branch_no = key[1].as_py()
            # Pure leaves and leaves with no sampled rows have no branch.
            tree = Tree.of_leaves(value=[crown.value[branch_no]])
            if branch.num_rows:
                tree = Tree(
                    *[branch[name][0].values.to_numpy() for name in Tree._fields]
                )
            point_ids = unpack_payloads(points["tags"], np.int64)
            leaf_ids = find_leaves_unbalanced(
                tree, unpack_features(points, num_features).T, np.arange(len(point_ids))
            )
            chunk_ids, offsets = np.divmod(point_ids, chunk_size)
            columns = {
                "places": offsets.astype(np.uint16),
                "values": np.rint(tree.value[leaf_ids] / GRID) * GRID,
                "paths": (tree.depth[leaf_ids] + crown.depth[branch_no]).astype(
                    np.int16
                ),
            }
            chunk_starts = np.flatnonzero(change_mask(chunk_ids))
            columns = {
                name: parcels(values, chunk_starts) for name, values in columns.items()
            }
            return pa.table({"lot": chunk_ids[chunk_starts], **columns})

        def average_predictions(chunk: pa.Table) -> pa.Table:
            offsets = unpack_payloads(chunk["places"], np.uint16).astype(np.intp)
            unique_offsets = np.flatnonzero(np.bincount(offsets))
            max_depths = np.zeros(chunk_size, np.int16)
            np.maximum.at(
                max_depths, offsets, unpack_payloads(chunk["paths"], np.int16)
            )
            scores = np.bincount(offsets, unpack_payloads(chunk["values"], float))[
                unique_offsets
            ] / len(crowns)
            point_ids = chunk["lot"][0].as_py() * chunk_size + unique_offsets
            depths = max_depths[unique_offsets]
            return pa.table(
                {
                    "point": point_ids,
                    "score": scores,
                    "longest_path": depths.astype(np.int32),
                }
            )

        points_df = checkpoint_to_parquet(
            points_df.withColumn("point", F.monotonically_increasing_id()), "points"
        )
        routed_df = _route_to_branches(
            points_df.withColumn("fit", F.lit(0)), {0: crowns}
        )
        # When scoring far more points than were used in training, salt them and replicate the branches.
        min_leaves = min(np.count_nonzero(crown.is_leaf) for crown in crowns)
        num_salts = max(
            math.ceil(
                points_df.count() / min_leaves / rows_per_task(points_df.sparkSession)
            ),
            1,
        )
        salted_df = routed_df.withColumn(
            "salt", F.pmod(F.hash("tags"), F.lit(num_salts))
        )
        replicated_df = self.branches.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        group_cols = "tree_no", "branch_no", "salt"
        return (
            salted_df.groupBy(*group_cols)
            .cogroup(replicated_df.groupBy(*group_cols))
            .applyInArrow(
                predict_leaves, "lot long, places binary, values binary, paths binary"
            )
            .groupBy("lot")
            .applyInArrow(
                average_predictions, "point long, score double, longest_path int"
            )
            .join(points_df, "point")
            .drop("point")
        )

    def importances(self, num_features: int) -> np.ndarray:
        gains = [
            np.bincount(crown.feature, crown.gain, num_features)
            for crown in self.crowns
        ]
        nodes_df = self.branches.select(
            "tree_no", F.inline(F.arrays_zip("feature", "gain"))
        )
        for tree_no, feature, gain in (
            nodes_df.groupBy("tree_no", "feature").sum("gain").collect()
        ):
            gains[tree_no][feature] += gain
        return to_proportions(to_proportions(np.array(gains)).sum(axis=0))

    def smallest_leaf(self) -> int:
        (min_branch_rows,) = self.branches.agg(F.min(F.array_min("rows"))).first()
        return min(
            min_branch_rows or math.inf,
            *[int(crown.rows.min()) for crown in self.crowns],
        )


def grow_deep_forests(
    cells: BinnedCells, balanced_df: DataFrame, params: TreeParams
) -> dict[int, DeepForest]:
    """Train one forest per fit on ``balanced_df``, the rows that were aggregated into ``cells``."""

    def train_branch(key: tuple, sample: pa.Table) -> pa.Table:
        weights, labels = np.divmod(unpack_payloads(sample["tags"], np.int64), 2)
        rng = np.random.default_rng([params.seed, key[1].as_py(), key[2].as_py()])
        sums = np.array([weights * labels, weights], float)
        tree = grow_branch(unpack_features(sample, num_features), sums, params, rng)
        key_cols = {name: sample[name][:1] for name in ("fit", "tree_no", "branch_no")}
        return pa.table(
            key_cols
            | {name: pa.array([values]) for name, values in tree._asdict().items()}
        )

    crowns = train_random_forests(cells, params, BRANCH_ROWS)
    training_sets = cells.sets
    scaled_df = training_sets.scaled(balanced_df)
    num_features = len(training_sets.layout.terms)
    # Collapse duplicates into weighted rows so that a frequent record cannot inflate a branch.
    weighted_df = (
        scaled_df.groupBy(
            "fit",
            "label",
            F.array(*training_sets.layout.values(scaled_df)).alias("features"),
        )
        .agg(F.count("*").alias("weight"))
        .withColumn("lot", seeded_hash(params.seed, "label", "features"))
    )
    samples_df = _route_to_branches(weighted_df, crowns, sampled_by=params)
    grouped = samples_df.groupBy("fit", "tree_no", "branch_no")
    branches_df = checkpoint_to_parquet(
        grouped.applyInArrow(train_branch, f"fit int, {BRANCH_SCHEMA}"),
        "branches",
        "fit",
    )
    return {
        fit: DeepForest(fit_crowns, branches_df.filter(F.col("fit") == fit).drop("fit"))
        for fit, fit_crowns in crowns.items()
    }


def _route_to_branches(
    df: DataFrame,
    crowns: Mapping[int, Sequence[Tree]],
    sampled_by: TreeParams | None = None,
) -> DataFrame:
    schema = (
        "fit int, tree_no int, branch_no int, tags binary, marks binary, others binary"
    )
    return df.mapInArrow(partial(route_to_branches, crowns, sampled_by), schema)
