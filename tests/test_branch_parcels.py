"""Test routing rows to branches in forests with no depth limit."""

import math

import numpy as np
import pyarrow as pa

from rarecast.kernels.batches import matrix_to_list_array
from rarecast.kernels.branches import grow_branch, route_to_branches, unpack_features
from rarecast.kernels.parcels import unpack_payloads
from rarecast.kernels.splits import TreeParams


def test_routing_packs_rows_losslessly_into_one_compact_payload_per_branch():
    rng = np.random.default_rng(2)
    features = np.column_stack(
        [rng.normal(size=(3000, 3)), rng.random((3000, 27)) < 0.2]
    )
    features[:40, 5] = rng.random(40)
    label_stats = np.array([rng.integers(2, size=3000), np.ones(3000)])
    top_tree = grow_branch(
        features, label_stats, TreeParams(1, math.inf, 5, 1, 1.0, 1.0, 0), rng
    ).cut_off(6)
    point_ids = np.arange(3000)
    batch = pa.record_batch(
        {
            "fit": point_ids * 0,
            "point": point_ids,
            "features": matrix_to_list_array(features),
        }
    )

    routed = pa.Table.from_batches(
        route_to_branches({0: [top_tree]}, None, iter([batch]))
    )
    assert len(routed) == top_tree.is_leaf.sum() and routed.nbytes < features.nbytes / 5
    leaves = top_tree.route().leaves(np.ascontiguousarray(features.T), point_ids)
    for i, leaf in enumerate(routed["branch_no"].to_pylist()):
        packed_row = routed.slice(i, 1)
        np.testing.assert_array_equal(
            unpack_payloads(packed_row["tags"], np.int64), point_ids[leaves == leaf]
        )
        np.testing.assert_array_equal(
            unpack_features(packed_row, 30), features[leaves == leaf]
        )
