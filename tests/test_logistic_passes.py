"""Tests for the loss, gradient and Hessian of a Newton step against the full design matrix."""

import numpy as np
import pyarrow as pa

from rarecast.kernels.batches import matrix_to_list_array, unpack_bits
from rarecast.kernels.logistic import (
    TrainingView,
    build_sorted_blocks,
    compute_loss_terms,
)


def test_compact_sorted_blocks_match_full_matrix_loss_terms():
    rng, size = np.random.default_rng(6), 9000
    measures = rng.normal(size=(size, 3))
    gap = rng.random(size)
    label = rng.integers(2, size=size)
    bits = rng.integers(16, size=(size, 1))
    neighbor_bits = np.where(rng.random((size, 1)) < 0.05, 5, bits)
    arrays = {
        "measures": matrix_to_list_array(measures),
        "bits": matrix_to_list_array(bits),
        "neighbor_bits": matrix_to_list_array(neighbor_bits),
    }
    table = pa.table({"part": label * 0, "label": label, "gap": gap, **arrays})
    blocks = build_sorted_blocks(table)
    assert (
        sum(values.nbytes for block in blocks for values in block.values()) < 28 * size
    )

    indicators, neighbor_indicators = (
        unpack_bits(words, 4).astype(float) for words in (bits, neighbor_bits)
    )
    interpolated = indicators + gap[:, None] * (neighbor_indicators - indicators)
    design = np.column_stack([np.ones(size), (measures - 1) / 2, interpolated])
    coefs = rng.normal(size=8)
    probs = 1 / (1 + np.exp(-design @ coefs))
    loss = -np.log(np.where(label, probs, 1 - probs)).sum()
    hessian = design.T * probs * (1 - probs) @ design
    (actual,) = sum(
        compute_loss_terms(block, TrainingView((), 1.0, 2.0), coefs[None])
        for block in blocks
    )
    np.testing.assert_allclose(
        actual, [loss, *(probs - label) @ design, *hessian.flat], rtol=1e-9
    )
