"""Tests for per-cell sampling in the random forest's histogram pass."""

import numpy as np
import pytest

from rarecast.kernels import splits
from rarecast.kernels.splits import RowSampler


@pytest.mark.parametrize("ordered", [False, True])
def test_sample_counts_match_binary_decomposition_in_any_order(ordered):
    rng = np.random.default_rng(1)
    weights = rng.geometric(0.05, 300)
    hashes = rng.integers(2**64, size=300, dtype=np.uint64)
    weights[0] = 5000
    order = RowSampler.quickest_order(weights, hashes) if ordered else np.arange(300)
    expected = sum(
        splits._sample_count_quantiles(2**power, 1, True)[hashes * mixer >> 52]
        * (weights >> power & 1)
        for power, mixer in enumerate(RowSampler.mixers(42, 7)[:13])
    )
    sample_counts = RowSampler(weights[order], hashes[order], 1, True).draw(42, 7)
    np.testing.assert_array_equal(sample_counts, expected[order])
