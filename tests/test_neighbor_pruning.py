"""Tests for nearest-neighbour search pruning within a cell."""

import numpy as np

from rarecast.kernels import neighbors


def test_skips_distance_computation_for_out_of_range_query_points(monkeypatch):
    """No split separates the external query points: the cell's own points share the last feature's value."""

    def spy_squared_distances(points, candidates, weights):
        compared_values.extend(points[:, -1])
        return original_squared_distances(points, candidates, weights)

    compared_values = []
    original_squared_distances = neighbors._squared_distances
    monkeypatch.setattr(neighbors, "_squared_distances", spy_squared_distances)
    points = np.column_stack(
        [np.random.default_rng(7).random((900, 2)), np.arange(900) >= 600]
    )
    nearest_distances, _ = neighbors._update_nearest_neighbors(
        points, np.ones(2), np.arange(600), np.full((900, 5), 0.9)
    )
    squared_distances = ((points[:600, None] - points[:600]) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        nearest_distances[:600], np.sort(squared_distances)[:, 1:6]
    )
    assert (nearest_distances[600:] == 0.9).all() and not any(compared_values)
