"""Tests for the single-precision distance prefilter that prunes the queries probing a cell."""

import numpy as np
import pytest

from inclina.operators.neighbours import _DistancePrefilter


def run_screen(scale, offset, radius_factor):
    queries, points = np.random.default_rng(0).normal(offset, 1, (2, 400, 30)) * scale
    min_distances = np.linalg.norm(queries[:, None] - points, axis=2).min(axis=1)
    indices = np.arange(400)
    return _DistancePrefilter.of(queries, points).may_reach(
        indices, indices, radius_factor * min_distances
    )


@pytest.mark.parametrize("scale", [1e-45, 1e-22, 1, 1e14, 1e19, 1e60])
@pytest.mark.parametrize("offset", [0, 1e6])
def test_keeps_queries_with_neighbour_exactly_at_search_radius(scale, offset):
    assert run_screen(scale, offset, 1).all()


def test_prunes_queries_with_nearest_neighbour_just_outside_search_radius():
    assert not run_screen(1, 0, 0.999).any()
