"""Test histogram sums by feature and bin, with and without feature bundling."""

import numpy as np
import pytest

from inclina.models.binning import Binning
from inclina.models.histograms import Histograms
from inclina.models.model_inputs import ModelInputs
from inclina.operators.crosses import pairwise_crosses

COLUMNS = list("abcdefg")
INPUTS = ModelInputs.of([*COLUMNS, *pairwise_crosses(COLUMNS)])
NUM_USERS = 20_000


def make_binned_inputs(num_bins):
    """Bin three continuous, three low-cardinality and one constant column, plus their crosses."""
    rng = np.random.default_rng(1)
    base_values = np.hstack(
        [
            rng.normal(size=(NUM_USERS, 3)),
            rng.integers(0, [2, 5, 40, 1], (NUM_USERS, 4)),
        ]
    )
    return Binning.of_sample(INPUTS, base_values, num_bins).encode(base_values)


@pytest.mark.parametrize("size", [16, 64, 256])
def test_bundled_sums_match_per_feature_histograms(size):
    bins = make_binned_inputs(size)
    rng = np.random.default_rng(2)
    histograms = Histograms(bins, size, INPUTS.families)
    for count in (0, 1, 700, 18_000):
        row_indices, grad_hess = rng.permutation(NUM_USERS)[:count], rng.normal(
            size=(2, count)
        )
        feature_sums = [
            [np.bincount(col[row_indices], weights, size) for col in bins]
            for weights in grad_hess
        ]
        actual = histograms.running_sums(row_indices, grad_hess[0] + 1j * grad_hess[1])
        np.testing.assert_allclose(
            actual, np.cumsum(feature_sums, axis=2).swapaxes(1, 2), atol=1e-10
        )


def test_bundling_more_than_halves_additions_for_large_leaf():
    bins = make_binned_inputs(64)
    assert Histograms(bins, 64).additions(NUM_USERS) == bins.size
    assert Histograms(bins, 64, INPUTS.families).additions(NUM_USERS) < bins.size / 2
