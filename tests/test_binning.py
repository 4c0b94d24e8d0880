"""Test feature binning."""

import numpy as np

from inclina.models.binning import Binning
from inclina.models.model_inputs import ModelInputs


def test_binning_matches_binary_search_and_falls_back_only_for_nan(monkeypatch):
    values = np.float32(
        [*np.random.default_rng(0).normal(size=5000), np.inf, -np.inf, np.nan]
    )
    binning = Binning.of_sample(ModelInputs.of(["x"]), values[:5000, None], 256)
    searchsorted = np.searchsorted
    searched_values = []
    monkeypatch.setattr(
        np, "searchsorted", lambda a, v: searched_values.extend(v) or searchsorted(a, v)
    )
    (bins,) = binning.encode(values[:, None])
    np.testing.assert_array_equal(bins, searchsorted(binning.edges[0, :-1], values))
    assert len(searched_values) == 1
