"""Compare split finding on quantized histograms with exact histograms of every feature."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from inclina.models import recipes
from inclina.models.binning import Binning
from inclina.models.growth import boost, compute_split_scores
from inclina.models.histograms import Histograms
from inclina.models.model_inputs import ModelInputs
from inclina.models.screening import ScreenedBlock
from inclina.models.training_block import TrainingBlock
from inclina.models.trees import BoostedTrees
from inclina.operators.crosses import pairwise_crosses

COLUMNS = list("abcdefg")
INPUTS = ModelInputs.of([*COLUMNS, *pairwise_crosses(COLUMNS)])


def make_exact_and_screened_blocks(recipe, n_users=20_000, spread=1, weight=1):
    """Build exact and screened blocks and their binning. A constant column causes many ties."""
    rng = np.random.default_rng(3)
    X = np.hstack(
        [rng.normal(size=(n_users, 3)), rng.integers(0, [2, 5, 40, 1], (n_users, 4))]
    )
    y = (X[:, 0] + X[:, 1] * X[:, 3] + rng.normal(size=n_users) > 2).astype(int)
    draws = rng.integers(-(2**63), 2**63, n_users)
    weights = np.where(y, 1.0, weight)
    rows = pa.table(
        {"draw": draws, "flag": y, "weight": weights, "learns": [True] * n_users}
    )
    binning = Binning.of_sample(INPUTS, X, recipe.bins)
    bins = binning.encode(X)
    margins = rng.normal(-2, spread, n_users)
    block_args = rows, bins, margins, recipe, INPUTS.categorical
    histograms = Histograms(bins, recipe.bins, INPUTS.families)
    return (
        TrainingBlock(*block_args, histograms),
        ScreenedBlock(*block_args, histograms),
        binning,
    )


@pytest.mark.parametrize(
    "recipe", [recipes.MAIN, replace(recipes.EARLY_STOPPED, patience=None)]
)
@pytest.mark.parametrize("shape", [(20_000, 0, 1), (150, 1, 1)])
def test_screened_trees_match_exact_trees(recipe, shape):
    *blocks, binning = make_exact_and_screened_blocks(recipe, *shape)
    exact, screened = (
        boost(BoostedTrees(recipe, INPUTS, 0, []), b, binning, 3) for b in blocks
    )
    for expected, actual in zip(exact.trees, screened.trees, strict=True):
        fields = ["leaf", "input", "cut"]
        assert expected.splits[fields].tolist() == actual.splits[fields].tolist()
        np.testing.assert_allclose(
            expected.values, actual.values, rtol=1e-9, atol=1e-12
        )


@pytest.mark.parametrize(
    "recipe", [recipes.MAIN, replace(recipes.EARLY_STOPPED, patience=None)]
)
def test_screening_preserves_gain_with_extreme_margins_and_weights(recipe):
    """Compare gains, as rounding error breaks ties between features that split a leaf alike."""
    *blocks, binning = make_exact_and_screened_blocks(recipe, spread=12, weight=300)
    exact, screened = (
        boost(BoostedTrees(recipe, INPUTS, 0, []), b, binning, 3) for b in blocks
    )
    for expected, actual in zip(exact.trees, screened.trees, strict=True):
        np.testing.assert_allclose(
            np.sort(expected.splits["gain"]), np.sort(actual.splits["gain"])
        )
    np.testing.assert_allclose(blocks[0].margins, blocks[1].margins, rtol=0, atol=1e-9)


@pytest.mark.parametrize("least", [0, 9])
@pytest.mark.parametrize("shape", [(60_000, 0, 1), (60_000, 12, 5000), (3000, 1, 1)])
def test_split_scores_do_not_exceed_upper_bounds(least, shape):
    recipe = replace(recipes.MAIN, min_child_weight=least, row_share=1)
    exact, screened, _ = make_exact_and_screened_blocks(recipe, *shape)
    exact.start_tree(1)
    screened.start_tree(1)
    (exact_hist,), (quantized_hist,) = exact.sums([0]), screened.sums([0])
    best_scores = compute_split_scores(exact_hist, exact.total(exact_hist), recipe).max(
        axis=0
    )
    assert (
        screened._ceilings(quantized_hist, exact.total(exact_hist), shape[0])
        >= best_scores
    ).all()


def test_screening_computes_exact_histograms_for_few_features():
    _, screened, _ = make_exact_and_screened_blocks(recipes.MAIN)
    screened.start_tree(1)
    (candidates,) = screened.contenders({0: screened.sums([0])[0]}, ~INPUTS.categorical)
    assert 1 <= len(candidates.inputs) <= len(INPUTS.features) / 10
