"""Tests for scoring after each boosting round."""

import numpy as np

from inclina.functions.arrow import from_matrix, to_matrix
from inclina.models import recipes, trees
from inclina.models.forest import SPLIT_DTYPE, Tree
from inclina.models.model_inputs import ModelInputs


def test_margins_by_round_computes_inputs_once_for_prior_and_new_rounds(
    spark, monkeypatch
):
    stump = Tree(np.array([(0, 0, 0.5, 1.0)], SPLIT_DTYPE), np.array([-1.0, 2.0]))
    model = trees.BoostedTrees(
        recipes.COMPACT, ModelInputs.of(["x"]), 10.0, [stump] * 4
    )
    original, calls = trees._in_blocks, []
    monkeypatch.setattr(
        trees, "_in_blocks", lambda *args: calls.append(args) or original(*args)
    )
    monkeypatch.setattr(trees.F, "arrow_udf", lambda _: lambda func: lambda _: func)
    margins = model._margins_by_round(after=2)(from_matrix(np.array([[0.0], [1.0]])))
    assert to_matrix(margins).tolist() == [[7, 6], [16, 18]] and len(calls) == 1
