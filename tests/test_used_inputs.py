"""Tests that scoring computes only the inputs a model splits on."""

import numpy as np

from inclina.models import recipes
from inclina.models.forest import SPLIT_DTYPE, Tree
from inclina.models.model_inputs import ModelInputs
from inclina.models.trees import BoostedTrees, score_with_models
from inclina.operators.crosses import pairwise_crosses


def test_unused_inputs_are_not_evaluated(spark):
    inputs = ModelInputs.of([*"abcd", *pairwise_crosses("abcd")], {"d": [3.0, 4.0]})

    def make_stump_model(input_idx, split_value):
        tree = Tree(
            np.array([(0, input_idx, split_value, 1.0)], SPLIT_DTYPE),
            np.array([-1.0, 1.0]),
        )
        return BoostedTrees(recipes.COMPACT, inputs, 0.0, [tree])

    product_model = make_stump_model(len(inputs.features) - 1, 2)
    category_model = make_stump_model(3, 0b10)
    users_df = spark.range(3).selectExpr(
        "id AS a", "'no number' AS b", "id AS c", "id + 3 AS d"
    )
    rows = score_with_models(
        [product_model, category_model, category_model.up_to(0)], users_df
    ).collect()
    expected = 1 / (1 + np.exp(-np.array([[-1, 1, 0], [1, -1, 0], [1, -1, 0]])))
    np.testing.assert_allclose([row.targets for row in sorted(rows)], expected)
