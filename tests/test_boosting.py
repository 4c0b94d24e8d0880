"""Test the booster's invariants and compare it to a reference with exhaustive split search."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from inclina.functions.randomness import seeded_hash
from inclina.models import boosting, recipes
from inclina.models.boosting import (
    FitSpec,
    fit_boosted_trees,
    fit_with_checkpoints,
    fit_models,
)
from inclina.models.growth import sample_inputs
from inclina.models.model_inputs import ModelInputs
from inclina.models.recipes import Recipe
from inclina.models.training_block import sample_rows
from inclina.models.training_table import TrainingTable
from inclina.models.trees import BoostedTrees
from inclina.operators.crosses import iter_feature_values, pairwise_crosses
from inclina.operators.splits import is_held_out
from inclina.session import checkpoint, get_shared_dir
from inclina.sources.store import Table
from tests.support import pairwise_auc

INPUTS = ["a", "b", "c"]
NOISE_COLUMNS = list("defg")
WIDE_INPUTS = [*INPUTS, *NOISE_COLUMNS, *pairwise_crosses(INPUTS + NOISE_COLUMNS)]
SMALL_RECIPE = Recipe(
    rounds=6, learning_rate=0.1, max_depth=3, row_share=0.8, column_share=0.7
)


@pytest.fixture(scope="module")
def frame():
    """Build training data where feature c has eight distinct values and the rest are continuous."""
    rng = np.random.default_rng(5)
    frame = pd.DataFrame(rng.uniform(0, 8, (1500, 7)), columns=INPUTS + NOISE_COLUMNS)
    frame["c"] //= 1
    odds = np.exp(0.15 * frame.a * (frame.b - 3) + 2 * frame.c.isin([1, 4, 6]) - 2)
    return frame.assign(
        usrid=frame.index, flag=(rng.random(1500) < odds / (1 + odds)).astype("i4")
    )


@pytest.fixture(scope="module")
def users(spark, frame):
    return checkpoint(spark.createDataFrame(frame))


def scores(model, users):
    return model.score(users).toPandas().sort_values("usrid").target.to_numpy()


def trees_to_lists(trees):
    return [(tree.splits.tolist(), tree.values.tolist()) for tree in trees]


def fit_reference_boosting(columns, y, row_hashes, recipe):
    """Run Newton boosting, recomputing unrounded sums for every leaf and candidate split."""
    quantiles = (1 - np.cos(np.pi * np.arange(1, recipe.bins) / recipe.bins)) / 2
    candidate_splits = [
        (feature_idx, values <= threshold)
        for feature_idx, values in enumerate(np.float32(columns))
        for threshold in np.unique(
            values
            if len(set(values)) <= recipe.bins
            else np.quantile(values, quantiles, method="inverted_cdf")
        )
    ]
    split_features, left_masks = map(np.array, zip(*candidate_splits))

    def find_best_split(rows, depth):
        masks = left_masks[feature_mask[split_features]][:, rows]
        sums = [
            (mask @ g[rows], mask @ h[rows]) for mask in (masks, ~masks, masks | True)
        ]
        left, right, parent = (
            gradient**2 / (hessian + recipe.l2) for gradient, hessian in sums
        )
        meets_min_weight = np.minimum(sums[0][1], sums[1][1]) >= recipe.min_child_weight
        gains = (
            (left + right - parent) / 2 * meets_min_weight * (depth != recipe.max_depth)
        )
        return gains.max(), rows, depth, masks[(gains > gains.max() - 1e-11).argmax()]

    margin = np.full(len(y), np.log((y.sum() + 0.5) / ((1 - y).sum() + 0.5)))
    total_gain = 0
    for round_no in range(1, recipe.rounds + 1):
        p = 1 / (1 + np.exp(-margin))
        sample_no = (round_no - 1) // recipe.redraw_rows_every
        g, h = [p - y, p * (1 - p)] * sample_rows(
            row_hashes, recipe.seed, sample_no, recipe.row_share
        )
        feature_mask = sample_inputs(
            len(columns), recipe.seed, round_no, recipe.column_share
        )
        leaves = [find_best_split(np.arange(len(y)), 0)]
        while (
            len(leaves) != recipe.max_leaves and max(leaf[0] for leaf in leaves) > 1e-9
        ):
            best_idx = np.round([leaf[0] for leaf in leaves], 9).argmax()
            gain, rows, depth, left_mask = leaves[best_idx]
            leaves[best_idx] = find_best_split(rows[left_mask], depth + 1)
            leaves.append(find_best_split(rows[~left_mask], depth + 1))
            total_gain += gain
        for _, rows, _, _ in leaves:
            margin[rows] -= (
                recipe.learning_rate * g[rows].sum() / (h[rows].sum() + recipe.l2)
            )
    return 1 / (1 + np.exp(-margin)), total_gain


@pytest.mark.parametrize(
    "recipe",
    [
        replace(recipes.MAIN, rounds=8),
        replace(recipes.EARLY_STOPPED, rounds=3, patience=None, row_share=1),
    ],
    ids=["by_depth", "best_leaf_first"],
)
def test_matches_reference_boosting(users, frame, recipe):
    row_hashes = (
        users.orderBy("usrid").select(seeded_hash(0, "usrid")).toArrow()[0].to_numpy()
    )
    columns = list(
        iter_feature_values(WIDE_INPUTS, frame[INPUTS + NOISE_COLUMNS].values)
    )
    expected, expected_gain = fit_reference_boosting(
        columns, frame.flag.values, row_hashes, recipe
    )
    model = fit_boosted_trees(users, WIDE_INPUTS, recipe)
    np.testing.assert_allclose(scores(model, users), expected, atol=1e-12)
    assert sum(tree.splits["gain"].sum() for tree in model.trees) == pytest.approx(
        expected_gain
    )


def test_feature_bundling_matches_reference_on_large_dataset(spark):
    rng = np.random.default_rng(7)
    recipe = replace(recipes.MAIN, rounds=2, max_depth=3)
    features = pd.DataFrame(rng.uniform(0, 8, (9000, 3)), columns=INPUTS).round(
        {"b": 1, "c": 0}
    )
    labels = (rng.random(9000) < features.a * features.b / 64).astype("i4")
    users = checkpoint(
        spark.createDataFrame(features.assign(usrid=features.index, flag=labels))
    )
    inputs = [*INPUTS, *pairwise_crosses(INPUTS)]
    row_hashes = (
        users.orderBy("usrid").select(seeded_hash(0, "usrid")).toArrow()[0].to_numpy()
    )
    columns = list(iter_feature_values(inputs, features.values))
    expected, _ = fit_reference_boosting(columns, labels.values, row_hashes, recipe)
    model = fit_boosted_trees(users, inputs, recipe)
    np.testing.assert_allclose(scores(model, users), expected, atol=1e-12)


def test_gradients_are_recomputed_every_round(users):
    model = fit_boosted_trees(
        users, INPUTS, Recipe(rounds=100, learning_rate=0.01, max_depth=3)
    )
    assert len({tuple(tree.values) for tree in model.trees}) == 100


@pytest.mark.parametrize("usual", ["0", "id / 30000"], ids=["constant", "continuous"])
def test_separates_rare_feature_value(spark, usual):
    users = spark.range(30_000).selectExpr(
        "id AS usrid",
        f"if(id < 60, -1, {usual}) AS x",
        "int(id < 60 OR id % 11 = 0) AS flag",
    )
    model = fit_boosted_trees(
        users, ["x"], Recipe(rounds=30, learning_rate=0.3, max_depth=2)
    )
    predictions = scores(model, users)
    assert predictions[:60].min() > 0.9 and predictions[60:].max() < 0.2


def test_downsampled_model_learns_minority_class_and_stays_calibrated(spark):
    users = spark.range(2_000_000).selectExpr(
        "id AS usrid", "double(id % 4) AS x", "int(id % 20000 IN (0, 1)) AS flag"
    )
    model = fit_boosted_trees(
        users, ["x"], replace(recipes.MAIN, rounds=60, min_child_weight=5)
    )
    assert all(len(tree.splits) for tree in model.trees)
    round_scores = model.score_by_round(users.limit(4)).toPandas()
    np.testing.assert_allclose(
        round_scores.groupby("round_no").target.mean(), 1e-4, rtol=0.03
    )
    assert (
        round_scores[round_scores.x < 2].target.min()
        > round_scores[round_scores.x >= 2].target.max()
    )


def test_does_not_downsample_within_max_users(users):
    imbalanced_df = users.withColumn("flag", expr("flag * int(a > 6)"))
    fold_col = col("usrid") % 3

    def fit_trees(max_users):
        specs = [
            FitSpec(replace(SMALL_RECIPE, max_users=max_users), folds)
            for folds in ((0, 1), (1, 2))
        ]
        return [
            trees_to_lists(model.trees)
            for model in fit_models(imbalanced_df, INPUTS, specs, fold_col)
        ]

    assert fit_trees(1000) == fit_trees(100_000)


def test_unused_minority_sample_quota_goes_to_majority_class(spark):
    users = spark.range(500).selectExpr(
        "id AS usrid", "double(id) AS x", "int(id < 9) AS flag"
    )
    spec = FitSpec(replace(SMALL_RECIPE, max_users=100))
    labelled = boosting._LabelledUsers(users, ModelInputs.of(["x"]), [spec], lit(0))
    weights = (
        boosting._select_training_rows(labelled._sample, spec)
        .to_pandas()
        .groupby("flag")
        .weight
    )
    assert weights.size().tolist() == [91, 9]
    assert weights.sum().tolist() == pytest.approx([491, 9])


@pytest.mark.usefixtures("like_a_cluster")
def test_sample_and_model_are_independent_of_partitioning(users):
    recipe = replace(SMALL_RECIPE, max_users=400)
    baseline, repartitioned = (
        fit_boosted_trees(df, WIDE_INPUTS, recipe)
        for df in (users, users.repartition(3))
    )
    assert trees_to_lists(baseline.trees) == trees_to_lists(repartitioned.trees)
    assert trees_to_lists(baseline.trees) != trees_to_lists(
        fit_boosted_trees(users, WIDE_INPUTS, SMALL_RECIPE).trees
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_distributed_training_matches_single_task_despite_cache_eviction(
    spark, users, monkeypatch
):
    recipe = replace(SMALL_RECIPE, rounds=3, max_depth=2, patience=2)
    original_sums = TrainingTable.sums
    levels = {"c": [float(level) for level in range(8)]}

    def clear_cache_and_sum(table, leaves):
        spark.catalog.clearCache()
        return original_sums(table, leaves)

    monkeypatch.setattr(TrainingTable, "sums", clear_cache_and_sum)
    monkeypatch.setattr("inclina.models.training_table._MAX_RECENT_TREES", 2)
    single_task, distributed = (
        fit_boosted_trees(
            users, WIDE_INPUTS, replace(recipe, max_users=max_users), levels=levels
        )
        for max_users in (recipe.max_users, None)
    )
    assert distributed.best_round == single_task.best_round
    np.testing.assert_allclose(
        scores(distributed, users), scores(single_task, users), atol=1e-12
    )


def test_models_fitted_together_do_not_affect_each_other(spark, users):
    leafwise_recipe = replace(
        SMALL_RECIPE, max_depth=None, max_leaves=7, learning_rate=0.05, seed=3
    )
    models = fit_models(
        users, INPUTS, [FitSpec(SMALL_RECIPE), FitSpec(leafwise_recipe)], lit(0)
    )
    assert trees_to_lists(models[1].trees) == trees_to_lists(
        fit_boosted_trees(users, INPUTS, leafwise_recipe).trees
    )
    assert {len(tree.values) for tree in models[1].trees} == {7}
    assert max(len(tree.values) for tree in models[0].trees) == 8
    assert not list(Path(get_shared_dir(spark)).glob("scratch-*"))


def test_row_and_column_subsampling(users):
    row_hashes = np.random.default_rng(6).integers(-(2**63), 2**63, 100_000)
    first, second = (
        sample_rows(row_hashes, 2018, sample_no, 0.7) for sample_no in (0, 1)
    )
    assert [first.mean(), (first & second).mean()] == pytest.approx(
        [0.7, 0.49], abs=0.01
    )
    assert sample_rows(row_hashes, 2018, 0, 1.0).all()

    model = fit_boosted_trees(users, INPUTS, replace(SMALL_RECIPE, column_share=0.3))
    for round_no, tree in enumerate(model.trees, 1):
        feature_mask = sample_inputs(3, SMALL_RECIPE.seed, round_no, 0.3)
        assert feature_mask.sum() == 1 and feature_mask[tree.splits["input"]].all()


def test_early_stopping_picks_the_first_best_round(users):
    model = fit_boosted_trees(
        users, INPUTS, replace(SMALL_RECIPE, rounds=1000, patience=4)
    )
    round_scores = (
        model.score_by_round(users.where(is_held_out())).toPandas().sort_values("usrid")
    )
    aucs = [
        pairwise_auc(rows.flag, rows.target)
        for _, rows in round_scores.groupby("round_no")
    ]
    assert model.best_round == np.argmax(aucs) + 1 == len(aucs) - 4
    best_round_scores = round_scores[round_scores.round_no == model.best_round].target
    np.testing.assert_array_equal(
        scores(model, users.where(is_held_out())), best_round_scores
    )


def test_early_stopping_uses_full_holdout_when_training_set_is_downsampled(
    users, monkeypatch
):
    monkeypatch.setattr("inclina.models.boosting._ROUNDS_AHEAD", 10, raising=False)
    recipe = replace(SMALL_RECIPE, rounds=1000, patience=8, max_users=160)
    model = fit_boosted_trees(users, INPUTS, recipe)
    round_scores = model.score_by_round(users.where(is_held_out())).toPandas()
    aucs = [
        pairwise_auc(rows.flag, rows.target)
        for _, rows in round_scores.groupby("round_no")
    ]
    assert round_scores.usrid.nunique() > recipe.max_users
    assert model.best_round == np.argmax(aucs) + 1 == len(aucs) - 8
    fixed_rounds_recipe = replace(recipe, rounds=model.best_round, patience=None)
    expected = scores(
        fit_boosted_trees(users.where(~is_held_out()), INPUTS, fixed_rounds_recipe),
        users,
    )
    np.testing.assert_allclose(scores(model, users), expected, atol=1e-12)


def test_early_stopping_picks_first_round_for_single_class(users):
    model = fit_boosted_trees(
        users.where("flag = 0"), INPUTS, replace(SMALL_RECIPE, patience=2)
    )
    assert (model.best_round, len(model.trees)) == (1, 3)
    assert 0 < scores(model, users).max() < 0.01


def test_categorical_splits_are_unordered_and_handle_unseen_levels(users, frame):
    stump_recipe = Recipe(rounds=1, learning_rate=1.0, max_depth=1)
    alternating_df = users.selectExpr("usrid", "c % 4 AS c", "int(c % 2) AS flag")
    model = fit_boosted_trees(
        alternating_df, ["c"], stump_recipe, levels={"c": [0.0, 1.0, 2.0, 3.0]}
    )
    assert pairwise_auc(frame.c % 2, scores(model, alternating_df)) == 1
    assert set(scores(model, users)) == set(scores(model, alternating_df))


def test_resuming_preserves_checkpointed_trees(spark, users, tmp_path):
    inputs = [*INPUTS, *pairwise_crosses(INPUTS)]
    store = Table(spark, str(tmp_path))
    partial_model = fit_with_checkpoints(
        users, inputs, SMALL_RECIPE, store, stop_after=3
    )
    np.testing.assert_array_equal(
        scores(BoostedTrees.load(store), users), scores(partial_model, users)
    )

    flipped_df = users.withColumn("flag", 1 - col("flag"))
    final_model = fit_with_checkpoints(flipped_df, inputs, SMALL_RECIPE, store)
    assert len(final_model.trees) == 6 and trees_to_lists(
        final_model.trees[:3]
    ) == trees_to_lists(partial_model.trees)
    assert trees_to_lists(BoostedTrees.load(store).trees) == trees_to_lists(
        final_model.trees
    )
    with pytest.raises(ValueError, match="another recipe"):
        fit_with_checkpoints(users, inputs, replace(SMALL_RECIPE, seed=1), store)


def test_feature_importance_ranks_informative_features_first(spark, users):
    df = users.withColumns({"z": lit(0), "y": lit(0)})
    model = fit_boosted_trees(df, ["z", "y", *NOISE_COLUMNS, *INPUTS], SMALL_RECIPE)
    importance = model.importance(spark).toPandas()
    assert set(importance.feature[:3]) == set(
        INPUTS
    ) and importance.rank_no.tolist() == list(range(1, 10))
    assert importance.values[-2:].tolist() == [["y", 0, 0, 8], ["z", 0, 0, 9]]
    assert importance.gain_share.sum() == pytest.approx(1)
    assert importance.splits.sum() == sum(len(tree.splits) for tree in model.trees)
    assert not model.up_to(0).importance(spark).toPandas().gain_share.any()


def test_rejects_invalid_recipes_and_empty_input(users):
    for overrides in ({"max_depth": None}, {"row_share": 0}, {"learning_rate": -1}):
        with pytest.raises(ValueError):
            replace(SMALL_RECIPE, **overrides)
    with pytest.raises(ValueError, match="no users"):
        fit_boosted_trees(users.limit(0), INPUTS, SMALL_RECIPE)
