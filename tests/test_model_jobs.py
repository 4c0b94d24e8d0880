"""Tests for the scoring and evaluation jobs, using production recipes and held-out users."""

import inspect
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from inclina.models import recipes
from inclina.models.factorization import balance_and_encode
from inclina.plans import datasets
from inclina.plans.selection_sql import CROSS_PRUNING
from inclina.schema import PROFILE_COLUMNS
from inclina.session import checkpoint

FAST_RECIPE = replace(recipes.MAIN, rounds=20, learning_rate=0.1)
GRID_ENDPOINTS = {
    name: (values[0], values[-1]) for name, values in recipes.SEARCH_GRID.items()
}


@pytest.fixture(scope="module")
def labelled(spark, medium_dir):
    return datasets.load_training_baseline(spark, medium_dir).toPandas()


@pytest.fixture(scope="module")
def unlabelled(spark, medium_dir):
    return datasets.load_scoring_baseline(spark, medium_dir).toPandas()


def assert_plausible_scores(scores, labelled, unlabelled):
    """Assert that each test user has one probability and the mean is near the positive rate.

    Scores must correlate with the strongest profile columns in the same direction as the label.
    """
    assert (
        sorted(scores.usrid) == sorted(unlabelled.usrid)
        and scores.target.between(0, 1).all()
    )
    assert scores.target.mean() == pytest.approx(labelled.flag.mean(), abs=0.05)
    label_corr = labelled[[c for c in PROFILE_COLUMNS if c != "v21"]].corrwith(
        labelled.flag
    )
    top_corr = label_corr[label_corr.abs() > 0.2]
    scored = unlabelled.merge(scores)
    assert (
        len(top_corr)
        and (scored[top_corr.index].corrwith(scored.target) * top_corr > 0).all()
    )


def log_loss(labels, probabilities):
    return -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()


def test_one_hot_encoding_runs_after_balancing_unless_encode_first(spark):
    users_df = spark.range(60).selectExpr(
        "id AS usrid",
        "int(id < 6) AS flag",
        "id % 2D AS mixed",
        "double(id div 20) AS steady",
    )
    encoder, encoded_df = balance_and_encode(users_df, ["mixed", "steady"])
    assert encoder.numbers == ["mixed"] and len(encoder.indicators) == 3
    features = np.stack(encoded_df.toPandas().features)
    assert features.shape == (108, 4) and set(features[:, 1:].ravel()) == {0, 1}
    assert (
        balance_and_encode(users_df, ["mixed", "steady"], encode_first=True)[0].numbers
        == []
    )


def test_grid_search_uses_same_bin_count_as_main_model():
    candidates = recipes.expand_grid(recipes.SEARCH_BASE, recipes.SEARCH_GRID)
    assert {recipe.bins for recipe in candidates} == {recipes.MAIN.bins}
