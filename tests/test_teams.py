"""Tests for distributed training of a single model across multiple tasks."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from inclina.models import recipes, teams
from inclina.models.boosting import fit_boosted_trees
from inclina.session import checkpoint, run_concurrently

FAST_RECIPE = replace(recipes.MAIN, rounds=5, min_child_weight=1)


@pytest.fixture
def in_teams(monkeypatch):
    """Provide a runner that calls a function with two workers per fit, regardless of data size.

    The runner returns the function's result and the worker group sizes used.
    """

    def run(func):
        group_sizes = []

        def fake_team_size(*_):
            group_sizes.append(2)
            return 2

        with monkeypatch.context() as patch:
            patch.setattr("inclina.models.boosting.team_size", fake_team_size)
            return func(), group_sizes

    return run


def test_distributed_training_requires_large_fit_and_mounted_directory(
    spark, monkeypatch
):
    large_size = 100_000 * 1368
    cores = spark.sparkContext.defaultParallelism
    assert teams.team_size(spark, large_size, 2000) == min(cores, 8)
    assert (
        teams.team_size(spark, large_size, 5)
        == teams.team_size(spark, 2000 * 1368, 2000)
        == 1
    )
    spark.conf.set(teams.MAX_TASKS_SETTING, "1")
    try:
        assert teams.team_size(spark, large_size, 2000) == 1
    finally:
        spark.conf.unset(teams.MAX_TASKS_SETTING)
    monkeypatch.setattr(
        "inclina.sources.files.qualified", lambda *_: "hdfs://cluster/shared"
    )
    assert teams.team_size(spark, large_size, 2000) == 1


def test_workers_receive_all_messages_intact_and_in_order(tmp_path):
    paths = [teams.WorkerGroup.new_member(str(tmp_path)) for _ in range(3)]

    def make_message(rank, step):
        return np.arange((step + rank) % 4 * 20_000.0) + step

    def run_worker(rank):
        group = teams.WorkerGroup(paths, rank)
        return [
            np.array_equal(received, make_message(sender, step))
            for step in range(100)
            for sender, received in enumerate(group.pool(make_message(rank, step)))
        ]

    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(run_worker, range(3))) == [[True] * 300] * 3


def test_unresponsive_worker_causes_timeout(tmp_path, monkeypatch):
    monkeypatch.setattr(teams, "_PATIENCE_SECONDS", 0.2)
    paths = [teams.WorkerGroup.new_member(str(tmp_path)) for _ in range(2)]
    with pytest.raises(TimeoutError):
        teams.WorkerGroup(paths, 0).pool(np.ones(1))


def test_concurrent_distributed_fits_match_single_task_fits(spark, in_teams):
    features_df = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS usrid", "sin(id) a", "sin(id * id) b"
    )
    users_df = checkpoint(
        features_df.selectExpr("*", "int(a * b > sin(usrid * 7.3)) AS flag")
    )
    early_stop_recipe = replace(recipes.EARLY_STOPPED, rounds=12, patience=3)
    fit_args = {
        "main": (["a", "b"], FAST_RECIPE),
        "stopped": (["a", "b"], early_stop_recipe),
        "one": (["a"], FAST_RECIPE),
    }
    fits = {
        name: partial(fit_boosted_trees, users_df, *args)
        for name, args in fit_args.items()
    }

    def fit_and_summarize():
        return [
            (
                model.best_round,
                [(tree.splits.tolist(), tree.values.tolist()) for tree in model.trees],
            )
            for model in run_concurrently(spark, fits).values()
        ]

    assert in_teams(fit_and_summarize) == (fit_and_summarize(), [2, 2, 2])
