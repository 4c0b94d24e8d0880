"""Train gradient-boosted trees with logistic loss.

MLlib's booster cannot stop early on ROC AUC, limit leaves or hessian weight, or resume training.
Like any distributed booster, it also needs one Spark job per tree level: 12,000 for the main recipe.

A recipe therefore caps the number of labelled training users with ``max_users``. Spark draws a
class-balanced sample, with weights that correct for the sampling, and broadcasts it. Each model in
a validation run or hyperparameter search is then trained within one task; a single large model is
trained feature-parallel across a group of tasks. With ``max_users=None``, the same algorithm runs
on all labelled users, with one aggregation per tree level. Scoring always covers all users, and
early stopping uses the ROC AUC of the full validation set.
"""

from __future__ import annotations

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, nullcontext
from dataclasses import replace
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, sqrt
from pyspark.sql.pandas.types import from_arrow_schema

from inclina.functions.arrow import to_matrix
from inclina.functions.literals import constant_dataframe
from inclina.functions.randomness import seeded_hash, uniform
from inclina.models.binning import Binning
from inclina.models.growth import EarlyStopping, boost
from inclina.models.histograms import Histograms
from inclina.models.model_inputs import ModelInputs
from inclina.models.recipes import Recipe
from inclina.models.screening import ScreenedBlock
from inclina.models.teams import WorkerGroup, FeatureParallelBlock, team_size
from inclina.models.training_block import TrainingBlock
from inclina.models.training_table import TrainingTable
from inclina.models.trees import TREES_SCHEMA, BoostedTrees
from inclina.operators.crosses import Feature
from inclina.operators.ordering import get_top_n_rows
from inclina.operators.population import union_by_name
from inclina.operators.roc_lists import roc_auc_by_position
from inclina.operators.splits import is_held_out
from inclina.schema import FLAG, USER_ID_COL
from inclina.session import spread
from inclina.sources import files
from inclina.sources.store import Table

log = logging.getLogger(__name__)

# Models with the same training data share a task and its binned features, provided this many tasks
# remain per core.
_TASKS_PER_CORE = 24
# Number of rounds to train past the earliest possible stop before Spark evaluates the new rounds.
_ROUNDS_AHEAD = 60


class FitSpec(NamedTuple):
    """One model to fit: its recipe and the data splits used for training and early stopping."""

    recipe: Recipe
    learn_on: tuple[int, ...] = (0,)
    stop_on: tuple[int, ...] = ()


class _TrainingJob(NamedTuple):
    """A fit spec, the model to resume from, and the last round to train."""

    fit: FitSpec
    start: BoostedTrees
    last_round: int


def fit_boosted_trees(
    users: DataFrame,
    inputs: Sequence[Feature],
    recipe: Recipe,
    stop_on: Column | None = None,
    levels: Mapping[Feature, Sequence[float]] | None = None,
) -> BoostedTrees:
    """Fit one model on labelled ``users`` with non-null features.

    ``users`` is read several times, so it should be stored or checkpointed. If the recipe sets
    ``patience``, users matching ``stop_on`` (by default a random 20%) are held out for early
    stopping. Features listed in ``levels`` are treated as unordered categoricals.
    """
    if recipe.patience is None:
        return fit_models(users, inputs, [FitSpec(recipe)], lit(0), levels)[0]
    part = is_held_out() if stop_on is None else stop_on
    (model,) = fit_models(users, inputs, [FitSpec(recipe, (0,), (1,))], part, levels)
    log.info("Best round: %d of %d", model.best_round, len(model.trees))
    return model


def fit_models(
    users: DataFrame,
    inputs: Sequence[Feature],
    specs: Sequence[FitSpec],
    part: Column,
    levels: Mapping[Feature, Sequence[float]] | None = None,
) -> list[BoostedTrees]:
    """Fit several models. ``part`` assigns each user to one of the few data splits in ``specs``.

    A model is unaffected by the features and labels of splits that its spec does not reference.
    """
    dataset = _LabelledUsers(users, ModelInputs.of(inputs, levels), specs, part)
    return dataset.grow(
        [
            _TrainingJob(spec, dataset.empty_model(spec), spec.recipe.rounds)
            for spec in specs
        ]
    )


def fit_with_checkpoints(
    users: DataFrame,
    inputs: Sequence[Feature],
    recipe: Recipe,
    store: Table,
    stop_after: int | None = None,
    save_every: int = 500,
) -> BoostedTrees:
    """Fit a model with periodic checkpoints, resuming from any checkpoint already in ``store``.

    ``stop_after`` pauses training at that round so that a later call can resume it.
    """
    if recipe.patience is not None:
        raise ValueError("Only a recipe with a fixed number of rounds can be resumed")
    spec = FitSpec(recipe)
    inputs = ModelInputs.of(inputs)
    dataset = _LabelledUsers(users, inputs, [spec], lit(0))
    model = BoostedTrees.load(store) if store.exists() else dataset.empty_model(spec)
    if (model.recipe, model.inputs) != (recipe, inputs):
        raise ValueError(
            f"{store.path} holds a model with another recipe or other inputs"
        )
    log.info("%s holds %d of %d rounds", store.path, len(model.trees), recipe.rounds)
    last_round = min(stop_after or recipe.rounds, recipe.rounds)
    while len(model.trees) < last_round:
        (model,) = dataset.grow(
            [_TrainingJob(spec, model, min(len(model.trees) + save_every, last_round))]
        )
        model.save(store)
    return model


class _LabelledUsers:
    """Labelled users shared by a set of fit specs, with row counts per data split and class."""

    def __init__(
        self,
        users: DataFrame,
        inputs: ModelInputs,
        specs: Sequence[FitSpec],
        part: Column,
    ):
        if len({spec.recipe.max_users for spec in specs}) != 1:
            raise ValueError("Models that are fitted together need the same max_users")
        self._inputs = inputs
        self._max_users = specs[0].recipe.max_users
        self._learn_on = {spec.learn_on for spec in specs}
        part_ids = sorted(
            {part_id for spec in specs for part_id in (*spec.learn_on, *spec.stop_on)}
        )
        assigned_df = users.withColumns(
            {"part": part.cast("int"), "draw": seeded_hash(0, USER_ID_COL)}
        )
        self._users = assigned_df.where(col("part").isin(part_ids))
        self._sizes = self._users.groupBy("part", FLAG).count().collect()
        if not self._sizes:
            raise ValueError("There are no users to fit a model on")

    def empty_model(self, spec: FitSpec) -> BoostedTrees:
        """Return a model with no trees that predicts the positive rate of its training data."""
        negatives, positives = (
            0.5
            + sum(
                n
                for part, label, n in self._sizes
                if part in spec.learn_on and label == class_id
            )
            for class_id in (0, 1)
        )
        return BoostedTrees(
            spec.recipe, self._inputs, math.log(positives / negatives), []
        )

    def grow(self, jobs: Sequence[_TrainingJob]) -> list[BoostedTrees]:
        """Run the training jobs and return the fitted models."""
        if self._max_users is None:
            return list(map(self._grow_on_everybody, jobs))
        return self._grow_in_stretches(jobs)

    def _grow_in_stretches(self, jobs: Sequence[_TrainingJob]) -> list[BoostedTrees]:
        """Alternate training on the sample and evaluating on the full validation set until done."""
        models = [job.start for job in jobs]
        active = {
            idx: EarlyStopping(job.fit.recipe.patience) for idx, job in enumerate(jobs)
        }
        while active:
            chunks = {
                idx: _next_job_chunk(jobs[idx], models[idx], active[idx])
                for idx in active
            }
            for idx, model in zip(chunks, self._grow_on_sample(list(chunks.values()))):
                models[idx] = model
            active = {
                idx: stopper
                for idx, stopper in active.items()
                if stopper.patience is not None
            }
            aucs = self._stopping_areas({idx: chunks[idx] for idx in active}, models)
            for idx, stopper in list(active.items()):
                trees = models[idx].trees
                for round_no in range(len(chunks[idx].start.trees) + 1, len(trees) + 1):
                    should_stop = stopper.ends_with(round_no, aucs.get((idx, round_no)))
                    if should_stop or round_no == jobs[idx].last_round:
                        best_round = active.pop(idx).best_round
                        models[idx] = replace(
                            models[idx].up_to(round_no), best_round=best_round
                        )
                        break
        return models

    def _stopping_areas(
        self, chunks: Mapping[int, _TrainingJob], models: Sequence[BoostedTrees]
    ) -> dict[tuple[int, int], float | None]:
        """Return the exact validation ROC AUC for each new round, keyed by job index and round."""
        if not chunks:
            return {}
        prediction_dfs = (
            models[idx]
            .trace(
                self._users.where(col("part").isin(*spec.stop_on)),
                len(init_model.trees),
            )
            .select(lit(idx).alias("job_no"), FLAG, "targets")
            for idx, (spec, init_model, _) in chunks.items()
        )
        auc_rows = roc_auc_by_position(
            union_by_name(*prediction_dfs), "targets", "job_no"
        ).collect()
        return {
            (idx, len(chunks[idx].start.trees) + pos + 1): auc
            for idx, pos, auc in auc_rows
        }

    def _grow_on_everybody(self, job: _TrainingJob) -> BoostedTrees:
        (recipe, train_parts, validation_parts), init_model, last_round = job
        is_train = col("part").isin(*train_parts)
        binning = Binning.of_table(
            self._inputs, self._users.where(is_train), recipe.bins
        )
        input_df = self._users.where(
            col("part").isin(*train_parts, *validation_parts)
        ).select(
            "draw",
            FLAG,
            lit(1.0).alias("weight"),
            is_train.alias("learns"),
            self._inputs.parents(),
        )
        with closing(TrainingTable(spread(input_df), init_model, binning)) as table:
            return boost(init_model, table, binning, last_round)

    def _grow_on_sample(self, jobs: Sequence[_TrainingJob]) -> list[BoostedTrees]:
        spark = self._users.sparkSession
        tasks = _assign_jobs_to_tasks(
            jobs, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        sample_bc = spark.sparkContext.broadcast(self._sample)
        schema = TREES_SCHEMA.append(pa.field("job_no", pa.int64()))
        num_workers = 1
        if len(jobs) == 1 and not self._inputs.categorical.any():
            num_cells = len(self._sample) * len(self._inputs.features)
            num_workers = team_size(
                spark, num_cells, jobs[0].last_round - len(jobs[0].start.trees)
            )
        tasks *= num_workers

        def train_partition(
            shared_dir: str | None, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for job_indices in [
                tasks[task_id]
                for batch in batches
                for task_id in batch["id"].to_pylist()
            ]:
                worker_group = WorkerGroup.of_stage(shared_dir) if shared_dir else None
                models = _train_in_task(
                    sample_bc.value, [jobs[idx] for idx in job_indices], worker_group
                )
                for idx, model in zip(job_indices, models):
                    if worker_group is None or worker_group.member_no == 0:
                        row = model.tree_row() | {"job_no": idx}
                        yield pa.RecordBatch.from_pylist([row], schema)

        task_ids_df = spark.range(0, len(tasks), 1, len(tasks))
        with files.scratch(spark) if num_workers > 1 else nullcontext() as scratch_dir:
            train_fn = partial(
                train_partition, scratch_dir and files.mounted_path(spark, scratch_dir)
            )
            models_df = task_ids_df.mapInArrow(
                train_fn, from_arrow_schema(schema), barrier=num_workers > 1
            )
            model_rows = models_df.toArrow().sort_by("job_no")
        sample_bc.unpersist()
        return [
            job.start.with_tree_row(model_rows.slice(idx, 1))
            for idx, job in enumerate(jobs)
        ]

    @cached_property
    def _sample(self) -> pa.Table:
        """A random sample stratified by data split and class, large enough for every fit spec."""
        max_quotas = Counter()
        for train_parts in self._learn_on:
            train_counts = {
                (part, label): n
                for part, label, n in self._sizes
                if part in train_parts
            }
            max_quotas |= _allocate_sample_quotas(train_counts, self._max_users)
        strata = [
            (part, label, n, max_quotas[part, label]) for part, label, n in self._sizes
        ]
        schema = f"part int, {FLAG} int, users long, quota long"
        strata_df = constant_dataframe(self._users.sparkSession, strata, schema)
        random_key = uniform(1, USER_ID_COL)
        quota = col("quota")
        # Prefilter to the quota plus a margin of eight standard deviations to keep the shuffle small.
        is_candidate = random_key * col("users") < quota + 8 * sqrt(quota) + 32
        candidates_df = self._users.join(broadcast(strata_df), ["part", FLAG]).where(
            is_candidate
        )
        ranked_df = get_top_n_rows(
            candidates_df,
            max(max_quotas.values(), default=1),
            [random_key],
            within=["part", FLAG],
        )
        sample_df = ranked_df.where(col("row_no") <= quota).select(
            "draw", FLAG, "part", "users", "row_no", self._inputs.parents()
        )
        return sample_df.toArrow().sort_by("draw")


def _allocate_sample_quotas(
    counts: Mapping[tuple[int, int], int], max_users: int
) -> Counter:
    """Divide ``max_users`` evenly by data split and class, redistributing any unused quota."""
    strata = sorted(
        (n, part, label) for (part, label), n in counts.items() if label is not None
    )
    quotas = Counter()
    for idx, (n, part, label) in enumerate(strata):
        share = (max_users - quotas.total()) // (len(strata) - idx)
        quotas[part, label] = min(n, max(1, share))
    return quotas


def _select_training_rows(sample: pa.Table, spec: FitSpec) -> pa.Table:
    """Select a spec's training rows from the sample, weighted by inverse sampling probability.

    The quotas do not depend on data splits that the spec does not train on.
    """
    rows = sample.filter(np.isin(sample["part"].to_numpy(), spec.learn_on))
    strata = list(zip(rows["part"].to_pylist(), rows[FLAG].to_pylist()))
    quotas = _allocate_sample_quotas(
        dict(zip(strata, rows["users"].to_pylist())), spec.recipe.max_users
    )
    row_quotas = np.array([quotas[stratum] for stratum in strata])
    rows = rows.append_column("weight", pa.array(rows["users"].to_numpy() / row_quotas))
    rows = rows.append_column("learns", pa.repeat(True, len(rows)))
    return rows.filter(rows["row_no"].to_numpy() <= row_quotas)


def _next_job_chunk(
    job: _TrainingJob, model: BoostedTrees, stopper: EarlyStopping
) -> _TrainingJob:
    """Return the next chunk of rounds to train, or the whole job if early stopping is disabled."""
    if stopper.patience is None:
        return job
    earliest_stop = (stopper.best_round or 1) + stopper.patience
    return _TrainingJob(
        job.fit, model, min(earliest_stop + _ROUNDS_AHEAD, job.last_round)
    )


def _assign_jobs_to_tasks(
    jobs: Sequence[_TrainingJob], num_tasks: int
) -> list[list[int]]:
    """Return each task's job indices. Jobs in a task have the same training data and bin count."""
    job_groups = defaultdict(list)
    for idx, (spec, _, _) in enumerate(jobs):
        job_groups[spec.learn_on, spec.recipe.bins].append(idx)
    tasks_per_group = math.ceil(num_tasks / len(job_groups))
    return [
        group[i::tasks_per_group]
        for i in range(tasks_per_group)
        for group in job_groups.values()
        if group[i:]
    ]


def _train_in_task(
    sample: pa.Table, jobs: Sequence[_TrainingJob], team: WorkerGroup | None = None
) -> Iterator[BoostedTrees]:
    """Train each job to its last round. Tasks have no validation data, so they cannot stop early."""
    spec, inputs = jobs[0].fit, jobs[0].start.inputs
    rows = _select_training_rows(sample, spec)
    parents = to_matrix(rows["parents"])
    binning = Binning.of_sample(inputs, parents, spec.recipe.bins)
    bins = binning.encode(parents)
    if team:
        make_block = partial(FeatureParallelBlock, families=inputs.families, team=team)
    else:
        block_cls = TrainingBlock if inputs.categorical.any() else ScreenedBlock
        make_block = partial(
            block_cls, histograms=Histograms(bins, spec.recipe.bins, inputs.families)
        )
    for _, init_model, last_round in jobs:
        block = make_block(
            rows,
            bins,
            init_model.margins(parents),
            init_model.recipe,
            inputs.categorical,
        )
        fixed_rounds_model = replace(
            init_model, recipe=replace(init_model.recipe, patience=None)
        )
        yield boost(fixed_rounds_model, block, binning, last_round)
