"""Scoring and persistence for fitted gradient-boosted tree models."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, exp, posexplode, transform

from inclina.functions.arrow import from_matrix, to_matrix
from inclina.functions.literals import constant_dataframe
from inclina.models.forest import SPLIT_DTYPE, Forest, Tree
from inclina.models.model_inputs import ModelInputs
from inclina.models.recipes import Recipe
from inclina.operators.crosses import FeatureCross, get_feature_names
from inclina.schema import TARGET_COL
from inclina.session import spread
from inclina.sources.store import Table

# Trees serialize to one row: split counts per tree, one array per split field, and all leaf values.
TREES_SCHEMA = pa.schema(
    {
        "best_round": pa.int32(),
        "sizes": pa.list_(pa.int64()),
        **{
            name: pa.list_(pa.from_numpy_dtype(SPLIT_DTYPE[name]))
            for name in SPLIT_DTYPE.names
        },
        "leaf_values": pa.list_(pa.float64()),
    }
)

_USER_BATCH_SIZE = 4096


def probability(margin: Column) -> Column:
    """Convert log-odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-margin))


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted boosted tree model. The recipe bounds its size, regardless of data volume.

    With early stopping, ``trees`` includes rounds after ``best_round``, which scoring ignores.
    """

    recipe: Recipe
    inputs: ModelInputs
    base_margin: float
    trees: list[Tree]
    best_round: int | None = None

    def up_to(self, rounds: int | None) -> BoostedTrees:
        """Return a copy of the model truncated to the first ``rounds`` boosting rounds."""
        return replace(self, trees=self.trees[:rounds], best_round=None)

    def margins(self, parents: np.ndarray) -> np.ndarray:
        """Predict log-odds for a batch of users inside a Spark task."""
        return _make_margin_predictor([self])(parents)[:, 0]

    def score(self, users: DataFrame, name: str = TARGET_COL) -> DataFrame:
        """Add each user's predicted probability of flag 1. Rows are scored independently."""
        return (
            score_with_models([self], users)
            .withColumn(name, col("targets")[0])
            .drop("targets")
        )

    def score_by_round(self, users: DataFrame, after: int = 0) -> DataFrame:
        """Return one row per user and ``round_no`` above ``after``, with its ``target`` score."""
        exploded_margins = posexplode(self._margins_by_round(after)).alias(
            "_at", "_margin"
        )
        by_round_df = spread(users).select("*", exploded_margins)
        return by_round_df.select(
            *users.columns,
            (col("_at") + after + 1).alias("round_no"),
            probability(col("_margin")).alias(TARGET_COL),
        )

    def trace(self, users: DataFrame, after: int = 0) -> DataFrame:
        """Add a ``targets`` array holding each user's :meth:`score_by_round` scores."""
        targets = transform(self._margins_by_round(after), probability)
        return spread(users).withColumn("targets", targets)

    def _margins_by_round(self, after: int) -> Column:
        (model,) = _prune_unused_inputs([self])
        forest = Forest.of(model.trees[after:])
        base_margin = model.base_margin
        inputs = model.inputs
        prior_forest = Forest.of(model.trees[:after])
        categorical = inputs.categorical

        def accumulate_margins(batch: np.ndarray) -> np.ndarray:
            prior_sum = np.zeros(batch.shape[1])
            for tree_outputs in prior_forest.steps(batch, categorical):
                prior_sum = sum(tree_outputs, prior_sum)
            return (
                np.vstack([prior_sum, *forest.steps(batch, categorical)])
                .cumsum(axis=0)[1:]
                .T
            )

        @arrow_udf("array<double>")
        def margins(parents: pa.Array) -> pa.Array:
            batches = _in_blocks(inputs, to_matrix(parents))
            return from_matrix(
                base_margin
                + np.vstack([accumulate_margins(batch) for _, batch in batches])
            )

        return margins(inputs.parents())

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature, splits, gain_share, rank_no)`` for all features, even unused ones.

        ``gain_share`` is the feature's fraction of the total loss reduction across all splits.
        Ties are broken by name.
        """
        names = get_feature_names(self.inputs.features)
        splits = Forest.of(self.trees[: self.best_round]).splits
        split_counts = np.bincount(splits["input"], minlength=len(names))
        gain_shares = np.bincount(splits["input"], splits["gain"], len(names)) / (
            splits["gain"].sum() or 1
        )
        rows = sorted(
            zip(names, split_counts.tolist(), gain_shares.tolist()),
            key=lambda r: (-r[2], r[0]),
        )
        return constant_dataframe(
            spark,
            ((*row, rank) for rank, row in enumerate(rows, 1)),
            "feature string, splits bigint, gain_share double, rank_no int",
        )

    def tree_row(self) -> dict:
        """Serialize the trees to a row matching :data:`TREES_SCHEMA`."""
        sizes, splits, leaf_values = Forest.of(self.trees)
        fields = {name: splits[name].copy() for name in SPLIT_DTYPE.names}
        return {
            "best_round": self.best_round,
            "sizes": sizes,
            **fields,
            "leaf_values": leaf_values,
        }

    def with_tree_row(self, row: pa.Table) -> BoostedTrees:
        """Return a copy of the model with trees deserialized from a :data:`TREES_SCHEMA` row."""
        arrays = {
            name: pc.list_flatten(row[name]).to_numpy()
            for name in TREES_SCHEMA.names[1:]
        }
        splits = np.empty(len(arrays["leaf"]), SPLIT_DTYPE)
        for name in SPLIT_DTYPE.names:
            splits[name] = arrays[name]
        trees = Forest(arrays["sizes"], splits, arrays["leaf_values"]).trees()
        return replace(self, trees=trees, best_round=row["best_round"][0].as_py())

    def save(self, table: Table) -> None:
        """Save the model as one row, including the names, order and formulas of its features."""
        metadata = {
            "recipe": asdict(self.recipe),
            "features": self.inputs.features,
            "levels": self.inputs.levels,
            "base_margin": self.base_margin,
        }
        row = pa.Table.from_pylist([self.tree_row()], TREES_SCHEMA)
        row = row.append_column("description", pa.array([json.dumps(metadata)]))
        row = row.append_column(
            "input_names", pa.array([get_feature_names(self.inputs.features)])
        )
        table.write(table.spark.createDataFrame(row))

    @classmethod
    def load(cls, table: Table) -> BoostedTrees:
        """Load a model written by :meth:`save`."""
        row = table.read().toArrow()
        metadata = json.loads(row["description"][0].as_py())
        features = [
            f if isinstance(f, str) else FeatureCross(*f) for f in metadata["features"]
        ]
        inputs = ModelInputs(features, metadata["levels"])
        empty_model = cls(
            Recipe(**metadata["recipe"]), inputs, metadata["base_margin"], []
        )
        return empty_model.with_tree_row(row)


def score_with_models(models: Sequence[BoostedTrees], users: DataFrame) -> DataFrame:
    """Add a ``targets`` array with one probability per model. Models must have the same inputs."""
    models = _prune_unused_inputs(models)
    predict_margins = _make_margin_predictor(models)

    @arrow_udf("array<double>")
    def margins(parents: pa.Array) -> pa.Array:
        return from_matrix(predict_margins(to_matrix(parents)))

    # Mark the UDF nondeterministic so Spark does not inline and rerun it in downstream filters.
    targets = transform(
        margins.asNondeterministic()(models[0].inputs.parents()), probability
    )
    return spread(users).withColumn("targets", targets)


def _prune_unused_inputs(models: Sequence[BoostedTrees]) -> list[BoostedTrees]:
    """Drop inputs that no model splits on to avoid computing them. Always keep the first input."""
    forests = [Forest.of(model.trees) for model in models]
    used_indices = np.unique(
        np.concatenate([[0], *(forest.splits["input"] for forest in forests)])
    )
    inputs = models[0].inputs.only(used_indices)

    def reindex_inputs(forest: Forest) -> list[Tree]:
        splits = forest.splits.copy()
        splits["input"] = np.searchsorted(used_indices, splits["input"])
        return forest._replace(splits=splits).trees()

    return [
        replace(m, inputs=inputs, trees=reindex_inputs(f))
        for m, f in zip(models, forests)
    ]


def _make_margin_predictor(
    models: Sequence[BoostedTrees],
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function mapping source column rows to log-odds of shape ``(n_users, n_models)``."""
    inputs = models[0].inputs
    base_margins = [model.base_margin for model in models]
    forests = [Forest.of(model.trees[: model.best_round]) for model in models]

    def predict_margins(parents: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(forests), len(parents)))
        categorical = inputs.categorical
        for user_slice, batch in _in_blocks(inputs, parents):
            for total, forest in zip(totals[:, user_slice], forests):
                for tree_outputs in forest.steps(batch, categorical):
                    total[:] = sum(tree_outputs, total)
        return totals.T + base_margins

    return predict_margins


def _in_blocks(
    inputs: ModelInputs, parents: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(parents), _USER_BATCH_SIZE):
        user_slice = slice(start, start + _USER_BATCH_SIZE)
        yield user_slice, np.array(list(inputs.values(parents[user_slice])))
