"""A factorization machine (Rendle, 2010) on balanced, encoded and standardized profiles."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from inclina.functions.arrow import to_matrix
from inclina.operators.encoding import OneHot, ProfileEncoder, Scaler
from inclina.operators.oversampling import smote, generate_synthetic_rows
from inclina.schema import FEATURES_COL, FLAG, TARGET_COL
from inclina.session import checkpoint, get_num_shuffle_partitions, spread

log = logging.getLogger(__name__)

# Minimum and approximate maximum number of feature values per gradient descent task.
_TASK_VALUES = 2**20, 2**24


class Weights(NamedTuple):
    """One row of ``factors`` and one ``linear`` weight per feature, plus the ``intercept``."""

    factors: np.ndarray
    linear: np.ndarray
    intercept: float

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each row.

        Sums are accumulated one feature at a time, so identical rows get identical results.
        """
        margins = np.full(len(features), self.intercept)
        sums = np.zeros((self.factors.shape[1], len(features)))
        for values, factors, linear in zip(
            features.T.copy(), self.factors, self.linear
        ):
            margins += values * (linear - values * (factors @ factors) / 2)
            sums += factors[:, None] * values
        return _sigmoid(sum(sums * sums / 2, margins))

    def gradient(self, block: tuple[np.ndarray, np.ndarray]) -> Weights:
        """Return the logistic loss gradient, summed over a ``(labels, features)`` block."""
        labels, features = block
        sums = features @ self.factors
        squares = features * features
        interactions = np.einsum("ij,ij->i", sums, sums) - squares @ (
            self.factors**2
        ).sum(axis=1)
        errors = (
            _sigmoid(self.intercept + features @ self.linear + interactions / 2)
            - labels
        )
        factors_grad = (
            features.T @ (sums * errors[:, None])
            - self.factors * (errors @ squares)[:, None]
        )
        return Weights(factors_grad, errors @ features, errors.sum())

    def plus(self, other: Weights) -> Weights:
        """Return the element-wise sum of two gradients."""
        return Weights(*map(np.add, self, other))


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted feature encoder and its model weights."""

    encoder: ProfileEncoder
    weights: Weights

    def score(self, users: DataFrame, name: str = TARGET_COL) -> DataFrame:
        """Add a column with each user's positive-class probability, assuming balanced classes."""
        weights = self.weights

        @arrow_udf("double")
        def predict_proba(features: pa.Array) -> pa.Array:
            return pa.array(weights.chances(to_matrix(features)))

        return users.select("*", predict_proba(self.encoder.features()).alias(name))


def fit_factorization_machine(
    users: DataFrame,
    columns: Sequence[str],
    factors: int = 10,
    iterations: int = 100,
    step_size: float = 0.5,
    l2: float = 0.1,
    seed: int = 2018,
    exact_neighbours: bool = True,
    encode_first: bool = False,
) -> FactorizationMachine:
    """Oversample, encode, standardize and fit, using only the given labelled users.

    SMOTE interpolates between pairs of users, which leaves few columns categorical. With
    ``encode_first``, category levels come from the real users, and synthetic users interpolate
    their one-hot indicators.

    The solver is plain gradient descent. MLlib's default, AdamW, grows the pairwise factors as fast
    as the linear weights and therefore overfits the synthetic users.
    """
    one_hot, balanced_df = balance_and_encode(
        users, columns, exact_neighbours, encode_first
    )
    scaler = Scaler.fit(balanced_df, balanced_df[FEATURES_COL])
    log.info("Categorical columns: %s", ", ".join(dict(one_hot.indicators)) or "none")
    log.info(
        "Model inputs: %d balanced rows, %d columns",
        balanced_df.count(),
        len(scaler.moments),
    )

    scaled_df = balanced_df.withColumn(
        FEATURES_COL, scaler.scaled(balanced_df[FEATURES_COL], constant=0.0)
    )
    weights = run_gradient_descent(scaled_df, factors, iterations, step_size, l2, seed)
    return FactorizationMachine(ProfileEncoder(one_hot, scaler), weights)


def run_gradient_descent(
    train_df: DataFrame,
    factors: int,
    iterations: int,
    step_size: float,
    l2: float,
    seed: int,
) -> Weights:
    """Run full-batch gradient descent on ``(flag, features)`` rows.

    The updates match MLlib's ``FMClassifier`` with solver ``gd``, but MLlib builds a gradient for
    every row. Here the rows are cached as blocks, and each iteration is one aggregation over a few
    matrix products per block.
    """
    init_model = FMClassifier(
        featuresCol=FEATURES_COL,
        labelCol=FLAG,
        factorSize=factors,
        maxIter=0,
        solver="gd",
        seed=seed,
    ).fit(train_df.limit(1).withColumn(FEATURES_COL, array_to_vector(FEATURES_COL)))
    weights = Weights(
        init_model.factors.toArray(), init_model.linear.toArray(), init_model.intercept
    )
    num_rows = train_df.count()
    num_features = init_model.numFeatures

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = batch[FLAG].to_numpy(), to_matrix(batch[FEATURES_COL])
            yield pa.record_batch(
                [[arr.astype(float).tobytes()] for arr in arrays], [FLAG, FEATURES_COL]
            )

    max_partitions, min_partitions = (
        math.ceil(num_rows * num_features / size) for size in _TASK_VALUES
    )
    parallelism_limits = (
        get_num_shuffle_partitions(train_df.sparkSession),
        train_df.sparkSession.sparkContext.defaultParallelism,
    )
    blocks_rdd = (
        train_df.coalesce(max(min_partitions, min(max_partitions, *parallelism_limits)))
        .mapInArrow(serialize_blocks, f"{FLAG} binary, {FEATURES_COL} binary")
        .rdd.map(
            lambda row: (
                np.frombuffer(row[0]),
                np.frombuffer(row[1]).reshape(-1, num_features),
            )
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        for iteration in range(1, iterations + 1):
            grad_sum = blocks_rdd.map(weights.gradient).reduce(Weights.plus)
            step = step_size / math.sqrt(iteration)
            updated = (
                w * (1 - step * l2) - step * g / num_rows
                for w, g in zip(weights, grad_sum)
            )
            weights = Weights(*updated)
    finally:
        blocks_rdd.unpersist()
    return weights


def balance_and_encode(
    users: DataFrame,
    columns: Sequence[str],
    exact: bool = True,
    encode_first: bool = False,
) -> tuple[OneHot, DataFrame]:
    """Return the fitted one-hot encoder and class-balanced, unscaled ``(flag, features)`` rows."""
    if encode_first:
        one_hot = OneHot.fit(users, columns)
        real_df = users.select(FLAG, one_hot.encoded().alias(FEATURES_COL))
        synthetic_df = generate_synthetic_rows(
            users, columns, one_hot.encoded(), exact=exact
        )
        return one_hot, checkpoint(
            spread(real_df.union(synthetic_df.select(FLAG, FEATURES_COL)))
        )
    balanced_df = checkpoint(
        spread(smote(users, columns, exact=exact).select(FLAG, *columns))
    )
    one_hot = OneHot.fit(balanced_df, columns)
    return one_hot, balanced_df.select(FLAG, one_hot.encoded().alias(FEATURES_COL))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
