"""Reproducible holdout and cross-validation splits of labelled users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from inclina.functions.randomness import uniform
from inclina.operators.ordering import with_random_row_number
from inclina.schema import FLAG, USER_ID_COL

HOLDOUT_COL = "held_out"
FOLD_COL = "fold"


def is_held_out(fraction: float = 0.2, seed: int = 99) -> Column:
    """Return a boolean column that is true with probability ``fraction``.

    A user's assignment does not change when other users are added or removed.
    """
    return uniform(seed, USER_ID_COL) < fraction


def with_holdout(users: DataFrame, fraction: float = 0.2, seed: int = 99) -> DataFrame:
    """Add a ``held_out`` column, without stratifying by class."""
    return users.withColumn(HOLDOUT_COL, is_held_out(fraction, seed))


def with_folds(users: DataFrame, num_folds: int = 5, seed: int = 999) -> DataFrame:
    """Add a random, stratified ``fold`` column. Fold sizes per class differ by at most one."""
    if num_folds < 2:
        raise ValueError("Validation needs at least two folds")
    numbered_df = with_random_row_number(users, [FLAG], USER_ID_COL, seed, FOLD_COL)
    return numbered_df.withColumn(FOLD_COL, (col(FOLD_COL) % num_folds).cast("int"))
