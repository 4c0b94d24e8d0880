"""Joins and unions that combine labels, profiles and features into one row per user."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from inclina.operators.columns import fill_missing
from inclina.schema import FLAG, SIDE_COL, UNLABELLED, USER_ID_COL, profile_columns


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(source_col: str, /, **dfs: DataFrame) -> DataFrame:
    """Union DataFrames, adding a leading column that names each row's source."""
    return union_by_name(
        *(df.select(lit(name).alias(source_col), "*") for name, df in dfs.items())
    )


def validate_profile_columns(train: DataFrame, test: DataFrame) -> None:
    """Raise if training and test profile columns differ; zero-filling would hide the mismatch."""
    if mismatched_cols := set(profile_columns(train.columns)) ^ set(
        profile_columns(test.columns)
    ):
        raise ValueError(
            f"Training and test profiles differ in {', '.join(sorted(mismatched_cols))}"
        )


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union training and test rows, recording their source in a ``side`` column."""
    validate_profile_columns(train, test)
    return union_with_source(SIDE_COL, train=train, test=test)


def join_user_tables(*dfs: DataFrame) -> DataFrame:
    """Left-join per-user tables on user id. The first table determines which users appear."""
    return reduce(lambda acc, df: acc.join(df, USER_ID_COL, "left"), dfs)


def join_profiles(labels: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join profiles onto labelled users, leaving nulls where the profile is missing."""
    return join_user_tables(labels, profiles)


def join_labels(profiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Left-join labels onto profiles, leaving a null flag where the label is missing."""
    return join_user_tables(profiles, labels)


def join_features(users: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join features onto users, leaving nulls for users without events."""
    return join_user_tables(users, features)


def mark_unlabelled(users: DataFrame, sentinel: int = UNLABELLED) -> DataFrame:
    """Set the flag to ``sentinel`` to mark users for scoring."""
    return users.withColumn(FLAG, lit(sentinel))


def split_labelled(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split users into labelled rows and unlabelled rows to be scored."""
    return users.filter(col(FLAG) != UNLABELLED), filter_class(users, UNLABELLED)


def filter_class(users: DataFrame, flag: int) -> DataFrame:
    """Return the users in the given class."""
    return users.filter(col(FLAG) == flag)


def lookup_user(df: DataFrame, user_id: int) -> DataFrame:
    """Return the rows for the given user id."""
    return df.filter(col(USER_ID_COL) == user_id)


def build_population(train: DataFrame, test: DataFrame, labels: DataFrame) -> DataFrame:
    """Union training and test profiles into one zero-filled table.

    Test rows have flag -1. Training profiles without a label default to class 0.
    """
    validate_profile_columns(train, test)
    return fill_missing(
        union_by_name(join_labels(train, labels), mark_unlabelled(test))
    )
