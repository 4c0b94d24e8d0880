"""Loaders that build the per-user datasets shared by several jobs from an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inclina.operators.columns import fill_missing
from inclina.operators.feature_tables import (
    build_baseline_table,
    build_feature_table,
    prepare_model_features,
)
from inclina.operators.population import (
    join_profiles,
    build_population,
    union_train_test,
)
from inclina.session import checkpoint
from inclina.sources.inputs import read_inputs


def load_training_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the label, profile and all log features of labelled users, without filling nulls."""
    return build_feature_table(
        *read_inputs(spark, input_dir, "train_agg", "train_log", "train_flg")
    )


def load_scoring_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the profile and all log features of test users, without filling nulls."""
    return build_feature_table(*read_inputs(spark, input_dir, "test_agg", "test_log"))


def load_training_design_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load training features as non-null numeric columns, checkpointed for iterative fitting."""
    return checkpoint(prepare_model_features(load_training_features(spark, input_dir)))


def load_scoring_design_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load scoring features as non-null numeric columns."""
    return prepare_model_features(load_scoring_features(spark, input_dir))


def load_training_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the label, profile and two event counts of labelled users, zero-filled."""
    return build_baseline_table(
        *read_inputs(spark, input_dir, "train_agg", "train_log", "train_flg")
    )


def load_scoring_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the profile and two event counts of test users, zero-filled."""
    return build_baseline_table(*read_inputs(spark, input_dir, "test_agg", "test_log"))


def load_labelled_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the label and profile of labelled users, zero-filled."""
    return fill_missing(
        join_profiles(*read_inputs(spark, input_dir, "train_flg", "train_agg"))
    )


def load_all_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load zero-filled training and test profiles, with a ``side`` column naming the split."""
    return fill_missing(
        union_train_test(*read_inputs(spark, input_dir, "train_agg", "test_agg"))
    )


def load_population(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load zero-filled training and test profiles, with labels 0, 1 and -1."""
    return build_population(
        *read_inputs(spark, input_dir, "train_agg", "test_agg", "train_flg")
    )
