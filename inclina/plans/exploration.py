"""Exploratory data analysis jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from inclina.operators import profiling
from inclina.operators.columns import (
    fill_missing,
    round_statistics,
    select_columns_from,
)
from inclina.operators.correlation import (
    correlation_matrix,
    pairwise_complete_correlations,
    label_correlation,
)
from inclina.operators.drift import compute_feature_drift
from inclina.operators.feature_tables import (
    BASELINE_INPUTS,
    BASELINE_PRODUCTS,
    SELECTED_FEATURES,
    PROFILE_CROSSES,
    build_weighted_buckets,
    with_bucket_lists,
)
from inclina.operators.ordering import get_top_n_rows
from inclina.operators.population import union_train_test
from inclina.operators.quantiles import approx_describe_by_class, describe_by_class
from inclina.plans import datasets
from inclina.schema import (
    FLAG,
    LOG_FEATURES,
    NUMERIC_FEATURES,
    PROFILE_COLUMNS,
    USER_ID_COL,
)
from inclina.session import checkpoint, spread
from inclina.sources.inputs import read_input, read_inputs
from inclina.sources.matrix_files import read_matrix, write_matrix
from inclina.sources.store import Output

AUDITED_INPUTS = ("train_flg", "train_agg", "train_log", "test_agg", "test_log")


def input_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report input shapes, duplicate and incomplete rows, and users missing from other inputs."""
    return profiling.audit_inputs(
        {n: read_input(spark, input_dir, n) for n in AUDITED_INPUTS}
    )


def train_test_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure distribution drift between training and test users for each numeric feature."""
    train_df = datasets.load_training_features(spark, input_dir)
    users = union_train_test(train_df, datasets.load_scoring_features(spark, input_dir))
    return compute_feature_drift(checkpoint(users), NUMERIC_FEATURES)


def class_preview(spark: SparkSession, input_dir: str, *, rows: int = 10) -> DataFrame:
    """Return the first ``rows`` users of each class by user ID, with the six selected features."""
    preview_df = get_top_n_rows(
        datasets.load_training_baseline(spark, input_dir), rows, [USER_ID_COL], [FLAG]
    )
    return preview_df.select(FLAG, "row_no", USER_ID_COL, *SELECTED_FEATURES)


def class_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the selected features and all pairwise products by class, with exact quartiles."""
    baseline = checkpoint(datasets.load_training_baseline(spark, input_dir))
    return describe_by_class(baseline, SELECTED_FEATURES + BASELINE_PRODUCTS)


def approx_class_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate per-class quartiles of the :func:`class_profiles` features in a single pass."""
    baseline = datasets.load_training_baseline(spark, input_dir)
    return approx_describe_by_class(baseline, SELECTED_FEATURES + BASELINE_PRODUCTS)


def categorical_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each feature's exact cardinality and apply two categorical cutoffs (< 10, <= 10).

    Means and standard deviations are rounded first so that floating-point noise does not inflate
    the distinct counts.
    """
    filled_df = fill_missing(datasets.load_training_features(spark, input_dir))
    features = round_statistics(spread(filled_df))
    cardinality = col("distinct_values")
    counts = profiling.column_cardinality(features, PROFILE_COLUMNS + LOG_FEATURES)
    return counts.withColumns(
        {"under_ten": cardinality < 10, "at_most_ten": cardinality <= 10}
    )


def approx_column_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the cardinality of profile columns and their feature crosses.

    The ``categorical`` indicator (fewer than ten distinct values) is exact.
    """
    users = checkpoint(datasets.load_labelled_profiles(spark, input_dir))
    return profiling.approx_cardinality(
        users, PROFILE_COLUMNS + PROFILE_CROSSES, max_distinct=9
    )


def baseline_correlation_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the baseline training table's correlation matrix to CSV and read it back as pairs."""
    baseline = datasets.load_training_baseline(spark, input_dir)
    path = Output(spark, output_dir).new_path("baseline_correlations", ".csv")
    write_matrix(correlation_matrix(baseline, (FLAG, *BASELINE_INPUTS)), path)
    return read_matrix(spark, path).pairs()


def baseline_label_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the correlation of each baseline feature with the label."""
    return label_correlation(
        datasets.load_training_baseline(spark, input_dir), BASELINE_INPUTS
    )


def feature_correlation_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise-complete correlations among the label and all numeric features."""
    features = datasets.load_training_features(spark, input_dir)
    return pairwise_complete_correlations(features, (FLAG, *NUMERIC_FEATURES))


def bucketed_feature_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute correlations over day, hour and minute buckets, using weights to avoid fan-out."""
    labels, log_df = read_inputs(spark, input_dir, "train_flg", "train_log")
    weighted_df = build_weighted_buckets(with_bucket_lists(labels, log_df))
    columns = select_columns_from(
        weighted_df.drop("weight"), "evt_lbl_len", keep=[FLAG]
    ).columns
    return correlation_matrix(weighted_df, columns, weight="weight").pairs()
