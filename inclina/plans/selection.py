"""Feature selection jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from inclina.operators import selection
from inclina.operators.columns import drop_features, fill_missing
from inclina.operators.correlation import correlation_matrix, cross_correlations
from inclina.operators.crosses import build_feature_array, parse_cross, with_crosses
from inclina.operators.feature_tables import (
    BASELINE_PRODUCTS,
    SELECTED_FEATURES,
    PROFILE_CROSSES,
)
from inclina.operators.population import union_train_test
from inclina.operators.selection import REDUNDANCY_THRESHOLD, WEAK_CORRELATION_THRESHOLD
from inclina.plans import datasets
from inclina.schema import (
    FLAG,
    NUMERIC_FEATURES,
    PROFILE_COLUMNS,
    SIDE_COL,
    USER_ID_COL,
)
from inclina.session import checkpoint, spread
from inclina.sources.inputs import read_input
from inclina.sources.lines import read_lines
from inclina.sources.matrix_files import (
    parse_cross_correlations,
    read_matrix,
    write_matrix,
)
from inclina.sources.store import Output

log = logging.getLogger(__name__)


def cross_pruning(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    redundant_above: float = REDUNDANCY_THRESHOLD,
    weak_up_to: float = WEAK_CORRELATION_THRESHOLD,
    absolute: bool = False,
) -> DataFrame:
    """Flag profile crosses that correlate highly with a parent feature or weakly with the label."""
    correlations_df = cross_correlations(
        datasets.load_labelled_profiles(spark, input_dir), PROFILE_CROSSES
    )
    results_df = selection.prune_crosses(
        correlations_df, redundant_above, weak_up_to, absolute
    )
    return _write_pruning_results(Output(spark, output_dir), results_df)


def cross_pruning_from_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full correlation matrix of profiles, crosses and label, then prune from it."""
    output = Output(spark, output_dir)
    users_df = datasets.load_labelled_profiles(spark, input_dir)
    path = output.new_path("cross_correlations", ".csv")
    write_matrix(
        correlation_matrix(users_df, (FLAG, *PROFILE_COLUMNS, *PROFILE_CROSSES)), path
    )
    return prune_stored_matrix(spark, path, output.folder)


def prune_matrix_file(
    spark: SparkSession,
    matrices: str,
    output_dir: str | None = None,
    *,
    redundant_above: float = REDUNDANCY_THRESHOLD,
    weak_up_to: float = WEAK_CORRELATION_THRESHOLD,
) -> DataFrame:
    """Evaluate feature crosses using external correlation matrices, which may be malformed.

    ``matrices`` is a matrix file, a directory of them, or an input directory with ``corr_lines``.
    The ``crosses_dropped`` table records the number of dropped crosses per file.
    """
    try:
        lines_df = read_input(spark, matrices, "corr_lines")
    except FileNotFoundError:
        lines_df = read_lines(spark, matrices)
    output = Output(spark, output_dir)
    correlations_df = parse_cross_correlations(lines_df)
    results_df = selection.prune_crosses(correlations_df, redundant_above, weak_up_to)
    results_df = output.store("matrix_verdicts", results_df)
    counts_df = results_df.groupBy("file_name").agg(
        count_if("dropped").alias("dropped")
    )
    for file_name, dropped_count in output.store(
        "crosses_dropped", counts_df
    ).toLocalIterator():
        log.info("Crosses to drop in %s: %d", file_name, dropped_count)
    return results_df


def prune_stored_matrix(
    spark: SparkSession,
    matrix_file: str,
    output_dir: str | None = None,
    *,
    redundant_above: float = REDUNDANCY_THRESHOLD,
    weak_up_to: float = WEAK_CORRELATION_THRESHOLD,
    absolute: bool = False,
) -> DataFrame:
    """Return the crosses to drop, using only a saved correlation matrix and its column names."""
    matrix = read_matrix(spark, matrix_file)
    correlations_df = matrix.of_crosses(
        [cross for cross in map(parse_cross, matrix.names) if cross]
    )
    results_df = selection.prune_crosses(
        correlations_df, redundant_above, weak_up_to, absolute
    )
    stored_df = _write_pruning_results(Output(spark, output_dir), results_df)
    return stored_df.filter("dropped").select("cross_name", "redundant", "weak")


def pruned_cross_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select feature crosses on the labelled users and write them for the train and test sets."""
    train_df = datasets.load_labelled_profiles(spark, input_dir)
    selected_crosses = selection.select_crosses(train_df, PROFILE_CROSSES)
    users_df = spread(
        union_train_test(
            train_df, fill_missing(read_input(spark, input_dir, "test_agg"))
        )
    )
    Output(spark, output_dir).store(
        "pruned_crosses", with_crosses(users_df, selected_crosses)
    )
    return users_df.select(
        SIDE_COL,
        USER_ID_COL,
        FLAG,
        build_feature_array(selected_crosses).alias("crosses"),
    )


def product_screening(
    spark: SparkSession, input_dir: str, *, threshold: float = 0.1
) -> DataFrame:
    """Screen the selected features and pairwise products by correlation with the label."""
    baseline_df = datasets.load_training_baseline(spark, input_dir)
    return selection.screen_by_label(
        baseline_df, SELECTED_FEATURES + BASELINE_PRODUCTS, threshold
    )


def weak_feature_removal(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = 0.01,
) -> DataFrame:
    """Write the zero-filled training table without weak features and return per-feature results."""
    features_df = checkpoint(
        fill_missing(datasets.load_training_features(spark, input_dir))
    )
    results_df = checkpoint(
        selection.flag_weak_features(features_df, NUMERIC_FEATURES, threshold)
    )
    weak_features = [row.feature for row in results_df.filter("dropped").collect()]
    Output(spark, output_dir).store(
        "strong_features", drop_features(features_df, weak_features)
    )
    return results_df


def _write_pruning_results(output: Output, results_df: DataFrame) -> DataFrame:
    stored_df = output.store("cross_verdicts", results_df)
    log.info("Crosses to drop: %d", stored_df.filter("dropped").count())
    return stored_df
