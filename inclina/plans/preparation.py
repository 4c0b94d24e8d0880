"""Preprocessing jobs that encode, scale, split and balance data for model training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, lit, when, zip_with

from inclina.functions.literals import constant_array, constant_dataframe, double_array
from inclina.operators.columns import fill_missing, array_to_columns, round_statistics
from inclina.operators.encoding import (
    OneHot,
    ProfileEncoder,
    Scaler,
    build_vocabulary,
    vectorize_records,
)
from inclina.operators.neighbours import find_nearest_neighbours
from inclina.operators.oversampling import get_class_points, find_minority_class, smote
from inclina.operators.population import join_labels, union_train_test
from inclina.operators.splits import with_folds, with_holdout
from inclina.plans import datasets
from inclina.schema import (
    FEATURES_COL,
    FLAG,
    NUMERIC_FEATURES,
    PROFILE_COLUMNS,
    SIDE_COL,
    TEXT_FEATURES,
    USER_ID_COL,
)
from inclina.session import case_sensitive, checkpoint
from inclina.sources.inputs import read_input, read_inputs
from inclina.sources.store import Output

# Each level becomes a column, so cap the cardinality even for explicitly requested features.
_MAX_LEVELS = 1000


def one_hot_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    max_distinct: int = 10,
) -> DataFrame:
    """One-hot encode low-cardinality profile columns and write the indicator mapping."""
    profiles_df = datasets.load_all_profiles(spark, input_dir)
    encoder = OneHot.fit(profiles_df, PROFILE_COLUMNS, max_distinct)
    mapping_rows = [
        (position, *indicator) for position, indicator in enumerate(encoder.indicators)
    ]
    Output(spark, output_dir).store(
        "indicators",
        constant_dataframe(
            spark, mapping_rows, "position int, name string, level double"
        ),
    )
    numbers = encoder.number_list()
    indicators = encoder.indicator_list()
    return profiles_df.select(
        SIDE_COL, USER_ID_COL, numbers.alias("numbers"), indicators.alias("indicators")
    )


def named_indicator_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    encode: Sequence[str] = (),
    max_distinct: int = 10,
) -> DataFrame:
    """Write the train and test feature tables with a named 0/1 column per categorical level.

    Encodes the features listed in ``encode`` or, by default, those with at most ``max_distinct``
    distinct training values. Returns the column counts and each user's ``active`` indicators,
    read back from the written tables.
    """
    train_df = datasets.load_training_features(spark, input_dir)
    users_df = checkpoint(
        fill_missing(
            union_train_test(train_df, datasets.load_scoring_features(spark, input_dir))
        )
    )
    feature_cols = users_df.drop(SIDE_COL, USER_ID_COL, FLAG).columns
    rounded_train_df = round_statistics(users_df.filter(col(SIDE_COL) == "train"))
    encoder = OneHot.fit(
        rounded_train_df,
        encode or feature_cols,
        _MAX_LEVELS if encode else max_distinct,
    )
    if encode and encoder.numbers:
        raise ValueError(
            f"More than {_MAX_LEVELS} levels in {', '.join(encoder.numbers)}"
        )

    output = Output(spark, output_dir)
    lowercase_keys = {str(pair).lower() for pair in encoder.indicators}
    has_case_collision = len(lowercase_keys) < len(encoder.indicators)
    with case_sensitive(spark, needed=has_case_collision):
        encoded_df = encoder.as_columns(
            round_statistics(users_df, dict(encoder.indicators))
        )
        stored_df = union_train_test(
            output.store(
                "train_indicators",
                encoded_df.filter(col(SIDE_COL) == "train").drop(SIDE_COL),
            ),
            output.store(
                "test_indicators",
                encoded_df.filter(col(SIDE_COL) == "test").drop(SIDE_COL, FLAG),
            ),
        )
        indicator_cols = sorted(set(stored_df.columns) - set(users_df.columns))
        active_names = zip_with(
            double_array(indicator_cols),
            constant_array(indicator_cols, "string"),
            lambda x, name: when(x == 1, name),
        )
        summary_df = stored_df.select(
            SIDE_COL,
            USER_ID_COL,
            lit(len(indicator_cols)).alias("indicator_columns"),
            lit(len(set(feature_cols) & set(stored_df.columns))).alias("plain_columns"),
            array_compact(active_names).alias("active"),
        )
        # Columns whose names differ only by case cannot be resolved outside this block.
        return checkpoint(summary_df) if has_case_collision else summary_df


def standardized_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scale profile columns to mean 0 and population stddev 1; constant columns become null."""
    profiles_df = datasets.load_all_profiles(spark, input_dir)
    values = double_array(PROFILE_COLUMNS)
    scaled = Scaler.fit(profiles_df, values).scaled(values).alias(FEATURES_COL)
    return array_to_columns(
        profiles_df.select(SIDE_COL, USER_ID_COL, scaled), FEATURES_COL, PROFILE_COLUMNS
    )


def encoded_profile_matrix(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save one-hot encoding and scaling on training profiles; apply to train and test."""
    train_df = fill_missing(read_input(spark, input_dir, "train_agg"))
    encoder = ProfileEncoder.fit(train_df, PROFILE_COLUMNS)
    encoder.save(Output(spark, output_dir).table("profile_encoder"))
    features = encoder.features().alias(FEATURES_COL)
    return datasets.load_all_profiles(spark, input_dir).select(
        SIDE_COL, USER_ID_COL, features
    )


def sparse_record_vectors(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert train and test features to sparse vectors and write their shared vocabulary."""
    train_df = datasets.load_training_features(spark, input_dir).drop(FLAG)
    test_df = datasets.load_scoring_features(spark, input_dir)
    records_df = checkpoint(fill_missing(union_train_test(train_df, test_df)))
    vocabulary_df = Output(spark, output_dir).store(
        "vocabulary", build_vocabulary(records_df, NUMERIC_FEATURES, TEXT_FEATURES)
    )
    return vectorize_records(records_df, NUMERIC_FEATURES, TEXT_FEATURES, vocabulary_df)


def holdout_split(
    spark: SparkSession, input_dir: str, *, share: float = 0.2, seed: int = 99
) -> DataFrame:
    """Hold out a reproducible random fraction of the labelled users for validation."""
    return with_holdout(read_input(spark, input_dir, "train_flg"), share, seed)


def stratified_folds(
    spark: SparkSession, input_dir: str, *, folds: int = 5, seed: int = 999
) -> DataFrame:
    """Assign labelled users to stratified folds using a reproducible shuffle."""
    return with_folds(read_input(spark, input_dir, "train_flg"), folds, seed)


def minority_neighbours(
    spark: SparkSession, input_dir: str, *, neighbours: int = 5, exact: bool = True
) -> DataFrame:
    """Find each minority-class user's nearest neighbours within that class, for oversampling."""
    users_df = fill_missing(
        join_labels(*read_inputs(spark, input_dir, "train_agg", "train_flg"))
    )
    minority_df = get_class_points(
        users_df, find_minority_class(users_df).flag, PROFILE_COLUMNS
    )
    return find_nearest_neighbours(minority_df, neighbours, exact)


def approx_minority_neighbours(
    spark: SparkSession, input_dir: str, *, neighbours: int = 5
) -> DataFrame:
    """Find approximate neighbours in a very large minority class by searching only nearby cells."""
    return minority_neighbours(spark, input_dir, neighbours=neighbours, exact=False)


def balanced_population(
    spark: SparkSession, input_dir: str, *, seed: int = 99, exact: bool = True
) -> DataFrame:
    """Return all profiles, oversampling the minority class with SMOTE to equal class sizes."""
    users_df = checkpoint(datasets.load_population(spark, input_dir))
    return smote(users_df, PROFILE_COLUMNS, seed=seed, exact=exact)
