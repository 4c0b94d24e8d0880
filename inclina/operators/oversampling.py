"""Class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, floor, lit, zip_with

from inclina.functions.literals import double_array
from inclina.functions.randomness import uniform
from inclina.operators.columns import array_to_columns
from inclina.operators.neighbours import (
    NEIGHBOUR_ID_COL,
    POINT_COL,
    find_nearest_neighbours,
)
from inclina.operators.ordering import with_random_row_number
from inclina.operators.population import filter_class, union_by_name
from inclina.schema import FEATURES_COL, FLAG, USER_ID_COL
from inclina.session import get_num_shuffle_partitions

BASE_USER_ID_COL = "base_usrid"


class MinorityClass(NamedTuple):
    """The minority class label, its size, and the number of rows needed to balance the classes."""

    flag: int
    users: int
    shortfall: int


def find_minority_class(users: DataFrame) -> MinorityClass:
    """Return the smaller of classes 0 and 1, or class 1 on a tie."""
    negatives, positives = users.agg(
        *(count_if(col(FLAG) == flag) for flag in (0, 1))
    ).first()
    if positives <= negatives:
        return MinorityClass(1, positives, negatives - positives)
    return MinorityClass(0, negatives, positives - negatives)


def get_class_points(users: DataFrame, flag: int, columns: Sequence[str]) -> DataFrame:
    """Return one class as ``(usrid, point)`` rows for nearest-neighbour search."""
    return filter_class(users, flag).select(
        USER_ID_COL, double_array(columns).alias(POINT_COL)
    )


def generate_synthetic_rows(
    users: DataFrame,
    columns: Sequence[str],
    values: Column | None = None,
    k: int = 5,
    seed: int = 99,
    exact: bool = True,
) -> DataFrame:
    """Generate ``(flag, base_usrid, neighbour_usrid, mix, features)`` rows to balance the classes.

    Each row interpolates by a random fraction ``mix`` between a random minority user and one of its
    ``k`` nearest neighbours over ``columns``. ``values`` is the array to interpolate and defaults
    to the same columns. Returns no rows if the minority class has fewer than two users.
    """
    spark = users.sparkSession
    minority = find_minority_class(users)
    values = double_array(columns) if values is None else values
    minority_users = filter_class(users, minority.flag).select(
        USER_ID_COL, values.alias("values")
    )
    neighbours = find_nearest_neighbours(
        get_class_points(users, minority.flag, columns), k, exact
    )

    def sample_uniform(salt: str) -> Column:
        return uniform(seed, lit(salt), "id")

    num_rows = minority.shortfall if minority.users > 1 else 0
    samples = spark.range(0, num_rows, 1, get_num_shuffle_partitions(spark)).select(
        floor(sample_uniform("base") * minority.users).alias("member_no"),
        (floor(sample_uniform("neighbour") * min(k, minority.users - 1)) + 1).alias(
            "neighbour_no"
        ),
        sample_uniform("mix").alias("mix"),
    )
    neighbour_pairs = (
        with_random_row_number(minority_users, (), USER_ID_COL, seed, "member_no")
        .join(neighbours, USER_ID_COL)
        .join(minority_users.toDF(NEIGHBOUR_ID_COL, "towards"), NEIGHBOUR_ID_COL)
    )
    interpolated = zip_with("values", "towards", lambda a, b: a + col("mix") * (b - a))
    return samples.join(neighbour_pairs, ["member_no", "neighbour_no"]).select(
        lit(minority.flag).alias(FLAG),
        col(USER_ID_COL).alias(BASE_USER_ID_COL),
        NEIGHBOUR_ID_COL,
        "mix",
        interpolated.alias(FEATURES_COL),
    )


def smote(
    users: DataFrame,
    columns: Sequence[str],
    k: int = 5,
    seed: int = 99,
    exact: bool = True,
) -> DataFrame:
    """Return all users, labelled or not, plus :func:`generate_synthetic_rows` with null user ids."""
    synthetic = array_to_columns(
        generate_synthetic_rows(users, columns, None, k, seed, exact),
        FEATURES_COL,
        columns,
    )
    combined = union_by_name(users, synthetic).withColumn(
        "synthetic", col(BASE_USER_ID_COL).isNotNull()
    )
    return combined.select(
        USER_ID_COL,
        FLAG,
        "synthetic",
        BASE_USER_ID_COL,
        NEIGHBOUR_ID_COL,
        "mix",
        *columns,
    )
