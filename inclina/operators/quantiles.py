"""Per-class summary statistics for many features, with exact or approximate quartiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    first,
    floor,
    log2,
    percentile_approx,
    rint,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from inclina.functions.literals import name_at
from inclina.operators.crosses import Feature, unpivot_features, get_feature_names
from inclina.operators.ordering import running_totals
from inclina.schema import FLAG
from inclina.session import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

_GROUP_KEYS = [FLAG, "position"]
_BUCKETS_PER_DOUBLING = 16
# At 128 groups, a task falls back from one in-memory sketch per group to sort-based aggregation.
_SKETCH_FEATURES_PER_TASK = 40


def approx_describe_by_class(
    df: DataFrame, features: Sequence[Feature], rank_error: float = 0.0005
) -> DataFrame:
    """Compute count, min, max and approximate quartiles per class and feature in one pass.

    Quartiles are accurate to within ``rank_error``.
    """
    estimates = percentile_approx(
        "value", list(QUARTILES.values()), round(1 / rank_error)
    )
    stats_df = (
        _unpivot_values(df, features, _SKETCH_FEATURES_PER_TASK)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.count("*").alias("users"),
            F.min("value").alias("min_value"),
            *(estimates[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max("value").alias("max_value"),
        )
    )
    return _with_feature_names(stats_df, features)


def describe_by_class(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per class and feature."""
    magnitude = rint((log2(F.abs("value")) + 1075) * _BUCKETS_PER_DOUBLING)
    bucketed = _unpivot_values(df, features).withColumn(
        "bucket", zeroifnull(signum("value") * magnitude)
    )
    agg_fns = {
        "count": F.count,
        "mean": avg,
        "variance": var_pop,
        "low": F.min,
        "high": F.max,
    }
    histogram = checkpoint(
        bucketed.groupBy(*_GROUP_KEYS, "bucket").agg(
            *(agg_fn("value").alias(name) for name, agg_fn in agg_fns.items())
        )
    )
    moments = _compute_moments(histogram)
    stats_df = moments.join(_compute_exact_quartiles(bucketed, histogram), _GROUP_KEYS)
    return _with_feature_names(
        stats_df.select(*moments.columns[:-1], *QUARTILES, "max_value"), features
    )


def _compute_moments(histogram: DataFrame) -> DataFrame:
    """Merge bucket statistics per group, adding within- and between-bucket sums of squares."""
    window = Window.partitionBy(*_GROUP_KEYS)
    count = col("count")
    mean = col("mean")
    sum_of_squares = F.sum(count * (col("variance") + (mean - col("overall")) ** 2))
    return (
        histogram.withColumn(
            "overall", F.sum(count * mean).over(window) / F.sum(count).over(window)
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum(count).alias("users"),
            first("overall").alias("mean_value"),
            sqrt(try_divide(sum_of_squares, F.sum(count) - 1)).alias("std_value"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
        )
    )


def _compute_exact_quartiles(bucketed: DataFrame, histogram: DataFrame) -> DataFrame:
    """Compute exact quartiles without loading a whole group into one task, unlike ``percentile``.

    Doubles span a bounded number of logarithmic buckets. The histogram identifies the buckets
    that contain the target ranks (at most six per group), and only their values are sorted.
    """
    window = Window.partitionBy(*_GROUP_KEYS)
    target_ranks = [quantile * (col("users") - 1) for quantile in QUARTILES.values()]

    def contains_rank(rank: Column) -> Column:
        return (col("before") <= rank) & (rank < col("before") + col("count"))

    def interpolate(target_rank: Column) -> Column:
        ranks = floor(target_rank), ceil(target_rank)
        lower, upper = (
            F.max(when(contains_rank(rank), col("value"))) for rank in ranks
        )
        return lower + F.max(target_rank - ranks[0]) * (upper - lower)

    target_buckets = (
        histogram.select(*_GROUP_KEYS, "bucket", "count")
        .withColumn("users", F.sum("count").over(window))
        .withColumn(
            "before", F.sum("count").over(window.orderBy("bucket")) - col("count")
        )
        .filter(
            reduce(
                or_,
                (contains_rank(fn(r)) for r in target_ranks for fn in (floor, ceil)),
            )
        )
        .drop("count")
    )
    candidates_df = bucketed.join(broadcast(target_buckets), [*_GROUP_KEYS, "bucket"])
    value_counts = candidates_df.groupBy(*target_buckets.columns, "value").count()
    return (
        running_totals(value_counts, [*_GROUP_KEYS, "bucket"], ["value"], ["count"])
        .withColumn("before", col("before") + col("count_so_far") - col("count"))
        .groupBy(*_GROUP_KEYS)
        .agg(
            *(
                interpolate(rank).alias(name)
                for name, rank in zip(QUARTILES, target_ranks)
            )
        )
    )


def _unpivot_values(
    df: DataFrame, features: Sequence[Feature], features_per_task: int | None = None
) -> DataFrame:
    long_df = unpivot_features(df, features, [FLAG], features_per_task).dropna(
        subset=["value"]
    )
    return long_df.select(*_GROUP_KEYS, (col("value") + 0.0).alias("value"))


def _with_feature_names(stats_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    named_df = stats_df.withColumn(
        "position", name_at(get_feature_names(features), "position")
    )
    return named_df.withColumnRenamed("position", "feature")
