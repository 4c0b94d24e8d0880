"""Feature distribution drift between the training and test sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnull,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from inclina.functions.literals import double_array
from inclina.operators.columns import round_statistics
from inclina.operators.crosses import unpivot_features, map_positions_to_names
from inclina.operators.ordering import running_totals
from inclina.schema import SIDE_COL

_DATASET_SPLITS = ("train", "test")


def compute_feature_drift(users_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's null rate and mean per split, and the ``distance`` between splits.

    Nulls are treated as 0 for the mean and distance. The distance is the exact Kolmogorov-Smirnov
    statistic: the maximum absolute difference between the two empirical CDFs. Metrics that are
    undefined because a split is empty are null.
    """
    value = zeroifnull("value").alias("value")
    metrics = {"missing": isnull("value").cast("int"), "mean": value}
    avg_exprs = (
        avg(when(col(SIDE_COL) == split, metric)).alias(f"{split}_{name}")
        for name, metric in metrics.items()
        for split in _DATASET_SPLITS
    )
    exploded_values = posexplode(double_array(features)).alias("position", "value")
    summary_df = (
        users_df.select(SIDE_COL, exploded_values).groupBy("position").agg(*avg_exprs)
    )

    value_counts_df = (
        unpivot_features(round_statistics(users_df), features, [SIDE_COL])
        .groupBy("position", value)
        .agg(
            *(
                count_if(col(SIDE_COL) == split).alias(split)
                for split in _DATASET_SPLITS
            )
        )
    )
    train_cdf, test_cdf = (
        try_divide(f"{split}_so_far", f"{split}_total") for split in _DATASET_SPLITS
    )
    distances_df = (
        running_totals(value_counts_df, ["position"], ["value"], _DATASET_SPLITS)
        .groupBy("position")
        .agg(F.max(F.abs(train_cdf - test_cdf)).alias("distance"))
    )
    return map_positions_to_names(summary_df.join(distances_df, "position"), features)
