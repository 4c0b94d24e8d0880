"""ROC curves and AUC for scored users, computed overall or per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from inclina.functions.literals import constant_array
from inclina.operators.ordering import running_totals
from inclina.schema import FLAG, TARGET_COL

_CLASS_COUNT_COLUMNS = ("positives", "negatives")


def roc_curve(
    df: DataFrame, by: Sequence[str] = (), score: str = TARGET_COL
) -> DataFrame:
    """Return true and false positive counts and rates at or above each distinct score."""
    return _compute_cumulative_counts(df, by, score).select(
        *by,
        "threshold",
        col("positives_so_far").alias("true_positives"),
        col("negatives_so_far").alias("false_positives"),
        try_divide("positives_so_far", "positives_total").alias("tpr"),
        try_divide("negatives_so_far", "negatives_total").alias("fpr"),
    )


def roc_auc(
    df: DataFrame, by: Sequence[str] = (), score: str = TARGET_COL
) -> DataFrame:
    """Return class counts and the exact ``auc`` (null if a class is absent). Ties count as 0.5."""
    counts = (F.sum(name).alias(name) for name in _CLASS_COUNT_COLUMNS)
    return (
        _compute_cumulative_counts(df, by, score)
        .groupBy(*by)
        .agg(*counts, _auc_expr().alias("auc"))
    )


def approx_roc_auc(
    df: DataFrame, by: Sequence[str] = (), score: str = TARGET_COL, error: float = 0.001
) -> DataFrame:
    """Return class counts and an ``auc_estimate`` within ``error``, without sorting the scores.

    The AUC is computed from evenly spaced quantiles of each class. The quantile spacing and the
    sketch each shift a class's distribution by at most ``error / 4``, even when scores are
    skewed or tied.
    """
    num_quantiles = round(2 / error)
    midpoints = constant_array(
        ((i + 0.5) / num_quantiles for i in range(num_quantiles)), "double"
    )
    summaries = (
        df.dropna(subset=[score, FLAG])
        .groupBy(*by, FLAG)
        .agg(
            count("*").alias("users"),
            percentile_approx(score, midpoints, 2 * num_quantiles).alias("quantiles"),
        )
    )
    class_sizes = [F.max(when(col(FLAG) == flag, col("users"))) for flag in (1, 0)]
    descending_window = Window.partitionBy(*by).orderBy(desc("threshold"))
    return (
        summaries.withColumn("threshold", explode("quantiles"))
        .groupBy(*by, "threshold")
        .agg(
            *_class_count_exprs(),
            *(
                size.alias(f"all_{n}")
                for n, size in zip(_CLASS_COUNT_COLUMNS, class_sizes)
            ),
        )
        .withColumn("positives_so_far", F.sum("positives").over(descending_window))
        .groupBy(*by)
        .agg(
            *(
                zeroifnull(F.max(f"all_{name}")).alias(name)
                for name in _CLASS_COUNT_COLUMNS
            ),
            _auc_expr().alias("auc_estimate"),
        )
    )


def _class_count_exprs() -> list[Column]:
    return [
        count_if(col(FLAG) == flag).alias(name)
        for name, flag in zip(_CLASS_COUNT_COLUMNS, (1, 0))
    ]


def _compute_cumulative_counts(
    df: DataFrame, by: Sequence[str], score: str
) -> DataFrame:
    by_score = df.dropna(subset=[score, FLAG]).groupBy(
        *by, col(score).alias("threshold")
    )
    return running_totals(
        by_score.agg(*_class_count_exprs()),
        by,
        [desc("threshold")],
        _CLASS_COUNT_COLUMNS,
    )


def _auc_expr() -> Column:
    positives_above = col("positives_so_far") - col("positives") / 2
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(F.sum(col("negatives") * positives_above), total_pairs)
