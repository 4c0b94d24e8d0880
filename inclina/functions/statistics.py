"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    expr,
    greatest,
    isnan,
    least,
    lit,
    log,
    stddev_pop,
    try_divide,
    when,
)

from inclina.schema import summary_names


def summarize(expression: str, prefix: str) -> list[Column]:
    """Return the mean, sample standard deviation, min and max of a SQL expression.

    Nulls are ignored.
    """
    aggregates = zip(("avg", "stddev_samp", "min", "max"), summary_names(prefix))
    return [
        expr(f"{aggregate}({expression}) AS {name}") for aggregate, name in aggregates
    ]


def is_non_constant(column: Column | str) -> Column:
    """Check whether a column has more than one distinct value.

    Variance is unreliable for this because rounding error can leave it just above zero.
    """
    return F.min(column) < F.max(column)


def as_correlation(ratio: Column) -> Column:
    """Clamp a ratio of moments to [-1, 1] and replace NaN with null."""
    clamped = greatest(least(ratio, lit(1.0)), lit(-1.0))
    return when(ratio.isNotNull() & ~isnan(ratio), clamped)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two null-free columns, or null if either is constant.

    The built-in ``corr`` raises on a constant column in ANSI mode.
    """
    ratio = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_non_constant(x) & is_non_constant(y), as_correlation(ratio))


def log_loss(label_col: str, prob_col: str) -> Column:
    """Return the per-row log loss, using the natural logarithm."""
    true_class_prob = when(col(label_col) == 1, col(prob_col)).otherwise(
        1 - col(prob_col)
    )
    return -log(greatest(true_class_prob, lit(1e-15)))
