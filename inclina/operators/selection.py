"""Correlation-based feature selection.

Thresholds apply to signed correlations unless stated otherwise, so a strong negative correlation
with the label counts as weak. Any comparison with an undefined correlation is treated as false.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from inclina.operators.correlation import cross_correlations, label_correlation
from inclina.operators.crosses import FeatureCross, Feature

# A feature cross is redundant if its correlation with a parent feature exceeds the first
# threshold, and weak if its correlation with the label is at most the second.
REDUNDANCY_THRESHOLD = 0.85
WEAK_CORRELATION_THRESHOLD = 0.1


def prune_crosses(
    correlations: DataFrame,
    redundant_above: float = REDUNDANCY_THRESHOLD,
    weak_up_to: float = WEAK_CORRELATION_THRESHOLD,
    absolute: bool = False,
) -> DataFrame:
    """Add boolean ``redundant``, ``weak`` and ``dropped`` columns to feature cross correlations.

    If ``absolute`` is true, the thresholds apply to absolute correlations.
    """
    corr_left, corr_right, corr_flag = (
        F.abs(name) if absolute else col(name)
        for name in ("corr_left", "corr_right", "corr_flag")
    )
    is_redundant = _null_to_false(greatest(corr_left, corr_right) > redundant_above)
    is_weak = _null_to_false(corr_flag <= weak_up_to)
    return correlations.withColumns(
        {"redundant": is_redundant, "weak": is_weak, "dropped": is_redundant | is_weak}
    )


def select_crosses(
    labelled_df: DataFrame, crosses: Sequence[FeatureCross], **prune_kwargs
) -> list[FeatureCross]:
    """Return the feature crosses that :func:`prune_crosses` retains, in input order."""
    flagged_df = prune_crosses(cross_correlations(labelled_df, crosses), **prune_kwargs)
    selected_names = {
        row.cross_name for row in flagged_df.filter(~col("dropped")).collect()
    }
    return [cross for cross in crosses if cross.name in selected_names]


def screen_by_label(
    df: DataFrame, features: Sequence[Feature], threshold: float = 0.1
) -> DataFrame:
    """Mark features as ``selected`` if their correlation with the label exceeds ``threshold``."""
    is_selected = _null_to_false(col("corr_flag") > threshold)
    return label_correlation(df, features).withColumn("selected", is_selected)


def flag_weak_features(
    df: DataFrame, columns: Sequence[str], threshold: float = 0.01
) -> DataFrame:
    """Mark columns as ``dropped`` if their correlation with the label is below ``threshold``."""
    is_weak = _null_to_false(col("corr_flag") < threshold)
    return label_correlation(df, columns).withColumn("dropped", is_weak)


def _null_to_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))
