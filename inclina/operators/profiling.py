"""Data profiling: table shapes, distinct values, cardinality and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_contains,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    isnan,
    isnull,
    lit,
    size,
    sort_array,
    substring_index,
    when,
    zeroifnull,
)

from inclina.functions.literals import constant_dataframe, quoted
from inclina.operators.crosses import Feature, unpivot_features, map_positions_to_names
from inclina.operators.population import union_with_source
from inclina.schema import USER_ID_COL
from inclina.session import checkpoint

_CARDINALITY_SAMPLE_ROWS = 1000


def table_shape(df: DataFrame) -> tuple[int, int]:
    """Return the row count and column count."""
    return df.count(), len(df.columns)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct ``(field_name, field_value)`` pairs, including null values.

    All columns must have the same type.
    """
    return df.unpivot(
        [], list(map(quoted, columns)), "field_name", "field_value"
    ).distinct()


def column_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(feature, distinct_values)`` for numeric and string columns, counting null."""
    dtypes = dict(df.dtypes)
    structs_sql = ", ".join(
        (
            f"named_struct('position', {position}, 'number', double(null), 'text', {quoted(name)})"
            if dtypes[name] == "string"
            else f"named_struct('position', {position}, 'number', double({quoted(name)}), 'text', '')"
        )
        for position, name in enumerate(columns)
    )
    counts = (
        df.selectExpr(f"inline(array({structs_sql}))")
        .distinct()
        .groupBy("position")
        .count()
    )
    named_df = map_positions_to_names(counts, columns)
    return named_df.select("feature", zeroifnull("count").alias("distinct_values"))


def categorical_levels(
    df: DataFrame, features: Sequence[Feature], max_distinct: int
) -> dict[Feature, list[float]]:
    """Return the sorted levels of each feature with at most ``max_distinct`` distinct values.

    Features must not contain nulls. Those that exceed the limit on a small sample are skipped.
    An approximate distinct count over all rows then excludes the remaining high-cardinality
    features, so their values are never shuffled.
    """
    sample_counts = (
        _unpivot_with_normalized_zeros(df.limit(_CARDINALITY_SAMPLE_ROWS), features)
        .distinct()
        .groupBy("position")
        .count()
    )
    excluded = {
        position for position, count in sample_counts.collect() if count > max_distinct
    }
    candidates = [
        feature for position, feature in enumerate(features) if position not in excluded
    ]
    return _collect_exact_levels(
        df, candidates, _estimate_cardinality(df, candidates, 0.05), max_distinct
    )


def text_levels(
    df: DataFrame, columns: Sequence[str], max_distinct: int
) -> dict[str, list[str]]:
    """Return the levels of non-null string columns, as in :func:`categorical_levels`."""
    distinct_rows = {
        name: df.select(name).distinct().take(max_distinct + 1) for name in columns
    }
    return {
        n: sorted(row[0] for row in rows)
        for n, rows in distinct_rows.items()
        if len(rows) <= max_distinct
    }


def approx_cardinality(
    df: DataFrame, features: Sequence[Feature], max_distinct: int, error: float = 0.0125
) -> DataFrame:
    """Return ``(feature, distinct_estimate, categorical)``, where ``categorical`` is exact.

    ``error`` is the relative standard deviation of the estimate.
    """
    estimates = checkpoint(_estimate_cardinality(df, features, error))
    levels = _collect_exact_levels(df, features, estimates, max_distinct)
    positions = [
        position for position, feature in enumerate(features) if feature in levels
    ]
    flagged_df = estimates.withColumn("categorical", col("position").isin(positions))
    return map_positions_to_names(flagged_df, features).fillna(
        {"distinct_estimate": 0, "categorical": True}
    )


def audit_inputs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report each input's shape, data quality issues and users missing from the other inputs.

    Table names combine the split and table type: ``train_flg``, ``train_agg``, ``test_log``, etc.
    Each table is scanned once and aggregated to one row per user before the union.
    """
    per_user = union_with_source(
        "table_name", **{n: _count_quality_issues_by_user(t) for n, t in tables.items()}
    )
    source_tables = collect_set("table_name").over(Window.partitionBy(USER_ID_COL))
    membership_df = per_user.withColumn("found_in", source_tables)
    split = substring_index("table_name", "_", 1)

    def count_missing_from(table_type: str) -> Column:
        return count_if(
            ~array_contains("found_in", concat(split, lit(f"_{table_type}")))
        )

    counts = membership_df.groupBy("table_name").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("users"),
        F.sum("repeated_rows").alias("repeated_rows"),
        F.sum("incomplete_rows").alias("incomplete_rows"),
        count_missing_from("agg").alias("without_profile"),
        count_missing_from("log").alias("without_events"),
        count_missing_from("flg").alias("without_label"),
        count_if(exists("found_in", lambda n: ~n.startswith(split))).alias(
            "on_both_sides"
        ),
    )
    shapes = constant_dataframe(
        counts.sparkSession,
        [(name, len(table.columns)) for name, table in tables.items()],
        "table_name string, column_count int",
    )
    return (
        shapes.join(counts, "table_name", "left")
        .fillna(0)
        .withColumn("without_label", when(split == "train", col("without_label")))
        .select("table_name", "row_count", "column_count", *counts.columns[2:])
    )


def _count_quality_issues_by_user(df: DataFrame) -> DataFrame:
    missing_checks = (
        isnull(name) | isnan(name) if dtype == "double" else isnull(name)
        for name, dtype in df.dtypes
    )
    count = col("count")
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(USER_ID_COL)
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(count - 1).alias("repeated_rows"),
            F.sum(when(reduce(or_, missing_checks), count).otherwise(0)).alias(
                "incomplete_rows"
            ),
        )
    )


def _unpivot_with_normalized_zeros(
    df: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Unpivot the features, adding zero to normalize -0.0 to 0.0."""
    return unpivot_features(df, features).select(
        "position", (col("value") + 0.0).alias("value")
    )


def _estimate_cardinality(
    df: DataFrame, features: Sequence[Feature], error: float
) -> DataFrame:
    estimate = approx_count_distinct("value", error).alias("distinct_estimate")
    return (
        _unpivot_with_normalized_zeros(df, features).groupBy("position").agg(estimate)
    )


def _collect_exact_levels(
    df: DataFrame, features: Sequence[Feature], estimates: DataFrame, max_distinct: int
) -> dict[Feature, list[float]]:
    candidate_rows = estimates.filter(
        col("distinct_estimate") <= 2 * max_distinct
    ).collect()
    candidates = [
        features[position]
        for position in sorted(row.position for row in candidate_rows)
    ]
    levels = (
        _unpivot_with_normalized_zeros(df, candidates)
        .distinct()
        .groupBy("position")
        .agg(sort_array(collect_list("value")).alias("levels"))
        .filter(size("levels") <= max_distinct)
    )
    return {
        candidates[position]: values for position, values in sorted(levels.collect())
    }
