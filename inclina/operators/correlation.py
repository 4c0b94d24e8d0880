"""Pearson correlations. An undefined correlation is null, never NaN."""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    get,
    lit,
    posexplode_outer,
    sqrt,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from inclina.functions.arrow import from_matrix, to_matrix
from inclina.functions.literals import (
    constant_struct_array,
    constant_dataframe,
    double_array,
    name_at,
)
from inclina.functions.statistics import as_correlation, pearson
from inclina.operators.crosses import (
    FeatureCross,
    Feature,
    unpivot_features,
    iter_feature_values,
    map_positions_to_names,
    get_feature_names,
    get_source_columns,
)
from inclina.schema import FLAG
from inclina.session import checkpoint, spread

# Extra rows below the square matrix are computed in batches of this size to fit in the CPU cache.
_ROW_BATCH_SIZE = 64
_PAIR_MOMENTS = (
    "users",
    "shared",
    *(
        f"{moment}_{side}"
        for side in "ab"
        for moment in ("mean", "scatter", "low", "high")
    ),
)


class LabelledMatrix(NamedTuple):
    """A labelled matrix: ``rows`` holds ``(name, cells)``, with cells in the order of ``names``."""

    names: list[str]
    rows: DataFrame

    def pairs(self) -> DataFrame:
        """Unpivot the matrix to one ``(col_a, col_b, correlation)`` row per cell."""
        # A non-outer explode would add a filter on the cells array, evaluating it twice.
        cells = posexplode_outer("cells").alias("position", "correlation")
        return self.rows.select("name", cells).select(
            col("name").alias("col_a"),
            name_at(self.names, "position").alias("col_b"),
            "correlation",
        )

    def of_crosses(self, crosses: Sequence[FeatureCross]) -> DataFrame:
        """Return ``(cross_name, corr_left, corr_right, corr_flag)`` for each feature cross.

        Source and flag columns are matched case-insensitively.
        """
        positions = {name.lower(): position for position, name in enumerate(self.names)}
        lookup_rows = []
        for cross in crosses:
            required_cols = (cross.left.lower(), cross.right.lower(), FLAG)
            if missing_cols := [
                name for name in required_cols if name not in positions
            ]:
                raise ValueError(
                    f"The matrix has {cross.name} but lacks {', '.join(missing_cols)}"
                )
            lookup_rows.append(
                (cross.name, *(positions[name] for name in required_cols))
            )
        schema = "name string, left int, right int, flag int"
        lookup_df = constant_dataframe(self.rows.sparkSession, lookup_rows, schema)
        return self.rows.join(lookup_df, "name").select(
            col("name").alias("cross_name"),
            *(
                get("cells", role).alias(f"corr_{role}")
                for role in ("left", "right", "flag")
            ),
        )


def label_correlation(df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Return ``(feature, corr_flag)``, using rows where both the feature and flag are present."""
    complete_df = unpivot_features(df, features, keep=[FLAG]).dropna(
        subset=["value", FLAG]
    )
    corr_df = complete_df.groupBy("position").agg(
        pearson("value", FLAG).alias("corr_flag")
    )
    return map_positions_to_names(corr_df, features)


def pairwise_complete_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(col_a, col_b, users, correlation)`` using pairwise-complete observations.

    Each batch of users is reduced to partial moments for every column pair. Sums of squares and
    cross-products are then merged by adding the within-batch and between-batch terms.
    """
    moments_df = spread(df.select(double_array(columns))).mapInArrow(
        lambda batches: (_pair_moments(to_matrix(batch[0])) for batch in batches),
        ", ".join(["position long", *(f"{name} double" for name in _PAIR_MOMENTS)]),
    )
    user_count = col("users")
    window = Window.partitionBy("position")

    def subtract_global_mean(mean: Column) -> Column:
        return mean - F.sum(user_count * mean).over(window) / F.sum(user_count).over(
            window
        )

    def merge_moments(moment_col: str, left_delta: str, right_delta: str) -> Column:
        return F.sum(col(moment_col) + user_count * col(left_delta) * col(right_delta))

    def centred_norm(side: str) -> Column:
        has_variance = F.min(f"low_{side}") < F.max(f"high_{side}")
        return when(has_variance, sqrt(merge_moments(f"scatter_{side}", side, side)))

    raw_corr = try_divide(
        merge_moments("shared", "a", "b"), centred_norm("a") * centred_norm("b")
    )
    corr_df = (
        moments_df.withColumns(
            {side: subtract_global_mean(col(f"mean_{side}")) for side in "ab"}
        )
        .groupBy("position")
        .agg(
            F.sum(user_count).cast("long").alias("users"),
            as_correlation(raw_corr).alias("correlation"),
        )
    )
    pairs = [
        (i, *names) for i, names in enumerate(itertools.product(columns, repeat=2))
    ]
    pairs_df = constant_dataframe(
        df.sparkSession, pairs, "position long, col_a string, col_b string"
    )
    return pairs_df.join(corr_df, "position", "left").select(
        "col_a",
        "col_b",
        zeroifnull("users").alias("users"),
        expr("if(col_a = col_b, round(correlation), correlation) AS correlation"),
    )


def cross_correlations(df: DataFrame, crosses: Sequence[FeatureCross]) -> DataFrame:
    """Correlate each feature cross with its two source columns and the flag.

    The columns must not contain nulls. Pruning needs only these correlations, so the cost is
    linear rather than quadratic in the number of crosses.
    """
    base_cols = [FLAG, *get_source_columns(crosses)]
    return correlation_matrix(df, base_cols, extra_rows=crosses).of_crosses(crosses)


def correlation_matrix(
    df: DataFrame,
    features: Sequence[Feature],
    extra_rows: Sequence[Feature] = (),
    weight: str | None = None,
) -> LabelledMatrix:
    """Compute the correlation matrix of non-null ``features``, appending any ``extra_rows``.

    ``weight`` names an optional frequency weight column. Each task computes cross-products for its
    partition, and Spark sums them by matrix row. Values are first shifted by those of a reference
    user. This keeps the sums small enough to avoid catastrophic cancellation, and makes them
    exactly zero for a constant column.
    """
    names = get_feature_names(features)
    row_features = [*features, *extra_rows]
    row_name = name_at(get_feature_names(row_features), "position").alias("name")
    source_array = double_array(get_source_columns(row_features)).alias("parents")
    weights = (col(weight) if weight else lit(1)).cast("double").alias("weight")
    users_df = checkpoint(spread(df.select(source_array, weights)))
    reference_row = users_df.first()
    if reference_row is None:
        null_cells = array_repeat(lit(None).cast("double"), len(names)).alias("cells")
        positions_df = df.sparkSession.range(len(row_features)).toDF("position")
        return LabelledMatrix(names, positions_df.select(row_name, null_cells))

    sums_df = checkpoint(
        _product_sums(
            users_df, row_features, len(names), np.array([reference_row.parents])
        )
    )
    moments_df = sums_df.filter(col("position") < len(names)).select(
        "position", "total", "scatter"
    )
    column_moments = constant_struct_array(
        sorted(moments_df.collect()), moments_df.schema.simpleString()
    )

    def compute_correlation(product_sum: Column, moments: Column) -> Column:
        co_moment = product_sum - col("total") * moments["total"] / col("users")
        on_diagonal = (col("position") == moments["position"]) & (col("scatter") > 0)
        raw_corr = try_divide(co_moment, sqrt("scatter") * sqrt(moments["scatter"]))
        return when(on_diagonal, 1.0).otherwise(raw_corr)

    cells = transform(
        zip_with("products", column_moments, compute_correlation), as_correlation
    )
    return LabelledMatrix(names, sums_df.select(row_name, cells.alias("cells")))


def _pair_moments(values: np.ndarray) -> pa.RecordBatch:
    """Compute moments for each ordered column pair with a complete row. NaN counts as missing."""
    is_valid = ~np.isnan(values)
    moments_by_column = []
    for col_index, row_mask in enumerate(is_valid.T):
        rows, mask = values[row_mask], is_valid[row_mask]
        counts = mask.sum(axis=0)
        means = rows.sum(axis=0, where=mask) / np.maximum(counts, 1)
        centred = np.where(mask, rows - means, 0)
        min_max = rows.min(0, initial=np.inf, where=mask), rows.max(
            0, initial=-np.inf, where=mask
        )
        co_moments = centred[:, col_index] @ centred
        sum_squares = (centred * centred).sum(axis=0)
        moments_by_column.append((counts, co_moments, means, sum_squares, *min_max))
    counts, co_moments, *moments_b = np.swapaxes(moments_by_column, 0, 1)
    moments = [
        counts,
        (co_moments + co_moments.T) / 2,
        *(moment.T for moment in moments_b),
        *moments_b,
    ]
    observed_moments = [moment[counts > 0] for moment in moments]
    return pa.record_batch(
        [np.flatnonzero(counts), *observed_moments], ["position", *_PAIR_MOMENTS]
    )


def _product_sums(
    users_df: DataFrame,
    features: Sequence[Feature],
    num_cols: int,
    reference_row: np.ndarray,
) -> DataFrame:
    """Aggregate weighted sums of each feature, shifted by its value in ``reference_row``.

    ``total`` is the sum, ``scatter`` is the sum of squared deviations, and ``products`` holds the
    sums of cross-products with the first ``num_cols`` features.
    """
    boundaries = [0, *range(num_cols, len(features), _ROW_BATCH_SIZE), len(features)]

    def compute_features(source_values: np.ndarray) -> np.ndarray:
        return np.array(list(iter_feature_values(features, source_values)))

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(features), 3 + num_cols))
        shift = compute_features(reference_row)
        for batch in batches:
            feature_values = iter_feature_values(features, to_matrix(batch["parents"]))
            weights = batch["weight"].to_numpy()
            sums[:, 0] += weights.sum()
            for start, end in itertools.pairwise(boundaries):
                block = np.empty((end - start, len(weights)))
                for row, offset, values in zip(block, shift[start:end], feature_values):
                    np.subtract(values, offset, out=row)
                if end == num_cols:
                    weighted = (block * weights).T
                sums[start:end, 1] += block @ weights
                sums[start:end, 3:] += block @ weighted
                sums[start:end, 2] += np.square(block, out=block) @ weights
        sums[:num_cols, 3:] = (sums[:num_cols, 3:] + sums[:num_cols, 3:].T) / 2
        positions = np.arange(len(features), dtype=np.int32)
        yield pa.record_batch({"position": positions, "sums": from_matrix(sums)})

    return (
        users_df.mapInArrow(compute_partial_sums, "position int, sums array<double>")
        .groupBy("position")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
        .selectExpr(
            "position",
            "sums[0] AS users",
            "sums[1] AS total",
            "sums[2] - sums[1] * sums[1] / sums[0] AS scatter",
            f"slice(sums, 4, {num_cols}) AS products",
        )
    )
