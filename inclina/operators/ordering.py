"""Distributed running totals and row numbers that avoid single-partition windows.

A window over an entire class, scoring run or high-volume user would run in one task. Instead, rows
are partitioned into ranges of similar size. Each range evaluates its own window and adds the totals
of the preceding ranges as an offset, which takes only one row per range and group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    first,
    isnull,
    lit,
    spark_partition_id,
)

from inclina.functions.randomness import uniform
from inclina.session import checkpoint, get_num_shuffle_partitions

RANGE_ID_COL = "_range"

# Part files are numbered with five digits; beyond that, their names would not sort in range order.
_MAX_RANGES = 100_000


def get_top_n_rows(
    df: DataFrame, n: int, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows in order, overall or ``within`` each group, ranked by ``row_no``.

    Spark applies the limit to each partition before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("row_no", row_number).filter(col("row_no") <= n)


def range_partition(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by``, splitting equal keys by their source partition id."""
    with_origin = df.withColumn("_origin", spark_partition_id())
    partition_limit = (
        [_MAX_RANGES]
        if get_num_shuffle_partitions(df.sparkSession) > _MAX_RANGES
        else []
    )
    return with_origin.repartitionByRange(*partition_limit, *order_by, "_origin").drop(
        "_origin"
    )


def with_range_id(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add each row's range partition id, which increases with the sort order.

    Spark resamples the range boundaries on every run, so the result is checkpointed.
    """
    return checkpoint(
        range_partition(df, *order_by).withColumn(RANGE_ID_COL, spark_partition_id())
    )


def repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Partition directly by range id, since hash collisions would cause partition skew."""
    return df.repartitionById(get_num_shuffle_partitions(df.sparkSession), RANGE_ID_COL)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``X_so_far`` (inclusive running sum) and ``X_total`` per group for each value column X."""
    return _compute_cumulative_sums(
        with_range_id(df, *group_cols, *order_by), group_cols, order_by, value_cols
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global zero-based row number in the given order."""
    counted = running_totals(df.withColumn("_rows", lit(1)), (), order_by, ["_rows"])
    return counted.select(*df.columns, (col("_rows_so_far") - 1).alias(output_col))


def with_random_row_number(
    df: DataFrame, group_cols: Sequence[str], key: str, seed: int, output_col: str
) -> DataFrame:
    """Number each group's rows from 0 in a random order determined only by ``key`` and ``seed``.

    The random values are uniform, so equal-width bins of [0, 1) serve as ranges without sampling.
    """
    random_value = uniform(seed, key)
    num_ranges = get_num_shuffle_partitions(df.sparkSession)
    with_ranges = df.withColumns(
        {
            "_rows": lit(1),
            "_draw": random_value,
            RANGE_ID_COL: (random_value * num_ranges).cast("int"),
        }
    )
    counted = _compute_cumulative_sums(
        with_ranges, group_cols, ["_draw", key], ["_rows"]
    )
    return counted.select(*df.columns, (col("_rows_so_far") - 1).alias(output_col))


def _compute_cumulative_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute per-group cumulative sums, seeding each range with a row of the preceding totals."""
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(RANGE_ID_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        df.groupBy(*group_cols, RANGE_ID_COL)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *group_cols,
            RANGE_ID_COL,
            lit(True).alias("_opening"),
            *(F.sum(name).over(preceding_window).alias(name) for name in value_cols),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(RANGE_ID_COL, *group_cols)
        .orderBy(asc_nulls_last("_opening"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_so_far": F.sum(name).over(running_window) for name in value_cols
    }
    totals = {
        f"{name}_total": first(f"{name}_total").over(running_window)
        for name in value_cols
    }
    return (
        repartition_by_range_id(df.unionByName(offsets, allowMissingColumns=True))
        .withColumns(running_sums | totals)
        .filter(isnull("_opening"))
        .drop(RANGE_ID_COL, "_opening")
    )
