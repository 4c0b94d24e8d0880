"""Exact ROC AUC over per-user score arrays, such as one score per boosting round.

Exploding the arrays would send hundreds of rows per user through several shuffles. Instead, each
task counts a batch's scores by array position and partitions the counts into score ranges of
similar size. The counts are shuffled once, as arrays. Concordant pairs are counted within each
range, and pairs across ranges are derived from the class counts of the ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from inclina.functions.arrow import to_matrix
from inclina.schema import FLAG
from inclina.session import checkpoint

# Target number of users per range, and number of users sampled per range to estimate the bounds.
_RANGE_USERS, _DRAWN_PER_RANGE = 100_000, 32

_RANGE_KEYS = ("group_no", "position", "range_no")
_RANGE_SCHEMA = ", ".join(f"{name} long" for name in _RANGE_KEYS)
_SCORE_COUNTS_SCHEMA = (
    f"{_RANGE_SCHEMA}, {FLAG} long, scores array<double>, users array<int>"
)


def roc_auc_by_position(
    df: DataFrame, scores_col: str, by: str | None = None
) -> DataFrame:
    """Return the exact ``auc`` per zero-based ``position``, overall or by integer column ``by``.

    Arrays in ``scores_col`` must have the same length within a group and contain no nulls. Ties
    count as 0.5, and the AUC is null if a class is absent.
    """
    group_col = (col(by) if by else lit(0)).cast("long").alias("group_no")
    labelled_df = df.filter(col(FLAG).isin(0, 1))
    scores_df = checkpoint(
        labelled_df.select(group_col, FLAG, col(scores_col).alias("scores"))
    )
    bounds = _compute_range_bounds(scores_df)

    def count_batch_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group_id, rows in (
            group for batch in batches for group in _split(batch, "group_no")
        ):
            for flag, class_rows in _split(rows, FLAG):
                matrix = to_matrix(class_rows["scores"])
                yield _count_scores(
                    group_id, flag, matrix, bounds.get(group_id, matrix[:0])
                )

    range_counts = (
        scores_df.mapInArrow(count_batch_scores, _SCORE_COUNTS_SCHEMA)
        .groupBy(*_RANGE_KEYS)
        .applyInArrow(
            _count_concordant_pairs,
            f"{_RANGE_SCHEMA}, positives long, negatives long, wins double",
        )
    )
    cumulative_window = Window.partitionBy("group_no", "position").orderBy("range_no")
    negatives_below = F.sum("negatives").over(cumulative_window) - col("negatives")
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    auc_df = (
        range_counts.withColumn(
            "wins", col("wins") + col("positives").cast("double") * negatives_below
        )
        .groupBy("group_no", "position")
        .agg(try_divide(F.sum("wins"), total_pairs).alias("auc"))
    )
    return auc_df.withColumnRenamed("group_no", by) if by else auc_df.drop("group_no")


def _compute_range_bounds(scores_df: DataFrame) -> dict[int, np.ndarray]:
    """Sample ascending range bounds per group and position. They affect only partitioning."""
    sample = scores_df.sample(
        min(1.0, _DRAWN_PER_RANGE / _RANGE_USERS), seed=0
    ).toArrow()
    return {
        group_id: np.sort(to_matrix(rows["scores"]), axis=0)[
            _DRAWN_PER_RANGE::_DRAWN_PER_RANGE
        ]
        for group_id, rows in _split(sample, "group_no")
    }


def _split(rows: pa.Table | pa.RecordBatch, key: str) -> Iterator[tuple]:
    for value in pc.unique(rows[key]):
        yield value.as_py(), rows.filter(pc.equal(rows[key], value))


def _count_scores(
    group_id: int, flag: int, matrix: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    """Return one class's distinct scores and their user counts, per position and range."""
    scores, counts = zip(
        *(np.unique(column, return_counts=True) for column in matrix.T)
    )
    sizes = np.diff(
        [
            [0, *values.searchsorted(edges), len(values)]
            for values, edges in zip(scores, bounds.T)
        ]
    )
    positions, range_ids = np.nonzero(sizes)
    offsets = np.append(0, sizes[positions, range_ids].cumsum()).astype(np.int32)
    return pa.record_batch(
        {
            **dict(
                zip(
                    _RANGE_KEYS,
                    (np.full(len(range_ids), group_id), positions, range_ids),
                )
            ),
            FLAG: np.full(len(range_ids), flag),
            "scores": pa.ListArray.from_arrays(offsets, np.concatenate(scores)),
            "users": pa.ListArray.from_arrays(
                offsets, np.concatenate(counts, dtype=np.int32)
            ),
        }
    )


def _count_concordant_pairs(tallies: pa.Table) -> pa.Table:
    """Count the positives, negatives and concordant pairs in one range. Ties count as 0.5."""

    def get_sorted_score_counts(flag: int) -> tuple[np.ndarray, np.ndarray]:
        rows = tallies.filter(pc.equal(tallies[FLAG], flag))
        scores, counts = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("scores", "users")
        )
        order = np.argsort(scores)
        return scores[order], counts[order].astype(np.int64)

    (neg_scores, neg_counts), (pos_scores, pos_counts) = get_sorted_score_counts(
        0
    ), get_sorted_score_counts(1)
    cumulative_negatives = np.append(0, neg_counts.cumsum())
    negatives_below = (
        sum(
            cumulative_negatives[neg_scores.searchsorted(pos_scores, side)]
            for side in ("left", "right")
        )
        / 2
    )
    totals = {
        "positives": pos_counts,
        "negatives": neg_counts,
        "wins": pos_counts * negatives_below,
    }
    keys = {name: tallies[name][:1] for name in _RANGE_KEYS}
    return pa.table(keys | {name: [values.sum()] for name, values in totals.items()})
