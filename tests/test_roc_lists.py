"""Tests for ROC AUC computed per position of a score array."""

import numpy as np
import pyarrow as pa
import pytest

from inclina.functions.arrow import from_matrix
from inclina.operators.roc_lists import roc_auc_by_position
from tests.support import pairwise_auc, collect_plan_metric


@pytest.mark.usefixtures("like_a_cluster")
def test_auc_is_exact_across_score_ranges_with_ties_and_missing_classes(
    spark, monkeypatch
):
    monkeypatch.setattr("inclina.operators.roc_lists._RANGE_USERS", 50)
    rng = np.random.default_rng(1)
    rows = [(0, None, [0.5] * 3)]
    expected = {}
    for job, (n_users, n_scores, pos_rate) in enumerate(
        [(600, 3, 0.2), (20, 2, 0.5), (90, 1, 0)]
    ):
        labels = (rng.random(n_users) < pos_rate).astype(int)
        continuous_scores = rng.normal(labels)
        matrix = np.array(
            [continuous_scores.round(), continuous_scores, np.ones(n_users)]
        )[:n_scores]
        rows += [
            (job, label, scores)
            for label, scores in zip(labels.tolist(), matrix.T.tolist())
        ]
        expected |= {
            (job, i): pairwise_auc(labels, scores) for i, scores in enumerate(matrix)
        }
    scored_df = spark.createDataFrame(rows, "job int, flag int, targets array<double>")
    auc_rows = roc_auc_by_position(scored_df, "targets", "job").collect()
    assert {(row.job, row.position): row.auc for row in auc_rows} == expected
    assert not roc_auc_by_position(scored_df.filter("job < 0"), "targets").collect()


def test_scores_are_not_shuffled_as_individual_records(spark):
    scores = np.random.default_rng(2).random((5000, 20))
    table = pa.table({"flag": np.arange(5000) % 2, "targets": from_matrix(scores)})
    auc_df = roc_auc_by_position(spark.createDataFrame(table).coalesce(4), "targets")
    assert (
        0
        < sum(collect_plan_metric(auc_df, "shuffleRecordsWritten"))
        < scores.size / 100
    )
