"""Tests for mapping string values to feature vector indices."""

import pytest

from inclina.operators import encoding
from tests.support import physical_plan


@pytest.mark.usefixtures("like_a_cluster")
def test_shuffles_records_only_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch
):
    rows = [(1, 2.0, "a"), (2, 0.0, "b"), (3, 5.0, "unknown"), (4, 0.0, None)]
    records_df = spark.createDataFrame(rows, "usrid long, n double, t string")
    vocab_df = spark.createDataFrame(
        [("n", 0), ("t=a", 1), ("t=b", 2)], "term string, slot int"
    )
    expected = [
        (1, 3, [0, 1], [2, 1]),
        (2, 3, [2], [1]),
        (3, 3, [0], [5]),
        (4, 3, [], []),
    ]
    broadcast_df = encoding.vectorize_records(records_df, ["n"], ["t"], vocab_df)
    assert (
        "hashpartitioning" not in physical_plan(broadcast_df)
        and sorted(broadcast_df.collect()) == expected
    )
    monkeypatch.setattr(encoding, "_MAX_BROADCAST_TERMS", 2)
    shuffled_df = encoding.vectorize_records(records_df, ["n"], ["t"], vocab_df)
    assert (
        "hashpartitioning" in physical_plan(shuffled_df)
        and sorted(shuffled_df.collect()) == expected
    )
