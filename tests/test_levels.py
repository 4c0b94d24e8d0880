"""Tests for low-cardinality feature detection."""

from unittest.mock import Mock

from inclina.operators import profiling


def test_skips_sketch_for_continuous_features_and_counts_values_in_last_rows(
    spark, monkeypatch
):
    sketch_spy = Mock(wraps=profiling._estimate_cardinality)
    monkeypatch.setattr(profiling, "_estimate_cardinality", sketch_spy)
    users_df = spark.range(0, 5000, 1, 1).selectExpr(
        "id AS smooth",
        "if(id < 4990, 0, id) AS late",
        "if(id < 4999, id % 2, 7) AS few",
    )
    assert profiling.categorical_levels(users_df, users_df.columns, 3) == {
        "few": [0, 1, 7]
    }
    assert sketch_spy.call_args.args[1] == ["late", "few"]
    assert profiling.categorical_levels(users_df, ["smooth"], 3) == {}
