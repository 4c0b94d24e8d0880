"""Test feature drift between the training and test sets."""

import pytest

from inclina.operators.drift import compute_feature_drift
from tests.support import physical_plan


def test_computes_means_without_repartitioning_input(spark):
    rows = [("train", 3.0), ("train", None), ("train", 3.0), ("test", 3.0)]
    drift_df = compute_feature_drift(
        spark.createDataFrame(rows, "side string, x double"), ["x"]
    )
    assert "RoundRobin" not in physical_plan(drift_df)
    assert drift_df.first()[1:] == pytest.approx((1 / 3, 0, 2, 3, 1 / 3))
