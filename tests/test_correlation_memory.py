"""Test per-task memory usage when computing feature cross correlations."""

import tracemalloc
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa

from inclina.functions.arrow import from_matrix, to_matrix
from inclina.operators.correlation import _product_sums
from inclina.operators.crosses import iter_feature_values, pairwise_crosses
from inclina.schema import PROFILE_COLUMNS


def test_task_does_not_materialize_all_crosses_of_a_batch(spark):
    features = [*PROFILE_COLUMNS, *pairwise_crosses(PROFILE_COLUMNS)]
    rng = np.random.default_rng(0)
    base_values = rng.normal(size=(2000, 30))
    weights = rng.random(2000)
    mock_df = MagicMock()
    _product_sums(mock_df, features, 30, base_values[:1])
    map_fn = mock_df.mapInArrow.call_args.args[0]
    batch = pa.record_batch({"parents": from_matrix(base_values), "weight": weights})
    tracemalloc.start()
    (sums,) = map_fn([batch])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    values = np.array(list(iter_feature_values(features, base_values)))
    values = values - values[:, :1]
    expected = values @ weights, values**2 @ weights, values @ (values[:30] * weights).T
    np.testing.assert_allclose(
        to_matrix(sums["sums"])[:, 1:], np.column_stack(expected)
    )
    assert peak_bytes < values.nbytes / 2
