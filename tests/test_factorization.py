"""Test block-wise factorization machine gradient descent against MLlib's row-wise version."""

import numpy as np
import pytest
from pyspark.ml.classification import FMClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors

from inclina.models.factorization import run_gradient_descent


def test_blockwise_weights_and_probabilities_match_mllib(spark, monkeypatch):
    monkeypatch.setattr("inclina.models.factorization._TASK_VALUES", (500, 500))
    values = np.random.default_rng(0).normal(size=(300, 5))
    labelled_rows = [
        (int(row[0] * row[1] + row[2] > 0.3), row) for row in values.tolist()
    ]
    df = spark.createDataFrame(labelled_rows, "flag int, features array<double>")
    expected = FMClassifier(
        labelCol="flag",
        factorSize=3,
        maxIter=8,
        stepSize=0.5,
        regParam=0.1,
        solver="gd",
        seed=7,
    ).fit(df.withColumn("features", array_to_vector("features")))
    weights = run_gradient_descent(
        df, factors=3, iterations=8, step_size=0.5, l2=0.1, seed=7
    )
    np.testing.assert_allclose(weights.factors, expected.factors.toArray(), atol=1e-13)
    np.testing.assert_allclose(weights.linear, expected.linear.toArray(), atol=1e-13)
    assert weights.intercept == pytest.approx(expected.intercept, abs=1e-13)
    expected_probs = [
        expected.predictProbability(Vectors.dense(row))[1] for row in values[:5]
    ]
    np.testing.assert_allclose(weights.chances(values[:5]), expected_probs, atol=1e-13)
    assert weights.chances(values).tolist() == [
        weights.chances(row[None])[0] for row in values
    ]
