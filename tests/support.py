"""Assertion helpers and brute-force reference implementations shared across test modules."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Disable partition coalescing and automatic broadcast joins to mimic execution on large data.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet files in ``input_dir``."""
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so DuckDB could wrongly infer that a column has none.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(input_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match within floating-point tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_fields = [field for field in actual.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_list(actual_col.type):
            lengths = [
                pc.list_value_length(col).to_pylist()
                for col in (actual_col, expected_col)
            ]
            assert lengths[0] == lengths[1], name
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col.cast(actual_col.type)), name


def assert_same_rows(actual, expected) -> None:
    """Compare two DataFrames with :func:`assert_same_table`."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def pairwise_auc(labels, scores) -> float | None:
    """Compute ROC AUC over all positive-negative pairs, or return None if there are no pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences) + 1).mean() / 2) if differences.size else None


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metric(df, metric_name: str) -> list[int]:
    """Execute ``df`` and return the named metric from every physical plan node that reports it."""
    df.collect()
    values = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.metrics().contains(metric_name):
            values.append(node.metrics().apply(metric_name).value())
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += map(node.children().apply, range(node.children().size()))
    return values
