"""Tests for approximate quartiles over many features."""

from inclina.operators.crosses import pairwise_products
from inclina.operators.quantiles import approx_describe_by_class
from tests.support import collect_plan_metric


def test_partial_sketch_aggregation_avoids_sort_fallback(spark):
    df = spark.range(202).selectExpr(
        "int(id % 2) AS flag", *(f"id AS v{n}" for n in range(16))
    )
    summary_df = approx_describe_by_class(df, pairwise_products(df.columns[1:]))
    _, map_side_fallbacks = collect_plan_metric(summary_df, "numTasksFallBacked")
    assert map_side_fallbacks == 0
    rows = summary_df.collect()
    assert len({row[:2] for row in rows}) == len(rows) == 240
    assert {(row.flag, row.users, row.q50) for row in rows} == {
        (0, 101, 100**2),
        (1, 101, 101**2),
    }
