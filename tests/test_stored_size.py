"""Tests for the on-disk size of stored tables."""

from inclina.operators.crosses import pairwise_crosses, with_crosses
from inclina.sources.store import Output
from tests.support import assert_same_rows


def test_stored_crosses_are_smaller_than_default_parquet(spark, tmp_path):
    exprs = (f"round(randn({i}), 2) AS v{i}" for i in range(1, 5))
    profiles_df = spark.range(0, 5000, 1, 1).selectExpr(*exprs)
    crosses_df = with_crosses(profiles_df, pairwise_crosses(profiles_df.columns))
    crosses_df.write.parquet(str(tmp_path / "default"))
    assert_same_rows(Output(spark, tmp_path).store("stored", crosses_df), crosses_df)
    default_bytes, stored_bytes = (
        sum(path.stat().st_size for path in (tmp_path / name).rglob("*.parquet"))
        for name in ("default", "stored")
    )
    assert stored_bytes < 0.95 * default_bytes
