"""Test exploded tables, which store one row per combination of array elements."""

import pyarrow.parquet as pq
import pytest
from inclina.sources.expanded import ExplodedTable, explode_arrays
from inclina.sources.store import Table
from tests.support import assert_same_rows

ARRAY_COLUMNS = ["days", "hours"]


@pytest.fixture
def listed(spark):
    """Build rows with duplicates, nulls, and arrays that are long, empty, null or contain null."""
    df = spark.range(0, 12, 1, 2).selectExpr(
        "id",
        "transform(array_repeat(0, int(id % 5)), (_, n) -> struct(n AS day, id * n AS n)) AS days",
        "if(id = 2, NULL, id / 7) AS value",
        "if(id = 3, NULL, array(struct(string(id) AS hour), NULL, struct('' AS hour))) AS hours",
    )
    return df.union(df.filter("id = 4"))


@pytest.mark.parametrize("mounted", [True, False])
@pytest.mark.parametrize("kept", ["true", "id < 0"], ids=["rows", "no_rows"])
def test_stored_rows_match_spark_explode(
    spark, listed, tmp_path, monkeypatch, mounted, kept
):
    monkeypatch.setattr("inclina.sources.expanded._GROUP_ROWS", 7)
    if not mounted:
        monkeypatch.setattr("inclina.sources.files.mounted_path", lambda *_: None)
    df = listed.filter(kept)
    path = str(tmp_path / "odd 100% name")
    stored_df = ExplodedTable(spark, path, ARRAY_COLUMNS).store(df)
    expected = explode_arrays(df, ARRAY_COLUMNS)
    for actual in (stored_df, Table(spark, path).read()):
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, expected)


def test_failed_write_preserves_existing_table(spark, listed, tmp_path):
    table = ExplodedTable(spark, str(tmp_path), ARRAY_COLUMNS).write(listed)
    with pytest.raises(Exception, match="stopped"):
        table.write(listed.filter("assert_true(id < 9, 'stopped') IS NULL"))
    assert_same_rows(table.read(), explode_arrays(listed, ARRAY_COLUMNS))
