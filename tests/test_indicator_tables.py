"""Test reading the persisted indicator tables."""

from inclina.plans.preparation import named_indicator_table


def test_summary_reads_persisted_tables_and_is_not_materialized(
    spark, awkward_dir, tmp_path
):
    summary_df = named_indicator_table(spark, awkward_dir, str(tmp_path), encode=["v1"])
    source_tables = {path.split("/")[-3] for path in summary_df.inputFiles()}
    assert source_tables == {"train_indicators", "test_indicators"}
