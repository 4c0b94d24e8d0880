"""Jobs that ingest raw text files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, struct, when

from inclina.operators.columns import nan_as_null
from inclina.operators.feature_tables import build_feature_table
from inclina.operators.population import union_with_source
from inclina.plans.features import with_lists
from inclina.schema import PROFILE_COLUMNS, USER_ID_COL
from inclina.sources import deliveries
from inclina.sources.inputs import read_input
from inclina.sources.store import Output

# Maps each output table to its raw input name and file layout.
RAW_SOURCES = {
    "profiles": ("agg_lines", deliveries.PROFILE_LAYOUT),
    "events": ("log_lines", deliveries.EVENT_LAYOUT),
    "labels": ("flg_lines", deliveries.LABEL_LAYOUT),
}


def validate_raw_input(output: Output, input_dir: str, table_name: str) -> DataFrame:
    """Validate the raw lines for the given table and quarantine the rejected ones."""
    source, layout = RAW_SOURCES[table_name]
    validated_df = deliveries.validate_lines(
        read_input(output.spark, input_dir, source), layout
    )
    output.store(f"{table_name}_quarantine", deliveries.get_rejected_rows(validated_df))
    return validated_df


def load_accepted_rows(output: Output, input_dir: str, table_name: str) -> DataFrame:
    """Return the typed rows that pass :func:`validate_raw_input`."""
    return deliveries.get_accepted_rows(
        validate_raw_input(output, input_dir, table_name)
    ).drop(*deliveries.LINE_KEY)


def ingest_event_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest valid events from raw files and return the status of every line."""
    return _ingest(Output(spark, output_dir), input_dir, "events")


def ingest_profiles(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the last valid profile for each user and return the status of every line."""
    return _ingest(Output(spark, output_dir), input_dir, "profiles")


def ingest_labels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the last valid label for each user and return the status of every line."""
    return _ingest(Output(spark, output_dir), input_dir, "labels")


def infer_file_schemas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the schema of each raw file from its header and values."""
    schemas = {
        source: deliveries.infer_schemas(read_input(spark, input_dir, source))
        for source, _ in RAW_SOURCES.values()
    }
    return union_with_source("table_name", **schemas)


def feature_table_from_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the training feature table from raw files, quarantining invalid lines."""
    output = Output(spark, output_dir)
    features_df = build_feature_table(
        *(load_accepted_rows(output, input_dir, name) for name in RAW_SOURCES)
    )
    return with_lists(output.store("train_features", features_df))


def profile_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming profiles into the profile table, which is seeded from the training profiles.

    An incoming profile replaces the entire row, so its nulls overwrite existing values. ``origin``
    records whether this run kept, replaced or inserted the row.
    """
    output = Output(spark, output_dir)
    table = output.table("current_profiles")
    existing_df = (
        table.read() if table.exists() else read_input(spark, input_dir, "train_agg")
    )
    profile = struct(*PROFILE_COLUMNS)
    updates_df = load_accepted_rows(output, input_dir, "profiles").select(
        USER_ID_COL, profile.alias("new")
    )
    origin = (
        when(isnull("new"), "kept")
        .when(isnull("old"), "inserted")
        .otherwise("replaced")
    )
    merged_df = (
        nan_as_null(existing_df)
        .select(USER_ID_COL, profile.alias("old"))
        .join(updates_df, USER_ID_COL, "full")
        .select(
            USER_ID_COL, origin.alias("origin"), coalesce("new", "old").alias("profile")
        )
    )
    return table.write(merged_df.select(USER_ID_COL, "origin", "profile.*")).read()


def _ingest(output: Output, input_dir: str, table_name: str) -> DataFrame:
    validated_df = validate_raw_input(output, input_dir, table_name)
    output.store(
        table_name,
        deliveries.get_accepted_rows(validated_df).drop(*deliveries.LINE_KEY),
    )
    return validated_df.drop("raw_line")
