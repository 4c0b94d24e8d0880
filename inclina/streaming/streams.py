"""Structured Streaming jobs that incrementally maintain stored tables.

Each job builder returns a job that can be started with any trigger. When restarted on the same
output directory, a job resumes from its checkpoint. Spark retries an unfinished batch with the
same batch ID and rows, and the tables skip batches that are already committed, which gives
exactly-once semantics. There is no watermark, because late events must always be counted.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from inclina.functions.literals import constant_dataframe
from inclina.models.trees import BoostedTrees
from inclina.operators.columns import fill_missing, nan_as_null
from inclina.operators.events import hourly_activity
from inclina.operators.feature_tables import build_baseline_table, build_feature_table
from inclina.operators.log_features import (
    activity_counts,
    features_from_summaries,
    gap_stats,
)
from inclina.schema import EVENT_COUNTS, EVENT_SCHEMA, TARGET_COL, USER_ID_COL
from inclina.sources.bucketed import BucketedTable
from inclina.sources.deliveries import (
    EVENT_LAYOUT,
    get_accepted_rows,
    validate_lines,
    get_rejected_rows,
)
from inclina.sources.lines import with_line_numbers, read_text_splits
from inclina.sources.store import Output, Table
from inclina.streaming.incremental import ACTIVE_MINUTES, LABEL_COUNTS, UserTable

BATCH_BYTES_SETTING = "spark.inclina.stream.maxBytesPerTrigger"
_DEFAULT_BATCH_BYTES = 256 << 30


class StreamJob(NamedTuple):
    """A configured stream writer and its target table."""

    writer: DataStreamWriter
    table: Table

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.writer.trigger(availableNow=True).start().awaitTermination()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str = EVENT_SCHEMA
) -> DataFrame:
    """Stream the Parquet files under ``path``, using the event schema by default."""
    return (
        _create_stream_reader(spark)
        .schema(schema)
        .parquet(path, recursiveFileLookup=True)
    )


def read_text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from the text files under ``path``. Files must be complete on arrival."""
    return read_text_splits(spark, _create_stream_reader(spark), path)


def keep_event_log(lines: DataFrame, output: Output) -> StreamJob:
    """Append valid events from incoming files to the event log and quarantine rejected lines."""
    event_log = output.table("event_log")
    quarantine = output.table("event_log_quarantine")

    def ingest_batch(batch_id: str, batch_df: DataFrame) -> None:
        numbered_df = (
            batch_df if "line_no" in batch_df.columns else with_line_numbers(batch_df)
        )
        validated_df = validate_lines(numbered_df, EVENT_LAYOUT)
        quarantine.add(batch_id, get_rejected_rows(validated_df))
        event_log.add(batch_id, get_accepted_rows(validated_df))

    return _build_stream_job(lines, ingest_batch, event_log)


def keep_hourly_activity(events: DataFrame, output: Output) -> StreamJob:
    """Maintain event counts per user and clock hour, stored per batch and summed on read."""

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(USER_ID_COL, "hour_start").agg(
            F.sum("events").alias("events")
        )

    table = BucketedTable(output.spark, output.path("hourly_activity"), sum_counts)
    return _build_stream_job(
        events,
        lambda batch_id, batch_df: table.add(batch_id, hourly_activity(batch_df)),
        table,
    )


def keep_user_activity(events: DataFrame, output: Output) -> StreamJob:
    """Maintain event, label and channel counts per user."""
    return _build_user_table_job(
        events, UserTable(output, "user_activity", [LABEL_COUNTS]), activity_counts
    )


def keep_gap_stats(events: DataFrame, output: Output) -> StreamJob:
    """Maintain inter-event gap statistics per user. A late event splits the gap it falls into."""
    return _build_user_table_job(
        events, UserTable(output, "gap_stats", [ACTIVE_MINUTES]), gap_stats
    )


def keep_feature_table(
    events: DataFrame, output: Output, profiles: DataFrame
) -> StreamJob:
    """Maintain the scoring table: every profile, joined with its log features to date."""

    def derive_features(
        label_counts: DataFrame, active_minutes: DataFrame, user_profiles: DataFrame
    ) -> DataFrame:
        return nan_as_null(user_profiles).join(
            features_from_summaries(label_counts, active_minutes), USER_ID_COL
        )

    table = UserTable(output, "live_features", [LABEL_COUNTS, ACTIVE_MINUTES])
    if not table.rows.exists():
        table.rows.write(
            build_feature_table(profiles, _create_empty_events(output.spark))
        )
    return _build_user_table_job(events, table, derive_features, profiles)


def keep_scores(
    events: DataFrame, output: Output, profiles: DataFrame, model: BoostedTrees
) -> StreamJob:
    """Maintain every profile's model score, based on profile features and the two event counts."""

    def score_users(users_df: DataFrame) -> DataFrame:
        return model.score(fill_missing(users_df)).select(
            USER_ID_COL, *EVENT_COUNTS, TARGET_COL
        )

    def derive_scores(label_counts: DataFrame, user_profiles: DataFrame) -> DataFrame:
        return score_users(
            user_profiles.join(activity_counts(label_counts), USER_ID_COL)
        )

    table = UserTable(output, "live_scores", [LABEL_COUNTS])
    if not table.rows.exists():
        table.rows.write(
            score_users(
                build_baseline_table(profiles, _create_empty_events(output.spark))
            )
        )
    return _build_user_table_job(events, table, derive_scores, profiles)


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader with a batch size limit and effectively no file age limit.

    By default, Spark skips files that are over a week older than the newest one it has seen.
    """
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def _create_empty_events(spark: SparkSession) -> DataFrame:
    return constant_dataframe(spark, [], EVENT_SCHEMA).limit(0)


def _build_user_table_job(
    events: DataFrame,
    table: UserTable,
    derive_rows: Callable[..., DataFrame],
    *static_dfs: DataFrame,
) -> StreamJob:
    return _build_stream_job(
        events,
        lambda batch_id, batch_df: table.apply(
            batch_id, batch_df, derive_rows, *static_dfs
        ),
        table.rows,
    )


def _build_stream_job(
    stream_df: DataFrame, process_batch: Callable[[str, DataFrame], None], table: Table
) -> StreamJob:
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}_state/progress")
        .foreachBatch(lambda batch_df, batch_id: process_batch(str(batch_id), batch_df))
    )
    return StreamJob(writer, table)
