"""Jobs that incrementally update stored tables from daily batches and streams.

A streaming job ingests the files that have arrived in its ``landing`` directory since the last run,
and returns its table. Without one, it backfills by replaying the stored input in batches.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from inclina.models import recipes
from inclina.models.boosting import fit_with_checkpoints
from inclina.models.recipes import Recipe
from inclina.operators.feature_tables import BASELINE_INPUTS
from inclina.operators.log_features import features_from_summaries
from inclina.plans import datasets
from inclina.plans.features import with_lists
from inclina.schema import USER_ID_COL
from inclina.session import checkpoint
from inclina.sources.inputs import read_input
from inclina.sources.store import Output, keep_latest_by
from inclina.streaming import streams
from inclina.streaming.incremental import ACTIVE_MINUTES, LABEL_COUNTS, UserTable
from inclina.streaming.replay import run_stream_job


def log_features_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored log features with any unprocessed daily batches."""
    table = UserTable(
        Output(spark, output_dir),
        "log_features",
        [LABEL_COUNTS, ACTIVE_MINUTES],
        _get_latest_features,
    )

    def apply_batch(events: DataFrame, batch_day: date | None) -> None:
        def derive_features(
            label_counts: DataFrame, active_minutes: DataFrame
        ) -> DataFrame:
            features = features_from_summaries(label_counts, active_minutes)
            return features.withColumn("last_batch_day", lit(batch_day).cast("date"))

        table.apply(str(batch_day or "initial"), events, derive_features)

    apply_batch(read_input(spark, input_dir, "train_log"), None)
    delta_events = read_input(spark, input_dir, "log_delta")
    for (batch_day,) in sorted(delta_events.select("batch_day").distinct().collect()):
        apply_batch(delta_events.filter(col("batch_day") == batch_day), batch_day)
    return table.rows.read()


def stream_log_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing: str = "",
) -> DataFrame:
    """Append valid events from incoming files to the stored event log, exactly once."""
    output = Output(spark, output_dir)
    return run_stream_job(
        streams.keep_event_log, output, input_dir, "log_lines", landing
    )


def stream_user_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing: str = "",
) -> DataFrame:
    """Incrementally update each user's event, label and channel counts from a stream."""
    output = Output(spark, output_dir)
    return run_stream_job(
        streams.keep_user_activity, output, input_dir, "train_log", landing
    )


def stream_hourly_activity(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing: str = "",
) -> DataFrame:
    """Update each user's event counts per clock hour, correcting earlier hours for late events."""
    output = Output(spark, output_dir)
    return run_stream_job(
        streams.keep_hourly_activity, output, input_dir, "train_log", landing
    )


def stream_gap_stats(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing: str = "",
) -> DataFrame:
    """Update inter-event time statistics from a stream, handling out-of-order events."""
    output = Output(spark, output_dir)
    return run_stream_job(
        streams.keep_gap_stats, output, input_dir, "train_log", landing
    )


def stream_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing: str = "",
) -> DataFrame:
    """Update the stored scoring table, including all 37 log features, from a stream."""
    output = Output(spark, output_dir)
    stream_fn = partial(
        streams.keep_feature_table, profiles=read_input(spark, input_dir, "test_agg")
    )
    return with_lists(run_stream_job(stream_fn, output, input_dir, "test_log", landing))


def stream_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    landing: str = "",
    recipe: Recipe = recipes.COMPACT,
) -> DataFrame:
    """Rescore users as their events stream in, and store the latest score per user.

    The model is persisted alongside the scores, so a restarted stream reuses the same model. For
    validation, a backfill also returns ``batch_target``, the batch score over the full log.
    """
    output = Output(spark, output_dir)
    train_df = checkpoint(datasets.load_training_baseline(spark, input_dir))
    model = fit_with_checkpoints(
        train_df, BASELINE_INPUTS, recipe, output.table("live_model")
    )
    profiles = read_input(spark, input_dir, "test_agg")
    stream_fn = partial(streams.keep_scores, profiles=profiles, model=model)
    live_scores = run_stream_job(stream_fn, output, input_dir, "test_log", landing)
    if landing:
        return live_scores
    batch_scores = model.score(
        datasets.load_scoring_baseline(spark, input_dir), "batch_target"
    )
    return live_scores.join(
        batch_scores.select(USER_ID_COL, "batch_target"), USER_ID_COL
    )


def _get_latest_features(rows: DataFrame) -> DataFrame:
    """Return each user's latest row with their max batch day, even if batches ran out of order."""
    max_batch_day = F.max("last_batch_day").over(Window.partitionBy(USER_ID_COL))
    return keep_latest_by(USER_ID_COL)(rows.withColumn("last_batch_day", max_batch_day))
