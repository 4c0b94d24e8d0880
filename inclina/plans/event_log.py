"""Event log processing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from inclina.functions.clock import CALENDAR_PARTS, epoch_seconds
from inclina.functions.event_labels import label_suffix
from inclina.operators import events, log_features
from inclina.operators.population import (
    join_features,
    lookup_user,
    union_by_name,
    union_train_test,
)
from inclina.operators.profiling import distinct_values
from inclina.schema import EVENT_COLUMNS, EVENT_LABEL_COL, EVENT_TIME_COL, USER_ID_COL
from inclina.sources.inputs import read_input, read_inputs
from inclina.sources.store import Output

BUCKET_GRAINS = {
    "day": ("day",),
    "hour": ("hour",),
    "minute": ("minute",),
    "day_hour": ("day", "hour"),
}


def user_log_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the 37 behavioural features for every user in the training or test log."""
    log_df = union_by_name(*read_inputs(spark, input_dir, "train_log", "test_log"))
    return log_features.user_log_features(log_df)


def approx_distinct_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each user's events and estimate distinct event labels with a fixed-size sketch."""
    log_df = union_by_name(*read_inputs(spark, input_dir, "train_log", "test_log"))
    return events.approx_event_counts(log_df)


def enriched_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add calendar fields, epoch seconds, label levels and the label suffix to each event."""
    return (
        read_input(spark, input_dir, "train_log")
        .transform(events.with_calendar_parts)
        .withColumn("epoch_seconds", epoch_seconds(EVENT_TIME_COL))
        .transform(events.with_label_levels)
        .withColumn("evt_lbl_last", label_suffix(EVENT_LABEL_COL))
    )


def next_event_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each event with the number of seconds until the same user's next event."""
    return events.with_next_event_gap(read_input(spark, input_dir, "train_log"))


def sorted_event_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log globally sorted by user and time, with file names following the sort order.

    ``row_no`` is derived from the written files: the row count of all preceding files plus the
    row's position in its own file. There is one file per shuffle partition, which bounds the
    size of the broadcast offsets table.
    """
    sorted_df = events.sort_events(read_input(spark, input_dir, "train_log"))
    (path,) = (
        Output(spark, output_dir).table("sorted_event_log").write(sorted_df).folders()
    )
    stored_df = spark.read.parquet(path).select(
        "*", "_metadata.file_name", "_metadata.row_index"
    )
    rows_before = F.sum("count").over(Window.orderBy("file_name")) - col("count")
    offsets = (
        stored_df.groupBy("file_name")
        .count()
        .select("file_name", rows_before.alias("start"))
    )
    row_no = (col("start") + col("row_index") + 1).alias("row_no")
    return stored_df.join(broadcast(offsets), "file_name").select(
        row_no, *EVENT_COLUMNS
    )


def level_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each user's events per module, page and action code."""
    return events.level_counts(read_input(spark, input_dir, "train_log"))


def top_suffix_frequency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count occurrences of each user's most frequent action, regardless of module and page."""
    return events.top_frequency(
        read_input(spark, input_dir, "train_log"), label_suffix(EVENT_LABEL_COL)
    )


def time_bucket_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each user's events by day of month, hour of day, minute of hour and (day, hour)."""
    return events.time_bucket_counts(
        read_input(spark, input_dir, "train_log"), BUCKET_GRAINS
    )


def log_value_domains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct calendar values and per-user web counts in the training and test data."""

    def compute_domains(users: DataFrame, log_df: DataFrame) -> DataFrame:
        calendar = events.with_calendar_parts(log_df).select(*CALENDAR_PARTS)
        counts = join_features(
            users.select(USER_ID_COL), events.channel_counts(log_df)
        ).fillna(0)
        return union_by_name(
            distinct_values(calendar, calendar.columns),
            distinct_values(counts, ["web"]),
        )

    return union_train_test(
        compute_domains(*read_inputs(spark, input_dir, "train_flg", "train_log")),
        compute_domains(*read_inputs(spark, input_dir, "test_agg", "test_log")),
    )


def user_lookup(spark: SparkSession, input_dir: str, *, user: int = 10002) -> DataFrame:
    """Return one user's events with their event and distinct label counts, as a spot check."""
    user_events = lookup_user(read_input(spark, input_dir, "train_log"), user)
    user_counts = events.event_counts(user_events)
    return user_events.join(broadcast(user_counts), USER_ID_COL)
