"""Row-level event log transformations and standalone per-user activity aggregations.

Duplicate events are always counted. :mod:`inclina.operators.log_features` computes all per-user
features together, which is much cheaper than joining the individual aggregations in this module.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    split,
    struct,
    when,
    xxhash64,
)

from inclina.functions.clock import CALENDAR_PARTS, epoch_seconds, hour_start
from inclina.functions.event_labels import SEPARATOR, label_level
from inclina.functions.statistics import summarize
from inclina.operators.ordering import range_partition
from inclina.schema import (
    CHANNEL_COL,
    CHANNELS,
    EVENT_LABEL_COL,
    LEVELS,
    EVENT_TIME_COL,
    USER_ID_COL,
)


def filter_timestamped_events(log: DataFrame) -> DataFrame:
    """Return the events with a non-null timestamp."""
    return log.filter(col(EVENT_TIME_COL).isNotNull())


def with_calendar_parts(
    log: DataFrame, parts: Sequence[str] = tuple(CALENDAR_PARTS)
) -> DataFrame:
    """Add the given calendar parts: by default month, day of month, hour and minute."""
    return log.withColumns(
        {part: CALENDAR_PARTS[part](EVENT_TIME_COL) for part in parts}
    )


def with_label_levels(log: DataFrame) -> DataFrame:
    """Split the event label into module, page and action columns. Missing levels are null."""
    return log.withColumns(
        {
            f"{EVENT_LABEL_COL}_{level}": label_level(EVENT_LABEL_COL, level)
            for level in LEVELS
        }
    )


def sort_events(log: DataFrame) -> DataFrame:
    """Sort by user and timestamp, null timestamps last. High-volume users can span partitions."""
    sort_keys = (USER_ID_COL, asc_nulls_last(EVENT_TIME_COL))
    return range_partition(log, *sort_keys).sortWithinPartitions(*sort_keys)


def with_next_event_gap(log: DataFrame) -> DataFrame:
    """Add ``next_time``, the seconds until the same user's next event.

    The log is shuffled once, for a window partitioned by user and hour rather than by user alone,
    which limits skew. Each window partition ends with a sentinel row holding the first timestamp
    of the user's next active hour, if any.
    """
    timestamped_df = filter_timestamped_events(log).withColumn(
        "_second", epoch_seconds(EVENT_TIME_COL)
    )
    events_df = timestamped_df.withColumn("_hour", floor(col("_second") / 3600))
    sentinels_df = (
        events_df.groupBy(USER_ID_COL, "_hour")
        .agg(F.min("_second").alias("_second"), lit(True).alias("_closing"))
        .withColumn(
            "_hour", lag("_hour").over(Window.partitionBy(USER_ID_COL).orderBy("_hour"))
        )
        .dropna(subset=["_hour"])
    )
    next_timestamp = lead("_second").over(
        Window.partitionBy(USER_ID_COL, "_hour").orderBy("_second")
    )
    return (
        events_df.unionByName(sentinels_df, allowMissingColumns=True)
        .withColumn("next_time", (next_timestamp - col("_second")).cast("double"))
        .filter(isnull("_closing"))
        .select(*log.columns, "next_time")
        .unionByName(log.filter(isnull(EVENT_TIME_COL)), allowMissingColumns=True)
    )


def event_counts(log: DataFrame) -> DataFrame:
    """Return each user's event count and exact distinct label count."""
    return (
        log.groupBy(USER_ID_COL, EVENT_LABEL_COL)
        .count()
        .groupBy(USER_ID_COL)
        .agg(
            F.sum("count").alias("evt_lbl_len"),
            count(EVENT_LABEL_COL).alias("evt_lbl_set_len"),
        )
    )


def approx_event_counts(log: DataFrame, precision: int = 14) -> DataFrame:
    """Return each user's event count and a HyperLogLog estimate of the distinct label count.

    Sketch size ranges from a few bytes at low cardinality to about ``2 ** (precision - 1)`` bytes.
    Labels are hashed first because the sketch ignores empty strings.
    """
    label_hash = when(col(EVENT_LABEL_COL).isNotNull(), xxhash64(EVENT_LABEL_COL))
    estimate = hll_sketch_estimate(hll_sketch_agg(label_hash, precision))
    return log.groupBy(USER_ID_COL).agg(
        count("*").alias("evt_lbl_len"), estimate.alias("distinct_estimate")
    )


def top_frequency(log: DataFrame, value: Column) -> DataFrame:
    """Return the count of each user's most frequent non-null ``value``, or 0 if there is none."""
    counts_df = log.groupBy(USER_ID_COL, value.alias("value")).agg(
        count(value).alias("events")
    )
    return counts_df.groupBy(USER_ID_COL).agg(F.max("events").alias("max_accur"))


def channel_count_exprs(channels: Mapping[str, int] = CHANNELS) -> list[Column]:
    """Build one count expression per channel. Codes not in ``channels`` are ignored."""
    return [
        count_if(col(CHANNEL_COL) == code).alias(name)
        for name, code in channels.items()
    ]


def channel_counts(log: DataFrame, channels: Mapping[str, int] = CHANNELS) -> DataFrame:
    """Count each user's events by channel."""
    return log.groupBy(USER_ID_COL).agg(*channel_count_exprs(channels))


def level_counts(log: DataFrame) -> DataFrame:
    """Count events by user, label level and code, regardless of the code's parent levels."""
    codes = F.slice(split(EVENT_LABEL_COL, SEPARATOR), 1, len(LEVELS))
    return (
        log.select(USER_ID_COL, posexplode(codes).alias("position", "code"))
        .groupBy(USER_ID_COL, (col("position") + 1).alias("level_no"), "code")
        .agg(count("*").alias("events"))
    )


def time_bucket_counts(
    log: DataFrame, grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count events by user and calendar bucket for several time grains in a single scan.

    ``grains`` maps each grain name to the calendar parts that define its buckets. Parts that a
    grain does not use are null.
    """
    parts = [
        part
        for part in CALENDAR_PARTS
        if any(part in grain_parts for grain_parts in grains.values())
    ]
    buckets = (
        struct(
            lit(grain).alias("grain"),
            *(when(lit(part in grain_parts), col(part)).alias(part) for part in parts),
        )
        for grain, grain_parts in grains.items()
    )
    return (
        with_calendar_parts(filter_timestamped_events(log), parts)
        .select(USER_ID_COL, inline(array(*buckets)))
        .groupBy(USER_ID_COL, "grain", *parts)
        .agg(count("*").alias("events"))
    )


def activity_stats(log: DataFrame, *parts: str) -> DataFrame:
    """Summarize each user's event counts across non-empty calendar buckets.

    Output columns are named after the last of ``parts``.
    """
    counts_df = time_bucket_counts(log, {parts[-1]: parts})
    return counts_df.groupBy(USER_ID_COL).agg(*summarize("events", parts[-1]))


def hourly_activity(log: DataFrame) -> DataFrame:
    """Count events by user and timestamp truncated to the hour."""
    by_hour = filter_timestamped_events(log).groupBy(
        USER_ID_COL, hour_start(EVENT_TIME_COL).alias("hour_start")
    )
    return by_hour.agg(count("*").alias("events"))
