"""Compute the 37 per-user behavioural features from the event log.

Raw events are never shuffled. Each scan task first pre-aggregates them into two summaries:

* *label counts*: total and per-channel event counts, per user and event label;
* *active minutes*: the event count and a bitmask of active seconds, per user and clock minute.

All features, including inter-event gaps, are derived exactly from these summaries. Only active
minutes are sorted per user, and a user has at most 1,440 of them a day regardless of event volume.
Summaries from different batches merge by sum and bitwise OR, so the incremental and streaming jobs
share this code and accept arbitrarily late events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    floor,
    lead,
    posexplode,
    split,
    struct,
    when,
)

from inclina.functions.clock import epoch_seconds
from inclina.functions.event_labels import SEPARATOR
from inclina.functions.statistics import summarize
from inclina.operators.events import (
    channel_count_exprs,
    time_bucket_counts,
    filter_timestamped_events,
)
from inclina.operators.population import join_user_tables
from inclina.schema import (
    CHANNELS,
    GAP_FEATURES,
    EVENT_LABEL_COL,
    LEVELS,
    LOG_FEATURES,
    TEXT_FEATURES,
    EVENT_TIME_COL,
    USER_ID_COL,
)

CALENDAR_GRAINS = ("day", "hour", "minute")

_EVENT_TOTALS = ("events", *CHANNELS)
_GAP_MOMENTS = {
    "events": "sum",
    "gap_sum": "sum",
    "gap_squares": "sum",
    "gap_min": "min",
    "gap_max": "max",
}
# Gaps are whole seconds, so their sums are exact and the standard deviation needs no running mean.
_GAP_FEATURES = (
    "try_divide(gap_sum, events - 1) AS next_time_mean",
    """sqrt(try_divide(greatest((events - 1) * gap_squares - gap_sum * gap_sum, 0),
                       (events - 1D) * (events - 2))) AS next_time_std""",
    "gap_min AS next_time_min",
    "gap_max AS next_time_max",
)


def user_log_features(log: DataFrame) -> DataFrame:
    """Compute all 37 features, returning one row per user with events."""
    return features_from_summaries(label_counts(log), active_minutes(log))


def features_from_summaries(labels: DataFrame, minutes: DataFrame) -> DataFrame:
    """Compute all 37 features from pre-aggregated label counts and active minutes."""
    joined = join_user_tables(label_features(labels), time_features(minutes))
    return joined.select(USER_ID_COL, *LOG_FEATURES)


def label_counts(log: DataFrame) -> DataFrame:
    """Count total and per-channel events by user and label, including the null label."""
    return log.groupBy(USER_ID_COL, EVENT_LABEL_COL).agg(
        count("*").alias("events"), *channel_count_exprs()
    )


def merge_label_counts(stacked: DataFrame) -> DataFrame:
    """Merge the unioned label counts of multiple batches."""
    return stacked.groupBy(USER_ID_COL, EVENT_LABEL_COL).agg(
        *_sum_exprs(*_EVENT_TOTALS)
    )


def active_minutes(log: DataFrame) -> DataFrame:
    """Aggregate events by user and epoch minute into a count and a bitmask of active seconds."""
    return (
        filter_timestamped_events(log)
        .select(USER_ID_COL, epoch_seconds(EVENT_TIME_COL).alias("second"))
        .groupBy(USER_ID_COL, floor(col("second") / 60).alias("epoch_minute"))
        .agg(
            count("*").alias("events"),
            bit_or(expr("shiftleft(1L, int(pmod(second, 60)))")).alias("seconds"),
        )
    )


def merge_active_minutes(stacked: DataFrame) -> DataFrame:
    """Merge the unioned active minutes of multiple batches."""
    by_minute = stacked.groupBy(USER_ID_COL, "epoch_minute")
    return by_minute.agg(*_sum_exprs("events"), bit_or("seconds").alias("seconds"))


def activity_counts(labels: DataFrame) -> DataFrame:
    """Count each user's events, distinct labels, top-label events and events per channel."""
    return labels.groupBy(USER_ID_COL).agg(
        F.sum("events").alias("evt_lbl_len"),
        *_label_stats_exprs(),
        *_sum_exprs(*CHANNELS),
    )


def label_features(labels: DataFrame) -> DataFrame:
    """Compute :func:`activity_counts` plus each level's code frequency statistics and top code.

    Every label has exactly one level-1 code (null for the null label). User totals are stored only
    on those rows, so the far more numerous rows of deeper levels shuffle a single count. Even a
    single user's labels are distributed across tasks.
    """
    label_parts = F.slice(split(EVENT_LABEL_COL, SEPARATOR), 1, len(LEVELS))
    codes = coalesce(label_parts, array(col(EVENT_LABEL_COL)))
    totals = {
        "evt_lbl_set_len": ("sum", f"bigint({EVENT_LABEL_COL} IS NOT NULL)"),
        "max_accur": ("max", f"if({EVENT_LABEL_COL} IS NULL, 0, events)"),
        **{name: ("sum", name) for name in CHANNELS},
    }
    total_exprs = (
        expr(f"{agg}(if(level = 1, {x}, NULL)) AS {n}")
        for n, (agg, x) in totals.items()
    )
    per_code = (
        labels.select("*", posexplode(codes).alias("place", "code"))
        .withColumn("level", col("place") + 1)
        .groupBy(USER_ID_COL, "level", "code")
        .agg(*_sum_exprs("events"), *total_exprs)
    )
    features = [expr("sum(if(level = 1, events, NULL)) AS evt_lbl_len")]
    features += [expr(f"{agg}({name}) AS {name}") for name, (agg, _) in totals.items()]
    for level, top_code_col in zip(LEVELS, TEXT_FEATURES):
        level_filter = f"level = {level} AND code IS NOT NULL"
        features += summarize(
            f"if({level_filter}, events, NULL)", f"{EVENT_LABEL_COL}_{level}"
        )
        top_code_expr = f"min(if({level_filter}, struct(-events, code), NULL)).code"
        features.append(expr(f"{top_code_expr} AS {top_code_col}"))
    return per_code.groupBy(USER_ID_COL).agg(*features)


def gap_stats(minutes: DataFrame) -> DataFrame:
    """Compute each user's inter-event gap count and gap statistics in seconds."""
    moments = _with_gap_moments(minutes).groupBy(USER_ID_COL).agg(*_gap_agg_exprs())
    return moments.selectExpr(USER_ID_COL, "events - 1 AS gaps", *_GAP_FEATURES)


def time_features(minutes: DataFrame) -> DataFrame:
    """Compute statistics of inter-event gaps and of event counts per day, hour and minute.

    Day buckets are keyed by day of month, so months are pooled. Hour buckets are keyed by day of
    month and hour. Minute buckets are keyed by minute of hour, pooled over all days and hours.
    Empty buckets are excluded.
    """
    day = "dayofmonth(date_from_unix_date(int(floor(epoch_minute / 1440))))"
    hour = f"{day} * 24 + pmod(floor(epoch_minute / 60), 24)"
    minute = "pmod(epoch_minute, 60)"
    calendar_stats = (
        statistic
        for grain_idx, grain in enumerate(CALENDAR_GRAINS)
        for statistic in summarize(f"if(grain = {grain_idx}, events, NULL)", grain)
    )
    return (
        _with_gap_moments(minutes)
        .selectExpr(
            "*", f"posexplode(array({day}, {hour}, {minute})) AS (grain, bucket)"
        )
        .groupBy(USER_ID_COL, "grain", "bucket")
        .agg(*_gap_agg_exprs())
        .groupBy(USER_ID_COL)
        .agg(*_gap_agg_exprs(where="grain = 0"), *calendar_stats)
        .selectExpr("*", *_GAP_FEATURES)
        .drop(*_GAP_MOMENTS)
    )


def bucket_features(log: DataFrame) -> DataFrame:
    """Compute per-user counts, gap statistics and arrays of active days, hours of day and minutes.

    The ``days``, ``hours`` and ``minutes`` arrays hold at most 31, 24 and 60 structs such as
    ``(day, day_count)``.
    """

    def collect_buckets(grain: str) -> Column:
        bucket = struct(grain, col("events").alias(f"{grain}_count"))
        return collect_list(when(col("grain") == grain, bucket)).alias(f"{grain}s")

    counts = time_bucket_counts(log, {grain: [grain] for grain in CALENDAR_GRAINS})
    bucket_lists = counts.groupBy(USER_ID_COL).agg(
        *map(collect_buckets, CALENDAR_GRAINS)
    )
    feature_dfs = (
        activity_counts(label_counts(log)),
        gap_stats(active_minutes(log)),
        bucket_lists,
    )
    scalar_cols = (
        "evt_lbl_len",
        "evt_lbl_set_len",
        "max_accur",
        *GAP_FEATURES,
        *CHANNELS,
    )
    return join_user_tables(*feature_dfs).select(
        USER_ID_COL, *scalar_cols, *bucket_lists.columns[1:]
    )


def _sum_exprs(*names: str) -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in names]


def _label_stats_exprs() -> list[Column]:
    return [
        expr(f"count({EVENT_LABEL_COL}) AS evt_lbl_set_len"),
        expr(f"max(if({EVENT_LABEL_COL} IS NULL, 0, events)) AS max_accur"),
    ]


def _with_gap_moments(minutes: DataFrame) -> DataFrame:
    """Add the sum, sum of squares, minimum and maximum of the gaps starting in each active minute.

    In binary, the bitmask runs from the minute's last active second down to second 0, so runs of
    zeros between set bits are the idle seconds between events. Events in the same second produce
    zero-length gaps, all represented by a single 0. The last gap ends in the next active minute.
    """
    first_second = "epoch_minute * 60 + bit_count(seconds ^ (seconds - 1)) - 1"
    last_second = "epoch_minute * 60 + length(bin(seconds)) - 1"
    idle_runs = "slice(split(bin(seconds), '1'), 2, bit_count(seconds) - 1)"
    gaps = f"""concat(
        transform({idle_runs}, idle -> length(idle) + 1D),
        array_compact(array(if(events > bit_count(seconds), 0D, NULL), next_first - ({last_second}))))"""
    user_window = Window.partitionBy(USER_ID_COL).orderBy("epoch_minute")
    return (
        minutes.withColumn("next_first", lead(expr(first_second)).over(user_window))
        .selectExpr(USER_ID_COL, "epoch_minute", "events", f"{gaps} AS gaps")
        .selectExpr(
            "* EXCEPT (gaps)",
            "aggregate(gaps, 0D, (total, gap) -> total + gap) AS gap_sum",
            "aggregate(gaps, 0D, (total, gap) -> total + gap * gap) AS gap_squares",
            "array_min(gaps) AS gap_min",
            "array_max(gaps) AS gap_max",
        )
    )


def _gap_agg_exprs(where: str = "true") -> list[Column]:
    return [
        expr(f"{agg}(if({where}, {name}, NULL)) AS {name}")
        for name, agg in _GAP_MOMENTS.items()
    ]
