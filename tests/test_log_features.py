"""Tests for per-user features and row-level views of the event log."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from inclina.operators import events, log_features
from inclina.operators.population import join_user_tables
from inclina.plans import event_log
from inclina.schema import EVENT_COLUMNS, EVENT_SCHEMA, LOG_FEATURES, summary_names
from inclina.sources.inputs import read_input
from tests.awkward_inputs import EVENTS, write_inputs
from tests.support import assert_same_rows, physical_plan, collect_plan_metric, run_sql

START = datetime(2023, 3, 1)


@pytest.fixture(scope="module")
def log(spark, awkward_dir):
    return read_input(spark, awkward_dir, "train_log")


@pytest.fixture(scope="module")
def skewed_events():
    """Return events skewed towards one user, with many duplicates of a single row."""
    hot_key_events = [
        (7, f"1-1-{i % 5}", START + timedelta(0, i * 37), 0) for i in range(1500)
    ]
    return [
        *EVENTS,
        *hot_key_events,
        *[(7, "1-1-1", START + timedelta(0, 370), 1)] * 1500,
    ]


def test_features_match_hand_computed_values(log):
    features_df = log_features.user_log_features(log)
    assert features_df.columns == ["usrid", *LOG_FEATURES] and len(LOG_FEATURES) == 37
    users = {row.usrid: row for row in features_df.collect()}

    def get_stats(user_id, prefix):
        return [users[user_id][name] for name in summary_names(prefix)]

    assert (users[1].evt_lbl_len, users[1].evt_lbl_set_len, users[1].max_accur) == (
        4,
        3,
        2,
    )
    assert users[1].evt_lbl_1_max_accur == "10"
    assert get_stats(1, "next_time") == pytest.approx([28830, 46825.387345, 30, 82860])
    assert get_stats(1, "hour") == pytest.approx([4 / 3, 3**-0.5, 1, 2])
    assert get_stats(1, "minute") == pytest.approx([2, 2**0.5, 1, 3])
    assert get_stats(2, "next_time") == [None] * 4
    assert get_stats(3, "day") == [3, None, 3, 3]
    assert (users[3].app, users[3].web, users[3].h5) == (0, 0, 2)
    assert (users[4].evt_lbl_len, users[4].evt_lbl_set_len, users[4].max_accur) == (
        2,
        0,
        0,
    )
    assert get_stats(4, "evt_lbl_1") == get_stats(4, "day") == [None] * 4
    assert get_stats(10002, "next_time") == [1, 0, 1, 1]


def test_fused_features_match_individual_operators(log):
    expected_df = join_user_tables(
        events.event_counts(log),
        events.top_frequency(log, col("evt_lbl")),
        events.channel_counts(log),
        events.activity_stats(log, "day"),
        events.activity_stats(log, "day", "hour"),
        events.activity_stats(log, "minute"),
    )
    assert_same_rows(
        log_features.user_log_features(log).select(expected_df.columns), expected_df
    )


def test_high_cardinality_path_partitions_by_user_level_and_code(log):
    summaries = log_features.label_counts(log), log_features.active_minutes(log)
    features_df = log_features.features_from_summaries(*summaries)
    assert re.search(
        r"hashpartitioning\(usrid#\w+, level#\w+, code#", physical_plan(features_df)
    )
    assert_same_rows(features_df, log_features.user_log_features(log))


def test_totals_add_no_records_to_label_code_shuffle(spark):
    log = spark.range(100).selectExpr(
        "id % 100 AS usrid", "'1-2-3' AS evt_lbl", "0 AS tch_typ"
    )
    features_df = log_features.label_features(log_features.label_counts(log))
    assert max(collect_plan_metric(features_df, "shuffleRecordsWritten")) == 300


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-130, 130), min_size=3, max_size=40),
        min_size=8,
        max_size=12,
    )
)
def test_gap_stats_are_correct_after_merging_batches(spark, seconds_by_user):
    epoch = datetime(1970, 1, 1)
    rows = [
        (user_id, None, epoch + timedelta(0, second), i % 2)
        for user_id, seconds in enumerate(seconds_by_user)
        for i, second in enumerate(seconds)
    ]
    log = spark.createDataFrame(rows, EVENT_SCHEMA)
    batch1, batch2 = (
        log_features.active_minutes(log.where(f"tch_typ = {b}")) for b in (0, 1)
    )
    actual = log_features.gap_stats(
        log_features.merge_active_minutes(batch1.union(batch2))
    ).collect()
    assert len(actual) == len(seconds_by_user)
    for user_id, *stats in actual:
        gaps = np.diff(sorted(seconds_by_user[user_id]))
        expected = [len(gaps), gaps.mean(), gaps.std(ddof=1), gaps.min(), gaps.max()]
        assert stats == pytest.approx(expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_next_event_gaps_span_hour_boundaries(spark, skewed_events):
    rows = events.with_next_event_gap(
        spark.createDataFrame(skewed_events, EVENT_SCHEMA)
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(skewed_events)

    times_by_user = defaultdict(list)
    expected = Counter()
    for user_id, _, event_time, _ in skewed_events:
        if event_time:
            times_by_user[user_id].append(event_time)
        else:
            expected[user_id, None, None] += 1
    for user_id, times in times_by_user.items():
        expected.update(
            (user_id, a, (b - a).total_seconds()) for a, b in pairwise(sorted(times))
        )
        expected[user_id, max(times), None] += 1
    assert Counter((row.usrid, row.occ_tim, row.next_time) for row in rows) == expected


def test_gaps_sum_to_time_span_per_user(spark, small_dir):
    gaps_by_user = (
        event_log.next_event_gaps(spark, small_dir).toPandas().groupby("usrid")
    )
    spans = (
        (gaps_by_user.occ_tim.max() - gaps_by_user.occ_tim.min())
        .dt.total_seconds()
        .fillna(0)
    )
    assert gaps_by_user.next_time.sum().tolist() == spans.tolist()


@pytest.mark.usefixtures("like_a_cluster")
def test_sort_distributes_duplicate_events_across_partitions(spark, skewed_events):
    sorted_df = events.sort_events(
        spark.createDataFrame(skewed_events, EVENT_SCHEMA).repartition(8)
    )
    partition_sizes = Counter(
        pid for pid, in sorted_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < len(skewed_events) / 4


@pytest.mark.usefixtures("like_a_cluster")
def test_sorted_log_is_numbered_and_written_in_order(spark, skewed_events, tmp_path):
    input_dir = write_inputs(tmp_path / "in", train_log=skewed_events[::-1])
    rows = sorted(
        event_log.sorted_event_log(spark, input_dir, str(tmp_path / "out")).collect()
    )
    expected = sorted(
        skewed_events, key=lambda event: (event[0], event[2] or datetime.max)
    )
    assert [row.row_no for row in rows] == list(range(1, len(expected) + 1))
    assert [(row.usrid, row.occ_tim) for row in rows] == [
        (e[0], e[2]) for e in expected
    ]
    assert Counter(row[1:] for row in rows) == Counter(skewed_events)

    part_files = sorted((tmp_path / "out").rglob("part-*.parquet"))
    written = [
        row for path in part_files for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert len(part_files) > 1
    assert [tuple(map(row.get, EVENT_COLUMNS)) for row in written] == [
        row[1:] for row in rows
    ]


def test_approx_distinct_labels_are_within_tolerance(spark, tmp_path):
    hot_rows = [(8, f"1-2-{i}", None, 0) for i in range(30_000)]
    empty_label = (9, "", None, 0)
    input_dir = write_inputs(
        tmp_path, train_log=[*EVENTS, *hot_rows], test_log=[empty_label, *hot_rows]
    )
    expected = run_sql(
        """SELECT usrid, count(*) AS events, count(DISTINCT evt_lbl) AS labels
           FROM (FROM train_log UNION ALL FROM test_log) GROUP BY 1 ORDER BY 1""",
        input_dir,
    )
    estimates = (
        event_log.approx_distinct_labels(spark, input_dir).toArrow().sort_by("usrid")
    )
    assert estimates["evt_lbl_len"].equals(expected["events"])
    np.testing.assert_allclose(
        estimates["distinct_estimate"], expected["labels"], rtol=0.03
    )


def test_user_lookup_is_empty_for_unknown_user(spark, awkward_dir):
    assert event_log.user_lookup(spark, awkward_dir, user=-1).isEmpty()
