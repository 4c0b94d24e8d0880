"""Verify that incremental, streaming and staged jobs return the same result after a restart."""

import os
from contextlib import contextmanager
from dataclasses import replace

import pytest
from inclina.plans import live, live_sql
from inclina.sources import files
from inclina.sources.store import Output
from inclina.streaming import streams
from tests.awkward_inputs import RAW_FILES, EVENTS, write_inputs
from tests.support import assert_same_table, run_sql


@contextmanager
def stopped_before_commit(table: str, write_no: int):
    """Inject a failure between a job's n-th write to a table and the commit of that write."""
    create_marker = files.create_marker
    commit_paths = []

    def create_marker_or_fail(spark, path):
        if f"/{table}/_commits/" in path:
            commit_paths.append(path)
            if len(commit_paths) == write_no:
                raise OSError("stopped for the test")
        create_marker(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(files, "create_marker", create_marker_or_fail)
        yield


def list_commit_files(output_dir):
    return sorted(output_dir.rglob("_commits/[0-9]*"))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (live.log_features_refresh, "log_features", live_sql.LOG_FEATURES_REFRESH),
        (live.stream_feature_table, "active_minutes", live_sql.STREAM_FEATURE_TABLE),
        (live.stream_user_activity, "user_activity", live_sql.STREAM_USER_ACTIVITY),
        (live.stream_gap_stats, "gap_stats", live_sql.STREAM_GAP_STATS),
        (
            live.stream_hourly_activity,
            "hourly_activity",
            live_sql.STREAM_HOURLY_ACTIVITY,
        ),
        (live.stream_log_ingest, "event_log", live_sql.STREAM_LOG_INGEST),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_processes_rows_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, job, table, sql
):
    with stopped_before_commit(table, write_no=2):
        job(spark, awkward_dir, str(tmp_path))
    expected = run_sql(sql, awkward_dir)
    assert_same_table(job(spark, awkward_dir, str(tmp_path)).toArrow(), expected)
    commits_before_rerun = list_commit_files(tmp_path)
    assert_same_table(job(spark, awkward_dir, str(tmp_path)).toArrow(), expected)
    assert list_commit_files(tmp_path) == commits_before_rerun


def test_replaying_committed_batch_is_idempotent(spark, awkward_dir, tmp_path):
    create_marker = files.create_marker

    def commit_then_fail(spark, path):
        create_marker(spark, path)
        raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(files, "create_marker", commit_then_fail)
        live.stream_hourly_activity(spark, awkward_dir, str(tmp_path))
    resumed_df = live.stream_hourly_activity(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        resumed_df.toArrow(), run_sql(live_sql.STREAM_HOURLY_ACTIVITY, awkward_dir)
    )


def test_micro_batch_writes_only_updated_users(spark, tmp_path):
    write_inputs(tmp_path / "landing" / "first", train_log=EVENTS)
    events_df = streams.read_parquet_stream(spark, str(tmp_path / "landing"))
    job = streams.keep_user_activity(events_df, Output(spark, str(tmp_path / "out")))
    job.catch_up()
    write_inputs(tmp_path / "landing" / "second", train_log=EVENTS[:1])
    job.catch_up()
    assert spark.read.parquet(job.table.folders()[-1]).collect() == [
        (1, 5, 3, 3, 3, 1, 1)
    ]


def test_ingests_new_text_files_regardless_of_modification_time(
    spark, awkward_dir, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    for name, mtime in (("b.csv", 1_700_000_000), ("a.csv", 1_000_000_000)):
        (landing_dir / name).write_bytes(
            "\n".join(RAW_FILES["log_lines"][name]).encode()
        )
        os.utime(landing_dir / name, (mtime, mtime))
        log_df = live.stream_log_ingest(
            spark, awkward_dir, output_dir, landing=str(landing_dir)
        )
    assert_same_table(
        log_df.toArrow(), run_sql(live_sql.STREAM_LOG_INGEST, awkward_dir)
    )


def test_streaming_scores_match_batch_scores_after_restart(spark, medium_dir, tmp_path):
    with stopped_before_commit("live_scores", write_no=3):
        live.stream_scores(spark, medium_dir, str(tmp_path))
    scores = live.stream_scores(spark, medium_dir, str(tmp_path)).toArrow()
    assert (
        scores["target"].equals(scores["batch_target"])
        and len(scores["target"].unique()) > 100
    )
    sql = """SELECT usrid, count(l.usrid) AS evt_lbl_len, count(DISTINCT evt_lbl) evt_lbl_set_len
                FROM test_agg LEFT JOIN test_log l USING (usrid) GROUP BY usrid"""
    assert_same_table(scores.select([0, 1, 2]), run_sql(sql, medium_dir))
