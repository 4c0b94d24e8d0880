"""Tests for the physical plan properties that determine how jobs scale."""

import re

import pytest

from inclina.operators.joins import salted_join
from inclina.plans import event_log, exploration
from inclina.plans.datasets import load_training_features
from tests.support import physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_log_is_scanned_twice_with_column_pruning_and_partial_aggregation(
    spark, small_dir
):
    lines = physical_plan(load_training_features(spark, small_dir)).splitlines()
    scan_indices = [
        i for i, line in enumerate(lines) if re.search("FileScan.*(lbl|tim)#", line)
    ]
    assert sorted(lines[i].partition("ReadSchema: ")[2] for i in scan_indices) == [
        "struct<usrid:bigint,evt_lbl:string,tch_typ:int>",
        "struct<usrid:bigint,occ_tim:timestamp_ntz>",
    ]
    for i in scan_indices:
        downstream = (
            line for line in lines[i::-1] if "Exchange" in line or "Aggregate" in line
        )
        assert re.search(r"HashAggregate.*partial_count", next(downstream))
    # Five shuffles for the log features and one each for labels and profiles; the joins add none.
    assert sum("Exchange" in line for line in lines) == 7


def test_planning_log_features_triggers_no_spark_jobs(spark, small_dir):
    spark.sparkContext.setJobGroup("planning", "")
    try:
        physical_plan(event_log.user_log_features(spark, small_dir))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")


def test_event_gaps_shuffle_raw_events_once(spark, small_dir):
    lines = physical_plan(event_log.next_event_gaps(spark, small_dir)).splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "Exchange" in line
    ]
    assert ["Aggregate" in child for child in shuffle_inputs] == [False, True, True]


def test_pairwise_correlations_do_not_explode_pairs_per_user(spark, small_dir):
    plan = physical_plan(exploration.feature_correlation_matrix(spark, small_dir))
    downstream_plan = plan[plan.index("HashAggregate") : plan.index("MapInArrow")]
    assert "Generate" not in downstream_plan and not re.search(
        "SinglePartition|Cartesian", plan
    )


def test_user_lookup_uses_predicate_pushdown(spark, small_dir):
    assert (
        physical_plan(event_log.user_lookup(spark, small_dir)).count(
            "EqualTo(usrid,10002)"
        )
        == 2
    )


def test_class_preview_applies_limit_before_shuffle(spark, small_dir):
    plan = physical_plan(exploration.class_preview(spark, small_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.usefixtures("like_a_cluster")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(9000).selectExpr("id", "if(id < 8000, 0, id) AS key")
    joined_df = salted_join(
        df, spark.range(8500).selectExpr("id AS key", "-id AS value"), "key"
    )
    counts = (
        joined_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(size for _, size in counts) == 8500
        and max(size for _, size in counts) < 4000
    )
