"""Test column helpers, feature crosses and joins between per-user tables."""

import pytest

from inclina.operators import columns, population
from inclina.operators.crosses import (
    FeatureCross,
    build_feature_array,
    unpivot_features,
    pairwise_crosses,
    parse_cross,
    with_crosses,
)
from inclina.operators.encoding import OneHot
from inclina.operators.ordering import get_top_n_rows
from inclina.operators.profiling import column_cardinality, table_shape


@pytest.fixture(scope="module")
def users(spark):
    rows = [
        (1, 1, 1.0, 2.0, "38"),
        (2, 0, 3.0, None, None),
        (3, -1, float("nan"), 0.5, "x"),
    ]
    return spark.createDataFrame(
        rows, "usrid long, flag int, v1 double, v2 double, code string"
    )


def test_column_and_row_selection(users):
    assert columns.select_by_pattern(users, r"v\d+").columns == ["v1", "v2"]
    assert columns.select_columns_from(users, "v2", keep=["flag"]).columns == [
        "flag",
        "v2",
        "code",
    ]
    assert table_shape(columns.drop_features(users, ["v1"])) == (3, 4)
    assert [row.usrid for row in get_top_n_rows(users, 2, ["flag"]).collect()] == [3, 2]


def test_dropping_an_unknown_column_fails(users):
    with pytest.raises(ValueError, match="v99"):
        columns.drop_features(users, ["v1", "v99"])


def test_fills_missing_values_and_assembles_features(users):
    filled_df = columns.fill_missing(users)
    assert [row[2:] for row in filled_df.collect()] == [
        (1, 2, "38"),
        (3, 0, "0"),
        (0, 0.5, "x"),
    ]
    assembled_df = columns.assemble_features(filled_df)
    assert assembled_df.columns == ["usrid", "flag", "features"]
    wide_df = columns.array_to_columns(assembled_df, "features", ["a", "b", "c"])
    assert wide_df.select("a", "b", "c").collect() == [
        (1, 2, 38),
        (3, 0, 0),
        (0, 0.5, 0),
    ]


def test_cardinality_counts_null_as_distinct_value(users):
    assert dict(column_cardinality(users, ["v2", "code"]).collect()) == {
        "v2": 3,
        "code": 3,
    }


def test_one_hot_encodes_unseen_and_missing_values_as_zero(users):
    one_hot = OneHot.fit(users.filter("usrid = 1"), ["v2"])
    encoded_df = one_hot.as_columns(users.select("usrid", "v2"))
    assert encoded_df.columns == ["usrid", "v2_2.0"] and encoded_df.collect() == [
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_feature_crosses_match_in_wide_array_and_long_formats(users):
    crosses = pairwise_crosses(["v1", "v2"])
    user_df = users.filter("usrid = 1")
    wide_df = with_crosses(user_df, crosses)
    assert wide_df.columns[-3:] == ["v1_v2_plus", "v1_v2_sub", "v1_v2_mul"]
    assert (
        list(wide_df.first()[-3:])
        == user_df.select(build_feature_array(crosses)).first()[0]
        == [3, -1, 2]
    )
    assert [
        row.value for row in sorted(unpivot_features(user_df, crosses).collect())
    ] == [3, -1, 2]


def test_parses_source_columns_from_cross_names():
    assert parse_cross("V2_V10_sub") == FeatureCross("V2_V10_sub", "V2", "V10", "sub")
    assert parse_cross("v9_v10") == FeatureCross("v9_v10", "v9", "v10", "mul")
    assert not any(map(parse_cross, ["v9", "evt_lbl_len", "v1_v2_div"]))


def test_profile_and_label_joins_are_left_joins(spark, users):
    profiles = users.select("usrid", "v1")
    labels = spark.createDataFrame([(1, 1), (9, 0)], "usrid long, flag int")
    labelled_df = population.join_profiles(labels, profiles)
    assert sorted(labelled_df.collect()) == [(1, 1, 1), (9, 0, None)]
    user_labels_df = population.join_labels(profiles, labels).select("usrid", "flag")
    assert dict(user_labels_df.collect()) == {1: 1, 2: None, 3: None}


def test_splits_labelled_and_unlabelled_users(users):
    assert [df.count() for df in population.split_labelled(users)] == [2, 1]
