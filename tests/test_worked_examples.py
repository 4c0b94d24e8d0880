"""Tests that run jobs on small synthetic datasets and compare with hand-computed results."""

import math

import pytest

from inclina.plans import exploration, ingestion, preparation, selection
from inclina.sources.store import Output
from tests.awkward_inputs import RAW_FILES, NAN, at, write_inputs


def profile(user_id, *values):
    return (user_id, *values, *[0.0] * (30 - len(values)))


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the sample input tables and return their directory.

    User 1 has two identical events, user 2 has one, and user 3 has neither events nor a profile.
    """
    return write_inputs(
        tmp_path_factory.mktemp("worked"),
        train_flg=[(1, 1), (2, 0), (3, 0)],
        train_agg=[profile(1, -0.25), profile(2, 1e-7, NAN), profile(4)],
        train_log=[
            (1, "a-b", at("2023-03-02 10:00:00"), 0),
            (1, "a-b", at("2023-03-02 10:00:00"), 0),
            (2, "A-b", at("2023-03-04 05:00:00"), None),
        ],
        test_agg=[profile(2, -0.25), profile(9, 8.0)],
        test_log=[(9, "z", None, 1)],
    )


def test_input_audit(spark, folder):
    rows = {row[0]: row[1:] for row in exploration.input_audit(spark, folder).collect()}
    # Counts, in order: rows, columns, users, duplicate rows, incomplete rows, users without a
    # profile, users without events, users without a label, and users in both train and test.
    assert rows == {
        "train_flg": (3, 2, 3, 0, 0, 1, 1, 0, 1),
        "train_agg": (3, 31, 3, 0, 1, 0, 1, 1, 1),
        "train_log": (3, 4, 2, 1, 1, 0, 0, 0, 1),
        "test_agg": (2, 31, 2, 0, 0, 0, 1, None, 1),
        "test_log": (1, 4, 1, 0, 1, 0, 0, None, 0),
    }


def test_train_test_drift(spark, folder):
    rows = {
        row[0]: row[1:] for row in exploration.train_test_drift(spark, folder).collect()
    }
    assert len(rows) == 64 and rows["v2"] == (2 / 3, 0, 0, 0, 0)
    assert rows["evt_lbl_len"] == pytest.approx((1 / 3, 1 / 2, 1, 1 / 2, 1 / 3))
    assert rows["v1"][-1] == 1 / 2


def test_bucketed_feature_correlation(spark, folder):
    rows = exploration.bucketed_feature_correlation(spark, folder).collect()
    label_correlations = {
        row.col_b: row.correlation for row in rows if row.col_a == "flag"
    }
    # One row per user: flags 1, 0, 0; events 2, 1, 0; days 2, 4, 0; app events 2, 0, 0.
    expected = {"evt_lbl_len": math.sqrt(3) / 2, "day": 0, "app": 1, "minute": None}
    assert {name: label_correlations[name] for name in expected} == pytest.approx(
        expected
    )


def test_sparse_record_vectors(spark, folder, tmp_path):
    vectors_df = preparation.sparse_record_vectors(spark, folder, str(tmp_path))
    row = vectors_df.where("side = 'test' AND usrid = 2").first()
    vocab = dict(Output(spark, str(tmp_path)).table("vocabulary").read().collect())
    # 71 dimensions: 64 numeric features, 4 modules (0, A, a, z), 2 pages (0, b) and 1 action (0).
    assert row.dimension == 71 and sorted(vocab, key=vocab.get) == sorted(vocab)
    names = [*(f"evt_lbl_{level}_max_accur=0" for level in (1, 2, 3)), "v1"]
    assert (row.slots, row.entries) == (
        [vocab[name] for name in names],
        [1, 1, 1, -0.25],
    )


def test_named_indicators(spark, folder):
    encode_columns = ["v1", "evt_lbl_len", "evt_lbl_1_max_accur"]
    rows = preparation.named_indicator_table(
        spark, folder, encode=encode_columns
    ).collect()
    assert {row[2:4] for row in rows} == {(9, 64)}
    assert {row[:2]: row.active for row in rows} == {
        ("train", 1): ["evt_lbl_1_max_accur_a", "evt_lbl_len_2", "v1_-0.25"],
        ("train", 2): ["evt_lbl_1_max_accur_A", "evt_lbl_len_1", "v1_0.0000001"],
        ("train", 3): ["evt_lbl_1_max_accur_0", "evt_lbl_len_0", "v1_0.0"],
        ("test", 2): ["evt_lbl_1_max_accur_0", "evt_lbl_len_0", "v1_-0.25"],
        ("test", 9): ["evt_lbl_len_1"],
    }


def test_named_indicators_default_to_categorical_columns(spark, medium_dir, tmp_path):
    categorical_pdf = (
        exploration.categorical_columns(spark, medium_dir)
        .where("at_most_ten")
        .toPandas()
    )
    result_pdf = preparation.named_indicator_table(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    column_counts = [categorical_pdf.distinct_values.sum(), 67 - len(categorical_pdf)]
    assert set(zip(result_pdf.indicator_columns, result_pdf.plain_columns)) == {
        tuple(column_counts)
    }
    assert set(result_pdf[result_pdf.side == "train"].active.map(len)) == {
        len(categorical_pdf)
    }
    train_df, test_df = (
        Output(spark, str(tmp_path)).table(f"{s}_indicators").read()
        for s in ("train", "test")
    )
    assert train_df.drop("flag").columns == test_df.columns and len(
        test_df.columns
    ) == 1 + sum(column_counts)


def test_ingest_profiles(spark, awkward_dir):
    rows = sorted(ingestion.ingest_profiles(spark, awkward_dir).collect())
    first_file_statuses = ["ok", *["superseded"] * 5, "ok", *["number"] * 8]
    assert [row.status for row in rows] == [
        *first_file_statuses,
        "ok",
        "fields",
        "header",
    ]
    valid_rows = [(row.usrid, row.v1, row.v30) for row in rows if row.status == "ok"]
    assert valid_rows == [(1, 1.5, 7), (2, -100, 7), (777, None, 7)]


def test_infer_file_schemas(spark, tmp_path):
    lines = [
        "ID\tX\tNOTE\tNONE\r",
        "1\t2\t3\tNA",
        "-4\t5e-1\t1,5\t",
        "too\tshort",
        "6\tNaN\t\t",
    ]
    numbered_lines = [
        ("f.csv", line_number, line) for line_number, line in enumerate(lines, 1)
    ]
    input_dir = write_inputs(
        tmp_path, log_lines=[], agg_lines=numbered_lines, flg_lines=[]
    )
    assert sorted(
        row[-5:] for row in ingestion.infer_file_schemas(spark, input_dir).collect()
    ) == [
        (1, "ID", "bigint", 3, 0),
        (2, "X", "double", 2, 1),
        (3, "NOTE", "string", 2, 1),
        (4, "NONE", "string", 0, 3),
    ]


def test_prune_matrix_file_handles_malformed_input(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "\n".join(RAW_FILES["corr_lines"]["a.csv"]).encode()
    )
    output = Output(spark, str(tmp_path / "out"))
    result_df = selection.prune_matrix_file(
        spark, str(tmp_path / "a.csv"), output.folder
    )
    assert sorted(result_df.collect()) == [
        ("a.csv", "V1_EVT_LBL_len", 0.9, None, None, True, False, True),
        ("a.csv", "V1_V2_plus", 0.85, -0.9, 0.1, False, True, True),
        ("a.csv", "V2_V1_sub_mul", None, 0.86, None, True, False, True),
    ]
    assert output.table("crosses_dropped").read().collect() == [("a.csv", 3)]
