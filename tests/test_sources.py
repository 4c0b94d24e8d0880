"""Tests for table storage, text inputs, quarantine tables, score files and matrix files."""

from datetime import datetime
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.functions import raise_error

from inclina.operators.correlation import correlation_matrix
from inclina.operators.encoding import ProfileEncoder
from inclina.plans import ingestion, live, preparation, score_history, selection
from inclina.plans.datasets import load_all_profiles, load_labelled_profiles
from inclina.session import get_shared_dir
from inclina.sources.bucketed import BucketedTable
from inclina.sources.inputs import read_event_log, read_input, read_table
from inclina.sources.lines import read_lines
from inclina.sources.matrix_files import read_matrix, write_matrix
from inclina.sources.store import Output, Table, keep_latest_by
from tests.awkward_inputs import RAW_FILES
from tests.support import assert_same_rows


def with_failing_column(df):
    return df.withColumn(df.columns[-1], raise_error("stopped").cast("double"))


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "usrid long, target double")


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    table = Table(spark, str(tmp_path)).write(pairs(spark, (1, 0.5)))
    with pytest.raises(Exception, match="stopped"):
        table.write(with_failing_column(pairs(spark, (2, 0.5))))
    pairs(spark, (3, 0.5)).write.parquet(str(tmp_path / "version=7"))
    assert table.read().collect() == [(1, 0.5)]
    assert table.write(pairs(spark, (4, 0.5))).read().collect() == [(4, 0.5)]


def test_batch_writes_are_idempotent_across_compactions(spark, tmp_path):
    table = Table(spark, str(tmp_path), keep_latest_by("usrid"), compact_after=3)
    for day in range(4):
        assert table.add(f"day/{day}", pairs(spark, (0, float(day)), (day + 1, 9.0)))
    reopened = Table(spark, str(tmp_path), keep_latest_by("usrid"))
    assert not reopened.add("day/0", pairs(spark, (0, -1.0)))
    assert len(reopened.folders()) == 2
    assert dict(reopened.read().collect()) == {0: 3, 1: 9, 2: 9, 3: 9, 4: 9}


def test_single_user_read_and_upsert_touch_only_one_bucket(spark, tmp_path):
    def open_table():
        return BucketedTable(
            spark, str(tmp_path), keep_latest_by("usrid"), compact_after=3
        )

    assert (
        open_table().add("nothing", pairs(spark))
        and open_table().read().collect() == []
    )
    open_table().add(
        "everybody", pairs(spark, *((user_id, 0.0) for user_id in range(100)))
    )
    initial_dirs = open_table().folders()
    for batch_id in (1, 2, 3):
        open_table().add(str(batch_id), pairs(spark, (7, float(batch_id))))
    (bucket,) = {path.name for path in tmp_path.glob("version=[3-9]/bucket=*")}
    assert (
        len(initial_dirs) == 8
        and len(set(initial_dirs) - set(open_table().folders())) == 1
    )

    user_df = open_table().read(among=spark.range(7, 8).toDF("usrid"))
    assert user_df.collect() == [(7, 3.0)]
    assert [path.split("/")[-2] for path in user_df.inputFiles()] == [bucket] * 2
    assert dict(open_table().read().collect()) == dict.fromkeys(range(100), 0.0) | {
        7: 3.0
    }


def test_shared_dir_requires_checkpoint_dir_on_cluster(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    yarn_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=yarn_context))


def test_tsv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "train").mkdir()
    path = tmp_path / "train" / "train_log.csv"
    header = "TCH_TYP\tUSRID\tOCC_TIM\tEVT_LBL"
    path.write_text(f'{header}\n0\t7\t2023-03-12 02:30:00\t"1-2\nNA\t8\t\t\n')
    expected = [(7, '"1-2', datetime(2023, 3, 12, 2, 30), 0), (8, None, None, None)]
    assert read_event_log(spark, str(path)).collect() == expected
    assert read_input(spark, str(tmp_path), "train_log").collect() == expected
    assert dict(read_table(spark, str(path)).dtypes)["USRID"] == "int"
    with pytest.raises(FileNotFoundError, match="test_log"):
        read_input(spark, str(tmp_path), "test_log")


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    contents = {
        f"{n}.csv": [f"{n}:{i}\r" * (i % 3) for i in range(400)] for n in ("a", "b")
    }
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        actual = sorted(read_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert actual == [
        (name, *line) for name in contents for line in enumerate(contents[name], 1)
    ]


def test_file_ingestion_quarantines_invalid_rows_and_is_idempotent(spark, tmp_path):
    (tmp_path / "flg_lines").mkdir()
    for name, lines in RAW_FILES["flg_lines"].items():
        (tmp_path / "flg_lines" / name).write_text("\n".join(lines))
    output = Output(spark, str(tmp_path / "out"))
    for _ in range(2):
        ingestion.ingest_labels(spark, str(tmp_path), output.folder)
        assert dict(output.table("labels").read().collect()) == {1: 0, 2: 1, 3: 0, 9: 1}
        assert sorted(output.table("labels_quarantine").read().collect()) == [
            ("B.csv", 5, "usrid", "USRID\tFLAG"),
            ("a.csv", 4, "flag", "2\t2"),
            ("a.csv", 5, "flag", "\t3"),
            ("a.csv", 6, "flag", "01\t3"),
            ("blank.csv", 2, "header", "5"),
        ]


def test_same_named_files_in_different_directories_use_their_own_headers(
    spark, tmp_path
):
    landing_dir = tmp_path / "with space" / "log_lines"
    contents = {
        "d1": "USRID\tEVT_LBL\tOCC_TIM\tTCH_TYP\n7\ta\t\t1",
        "d 2+": "TCH_TYP\tOCC_TIM\tEVT_LBL\tUSRID\n2\t\tb\t8",
    }
    for subdir, text in contents.items():
        (landing_dir / subdir).mkdir(parents=True)
        (landing_dir / subdir / "log.csv").write_text(text)
    batch_df = ingestion.ingest_event_log(spark, str(landing_dir.parent))
    streamed_df = live.stream_log_ingest(spark, "", landing=str(landing_dir))
    for result_df in (batch_df, streamed_df):
        actual = sorted(
            result_df.select("file_name", "usrid", "evt_lbl", "tch_typ").collect()
        )
        assert actual == [("d 2+/log.csv", 8, "b", 2), ("d1/log.csv", 7, "a", 1)]
    assert (
        read_lines(spark, str(landing_dir / "d1" / "log.csv")).first().file_name
        == "log.csv"
    )


def test_profile_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        ingestion.profile_upsert(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second.drop("origin"), first.drop("origin"))


def test_older_or_replayed_run_does_not_overwrite_newer_score(spark, tmp_path):
    table = score_history.latest_scores(Output(spark, str(tmp_path)))
    scores_by_run = {"2023-02": [(1, 0.2), (2, None)], "2023-01": [(1, 0.9), (2, 0.1)]}
    for run_id in ("2023-02", "2023-01", "2023-01"):
        score_history.upsert_run_scores(
            table, run_id, pairs(spark, *scores_by_run[run_id])
        )
    assert sorted(table.read().collect()) == [(1, "2023-02", 0.2), (2, "2023-01", 0.1)]


def test_matrix_file_is_square_labelled_and_lossless(spark, awkward_dir, tmp_path):
    columns = ["v9", "v21", "v10"]
    matrix = correlation_matrix(load_labelled_profiles(spark, awkward_dir), columns)
    write_matrix(matrix, str(tmp_path / "m"))
    (path,) = tmp_path.glob("m/part-*")
    pdf = pd.read_csv(path, index_col=0)
    assert list(pdf.index) == list(pdf.columns) == columns and pdf.index.name is None
    assert pdf.v21.isna().all()
    assert set(read_matrix(spark, str(path)).pairs().collect()) == set(
        matrix.pairs().collect()
    )


def test_prunes_features_using_external_correlation_matrix(spark, tmp_path):
    columns = ["FLAG", "V1", "V2", "V1_V2_plus", "V1_V2_sub", "V1_V2"]
    pdf = pd.DataFrame(0.5, columns, columns)
    pdf.loc["V1_V2_plus", "V2"], pdf.loc["V1_V2", "FLAG"] = 0.9, -0.4
    pdf.loc["V1_V2_sub"] = None
    pdf.to_csv(tmp_path / "matrix.csv")
    dropped_df = selection.prune_stored_matrix(spark, str(tmp_path / "matrix.csv"))
    assert sorted(dropped_df.collect()) == [
        ("V1_V2", False, True),
        ("V1_V2_plus", True, False),
    ]


def test_reloaded_encoder_produces_same_features(spark, awkward_dir, tmp_path):
    encoded_df = preparation.encoded_profile_matrix(spark, awkward_dir, str(tmp_path))
    encoder = ProfileEncoder.load(Output(spark, str(tmp_path)).table("profile_encoder"))
    features = encoder.features().alias("features")
    assert_same_rows(
        load_all_profiles(spark, awkward_dir).select("side", "usrid", features),
        encoded_df,
    )
