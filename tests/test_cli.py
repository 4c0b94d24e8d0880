"""Test the command-line interface."""

import logging
import shutil

import pytest

from inclina import cli


def test_every_job_prints_help(capsys):
    for job in cli.WRITE_JOBS + cli.QUERY_JOBS:
        with pytest.raises(SystemExit, match="0"):
            cli.main([job.__name__, "--help"])
        assert "OUTPUT_DIR" in capsys.readouterr().out


def test_passes_options_to_job_and_logs_reports(spark, small_dir, tmp_path, caplog):
    no_pruning_args = ["--redundant-above=2", "--weak-up-to=-2"]
    with caplog.at_level(logging.INFO, "inclina"):
        cli.main(["cross_pruning", small_dir, str(tmp_path), *no_pruning_args])
    assert "1305 rows, 7 columns" in caplog.text and "Crosses to drop: 0" in caplog.text
