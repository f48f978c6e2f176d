"""Tests for the command-line interface."""

import pytest

from hireloom.cli import main


def test_reports_missing_source_without_traceback(spark, tmp_path, caplog):
    assert (
        main(
            ["run", "--root", str(tmp_path / "root"), "--delivery", str(tmp_path)],
            spark,
        )
        == 1
    )
    assert "has no jobs.csv" in caplog.text
