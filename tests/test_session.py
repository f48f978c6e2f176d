"""Tests for intermediate result storage, session cloning and concurrent job execution."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from hireloom.session import (
    run_concurrently,
    materialize,
    scratch_folder,
    clone_session,
    get_shared_folder,
)
from hireloom.sources.storage import Location
from tests.running import SimulatedCrash, sql_settings


def make_mock_session(master, conf):
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_shared_folder_uses_cluster_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_scratch_folder_removes_its_intermediate_tables_on_failure(spark):
    retained_df = materialize(spark.range(1))
    with pytest.raises(SimulatedCrash), scratch_folder(spark):
        scratch_files = run_concurrently(
            spark,
            lambda row_count: materialize(spark.range(row_count)).inputFiles()[0],
            [1, 2],
        )
        raise SimulatedCrash
    assert retained_df.count() == 1 and not any(
        Location(spark, file).exists() for file in scratch_files
    )


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    with sql_settings(spark, {"spark.hireloom.example": "inherited"}):
        clone = clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    assert clone.conf.get("spark.hireloom.example") == "inherited"
    assert [
        session.conf.get("spark.sql.shuffle.partitions") for session in (spark, clone)
    ] == ["8", "3"]


def test_fallback_folder_is_removed_at_exit(monkeypatch):
    monkeypatch.setattr("atexit.register", mock_register := Mock())
    fallback_dir = Path(get_shared_folder(make_mock_session("local[2]", {})))
    (cleanup, *args), kwargs = mock_register.call_args
    cleanup(*args, **kwargs)
    assert not fallback_dir.exists()


def test_concurrent_jobs_preserve_result_order_and_propagate_exceptions(spark):
    assert run_concurrently(
        spark, lambda row_count: spark.range(row_count).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])
