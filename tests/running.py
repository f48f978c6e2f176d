"""Helpers for running Spark jobs in tests."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hireloom.operators.skew import MIN_SLICE_ROWS_SETTING


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, Any]) -> Iterator[None]:
    """Override Spark session settings and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def force_large_table_plans(spark: SparkSession) -> AbstractContextManager:
    """Force large-table plans on small inputs by disabling auto-broadcast joins and splitting skewed groups."""
    return sql_settings(
        spark, {MIN_SLICE_ROWS_SETTING: 7, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


def run_selected_checks(request, check: Callable[[str], None]) -> dict[str, Future]:
    """Run ``check`` for the ``name`` parameter of each selected test that uses the requesting fixture.

    Small Spark jobs spend most of their time waiting, so the checks run concurrently. Each test then
    reads its result from the future keyed by its ``name``.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def get_physical_plan(df: DataFrame) -> str:
    with sql_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle output and cached blocks to simulate executor loss."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
