"""Approximate queries as functions of ``(spark, data_dir)``, where ``data_dir`` holds the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from hireloom.estimates import sketches
from hireloom.operators.similarity import find_nearest_sets, find_overlapping_sets
from hireloom.session import new_folder
from hireloom.sources.datasets import read_raw
from hireloom.sources.table import publish


def approx_time_to_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the time from application to each status, per department."""
    raw = read_raw(spark, data_dir)
    return sketches.time_to_status(raw.jobs, raw.applications, raw.events)


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct applicants by department and month, with all subtotals."""
    raw = read_raw(spark, data_dir)
    return sketches.distinct_applicants(raw.jobs, raw.applications)


def approx_active_applications(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Daily, weekly and four-weekly active applications.

    Counts are estimated from daily sketches, written to the ``target`` namespace or, by default, the shared folder.
    """
    summaries = sketches.daily_activity(read_raw(spark, data_dir).events)
    return sketches.active_applications(
        publish(summaries, target or new_folder(spark, "reports"), "daily_activity")
    )


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applications, jobs and candidates that hold at least 0.5% of a table's rows."""
    raw = read_raw(spark, data_dir)
    return sketches.dominant_keys(raw.applications, raw.events)


def approx_overlapping_jobs(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.5, min_shared: int = 3
) -> DataFrame:
    """Pairs of jobs with largely the same applicants, which suggests a repost."""
    applicants = read_raw(spark, data_dir).applications.select("job_id", "candidate_id")
    return find_overlapping_sets(applicants, min_overlap, min_shared).toDF(
        "job_a", "job_b", "shared_applicants", "overlap"
    )
