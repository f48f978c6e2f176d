"""The hiring reports as functions of ``(spark, data_dir)``, where ``data_dir`` holds the raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireloom.analytics import candidates, duplicates, hire_chance, statuses
from hireloom.plans.models import build_application_rows, build_hire_outcomes
from hireloom.session import new_folder
from hireloom.sources.datasets import read_raw
from hireloom.sources.table import publish


def candidate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate's applications, jobs, hires and active period."""
    raw = read_raw(spark, data_dir)
    return candidates.candidate_summary(
        raw.candidates, build_hire_outcomes(raw.applications, raw.events)
    )


def repeat_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications that repeat an earlier one by the same candidate to the same job."""
    return candidates.repeat_applications(read_raw(spark, data_dir).applications)


def concurrent_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates who had several applications open at once."""
    raw = read_raw(spark, data_dir)
    return candidates.concurrent_applications(raw.applications, raw.events)


def other_applications_at_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status of a hired candidate's other applications at the moment of the hire."""
    raw = read_raw(spark, data_dir)
    outcomes = build_hire_outcomes(raw.applications, raw.events)
    return candidates.other_applications_at_hire(raw.applications, outcomes, raw.events)


def application_reporting_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """One wide row per application, written to the namespace ``target`` or else to the shared folder."""
    raw = read_raw(spark, data_dir)
    fact = build_application_rows(raw.applications, raw.events)
    report = candidates.application_reporting_table(
        fact, raw.jobs, raw.candidates, raw.education, raw.applications
    )
    return publish(
        report, target or new_folder(spark, "reports"), "application_reporting_table"
    )


def education_hire_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire rates by the institution and degree of each candidate's latest education."""
    raw = read_raw(spark, data_dir)
    return candidates.education_hire_rates(
        raw.candidates, raw.education, build_hire_outcomes(raw.applications, raw.events)
    )


def duplicate_candidate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of profiles linked by a shared email or phone."""
    return duplicates.duplicate_candidate_groups(read_raw(spark, data_dir).candidates)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each move between two statuses was recorded."""
    return statuses.status_transitions(read_raw(spark, data_dir).events)


def status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each application's status history, with valid-from and valid-to times."""
    return statuses.status_periods(read_raw(spark, data_dir).events)


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long applications stay in each status, per department."""
    raw = read_raw(spark, data_dir)
    return statuses.time_in_status(raw.jobs, raw.applications, raw.events)


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many applications stood in each status at the end of every day."""
    return statuses.daily_status_backlog(read_raw(spark, data_dir).events)


def status_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The routes that applications take through the hiring process."""
    return statuses.status_paths(read_raw(spark, data_dir).events)


def hire_chance_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that an application in each status is eventually hired, per department."""
    raw = read_raw(spark, data_dir)
    return hire_chance.hire_chance_by_status(raw.jobs, raw.applications, raw.events)
