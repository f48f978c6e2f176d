"""Department lookups for jobs, applications and events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.recruiting import clean_department
from hireloom.operators.joins import lookup_join
from hireloom.operators.sizes import fits_broadcast


def job_departments(jobs: DataFrame) -> DataFrame:
    """Return each ``job_id`` with its cleaned ``department``."""
    return jobs.select("job_id", clean_department())


def with_department(
    applications: DataFrame, jobs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join applications to their job's department. Use a 'left' join to keep applications with no matching job."""
    return lookup_join(
        applications, job_departments(jobs), "job_id", how, spread_by="application_id"
    )


def events_with_department(
    events: DataFrame, applications: DataFrame, jobs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Enrich events with their application's ``job_id`` and ``apply_date``, and the job's department."""
    applications = applications.select("application_id", "job_id", "apply_date")
    application_lookup = with_department(applications, jobs, how)
    if fits_broadcast(applications):
        return events.join(F.broadcast(application_lookup), "application_id", how)
    return lookup_join(
        events, application_lookup, "application_id", how, spread_by="event_id"
    )
