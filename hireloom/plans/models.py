"""Transformations that build the star schema's rows from the raw layer.

Child rows are aggregated before joining to their parents. A skewed key, such as an application
whose status a faulty sync keeps toggling, therefore contributes only one row to the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.numbers import or_false
from hireloom.functions.recruiting import (
    HIRED,
    before_apply_date,
    clean_department,
    moved_to,
)
from hireloom.schemas import (
    ANOMALY_FLAG,
    FCT_APPLICATIONS,
    RAW_APPLICATIONS,
    RAW_CANDIDATES,
)


def build_job_rows(jobs: DataFrame) -> DataFrame:
    """Build job rows, trimming departments and replacing blank ones with 'Unknown'."""
    valid_jobs = jobs.where(F.col("job_id").isNotNull())
    return valid_jobs.select(
        "job_id", "title", clean_department(), "posted_date", "status"
    )


def build_candidate_rows(candidates: DataFrame, education: DataFrame) -> DataFrame:
    """Build candidate rows with degrees nested in ingestion order; ``education`` is null if there are none."""
    entry = F.struct("degree", "institution", F.col("graduation_year").alias("year"))
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("education_id", entry.alias("entry")))
    )
    degrees = education.where(F.col("degree").isNotNull())
    education_by_candidate = degrees.groupBy("candidate_id").agg(
        sorted_entries["entry"].alias("education")
    )
    valid_candidates = candidates.where(F.col("candidate_id").isNotNull())
    return valid_candidates.select(*RAW_CANDIDATES.fields).join(
        education_by_candidate, "candidate_id", "left"
    )


def summarize_events(events: DataFrame) -> DataFrame:
    """Aggregate events per application into ``is_hired``, the latest hire time and the latest status change.

    ``last_change`` is (timestamp, event id, status). Null timestamps sort first and the id breaks
    ties. All three columns are maxima, so partial aggregates can be merged with ``greatest``.
    """
    status_change = F.when(
        F.col("new_status").isNotNull(),
        F.struct("event_timestamp", "event_id", "new_status"),
    )
    return events.groupBy("application_id").agg(
        F.max(F.when(moved_to(HIRED), F.col("event_timestamp"))).alias("hired_date"),
        F.bool_or(moved_to(HIRED)).alias("is_hired"),
        F.max(status_change).alias("last_change"),
    )


def lifecycle_columns() -> dict[str, Column]:
    """Return the fact table's columns derived from ``apply_date`` and an event summary that may be all null."""
    return {
        "current_status": F.col("last_change.new_status"),
        "is_hired": or_false("is_hired"),
        ANOMALY_FLAG: or_false(before_apply_date("hired_date")),
    }


def build_application_rows(applications: DataFrame, events: DataFrame) -> DataFrame:
    """Build one lifecycle row per application. A hire dated before the application is flagged, not corrected."""
    summarized = applications.join(summarize_events(events), "application_id", "left")
    return summarized.withColumns(lifecycle_columns()).select(*FCT_APPLICATIONS.fields)


def build_hire_outcomes(applications: DataFrame, events: DataFrame) -> DataFrame:
    """Like ``build_application_rows``, but without the current status. Much cheaper, as it reads only Hired events."""
    hires = (
        events.where(moved_to(HIRED))
        .groupBy("application_id")
        .agg(
            F.max("event_timestamp").alias("hired_date"), F.lit(True).alias("is_hired")
        )
    )
    flags = {
        name: column
        for name, column in lifecycle_columns().items()
        if name != "current_status"
    }
    return (
        applications.select(*RAW_APPLICATIONS.fields)
        .join(hires, "application_id", "left")
        .withColumns(flags)
    )
