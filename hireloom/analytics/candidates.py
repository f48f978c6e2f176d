"""Candidate and application reports that tolerate skew, such as an agency profile with many applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.analytics.hiring import days_to_hire, first_decisions
from hireloom.functions.numbers import or_zero
from hireloom.functions.recruiting import clean_department, is_complete_event
from hireloom.operators.joins import lookup_join
from hireloom.operators.sequences import SlicedWindow, first, row_number, previous
from hireloom.schemas import ANOMALY_FLAG
from hireloom.session import materialize


def candidate_summary(candidates: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Summarize each candidate's applications, distinct jobs, hires, active period and latest job."""
    activity = outcomes.groupBy("candidate_id").agg(
        F.count("*").alias("applications"),
        F.count_distinct("job_id").alias("distinct_jobs"),
        F.count_if("is_hired").alias("hires"),
        F.min("apply_date").alias("first_apply_date"),
        F.max("apply_date").alias("last_apply_date"),
        F.max_by("job_id", F.struct("apply_date", "application_id")).alias(
            "latest_job_id"
        ),
    )
    summary = candidates.select("candidate_id").join(activity, "candidate_id", "left")
    return summary.fillna(0, ["applications", "distinct_jobs", "hires"])


def repeat_applications(applications: DataFrame) -> DataFrame:
    """Return every application after the first per candidate and job, ordering null apply dates last."""
    flagged = applications.withColumn("is_undated", F.col("apply_date").isNull())
    attempts = SlicedWindow.of(
        flagged,
        ["candidate_id", "job_id"],
        ["is_undated", "apply_date", "application_id"],
    ).add(
        attempt_no=row_number(),
        first_application_id=first("application_id"),
        previous_date=previous("apply_date"),
    )
    return attempts.rows.where(F.col("attempt_no") > 1).select(
        "application_id",
        "candidate_id",
        "job_id",
        "attempt_no",
        "first_application_id",
        F.datediff("apply_date", "previous_date").alias("days_since_previous"),
    )


def concurrent_applications(applications: DataFrame, events: DataFrame) -> DataFrame:
    """Return candidates with concurrently open applications, their peak count and the date it was first reached.

    Uses a running sum of daily open/close deltas, so each candidate's window partition has at most one row per date.
    """
    deltas = F.array(
        F.struct(F.col("apply_date").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("decided_on", 1).alias("day"), F.lit(-1).alias("change")),
    )
    return (
        first_decisions(applications, events)
        .select("candidate_id", F.inline(deltas))
        .where(F.col("day").isNotNull())
        .groupBy("candidate_id", "day")
        .agg(F.sum("change").alias("change"))
        .withColumn(
            "open",
            F.sum("change").over(Window.partitionBy("candidate_id").orderBy("day")),
        )
        .where(F.col("open") >= 2)
        .groupBy("candidate_id")
        .agg(
            F.max("open").alias("peak_open"),
            F.min_by("day", F.struct(-F.col("open"), "day")).alias("peak_date"),
        )
    )


def other_applications_at_hire(
    applications: DataFrame, outcomes: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the status of each candidate's other applications as of their first valid hire."""
    first_hire = F.min(F.struct("hired_date", "application_id"))
    first_hires = (
        outcomes.where(F.col("hired_date").isNotNull() & ~F.col(ANOMALY_FLAG))
        .groupBy("candidate_id")
        .agg(
            first_hire["application_id"].alias("hired_application_id"),
            first_hire["hired_date"].alias("hired_at"),
        )
    )
    other_applications = materialize(
        lookup_join(
            applications, first_hires, "candidate_id", spread_by="application_id"
        )
        .where(F.col("application_id") != F.col("hired_application_id"))
        .where(F.col("apply_date") <= F.col("hired_at").cast("date"))
        .select("application_id", "candidate_id", "hired_application_id", "hired_at")
    )
    latest_event = F.max(F.struct("event_timestamp", "event_id", "new_status"))
    statuses = (
        lookup_join(
            events.where(is_complete_event()),
            other_applications,
            "application_id",
            spread_by="event_id",
        )
        .where(F.col("event_timestamp") <= F.col("hired_at"))
        .groupBy("application_id")
        .agg(
            latest_event["new_status"].alias("status_at_hire"),
            latest_event["event_timestamp"].alias("status_since"),
        )
    )
    return other_applications.join(statuses, "application_id", "left")


def application_reporting_table(
    fact: DataFrame,
    jobs: DataFrame,
    candidates: DataFrame,
    education: DataFrame,
    applications: DataFrame | None = None,
) -> DataFrame:
    """Denormalize the application fact with job and candidate attributes for reporting tools.

    If ``fact`` isn't a stored table, pass the table it was derived from as ``applications``.
    """
    degrees = education.groupBy("candidate_id").agg(
        F.count("degree").alias("degree_count")
    )
    candidate_dim = candidates.select("candidate_id", "first_name", "last_name").join(
        degrees, "candidate_id", "full"
    )
    joined = fact
    for dimension, key in (
        (jobs.select("job_id", "title", "department"), "job_id"),
        (candidate_dim, "candidate_id"),
    ):
        joined = lookup_join(
            joined,
            dimension,
            key,
            "left",
            spread_by="application_id",
            derived_from=applications,
        )
    return joined.select(
        "application_id",
        "job_id",
        "candidate_id",
        "apply_date",
        "title",
        clean_department(),
        "first_name",
        "last_name",
        or_zero("degree_count").alias("degree_count"),
        "current_status",
        days_to_hire().alias("days_to_hire"),
    )


def latest_education(education: DataFrame) -> DataFrame:
    """Return each candidate's latest degree. Null years rank lowest; the highest ``education_id`` breaks ties."""
    latest = F.max(F.struct("graduation_year", "education_id", "institution", "degree"))
    return (
        education.where(F.col("degree").isNotNull())
        .groupBy("candidate_id")
        .agg(
            latest["institution"].alias("institution"), latest["degree"].alias("degree")
        )
    )


def education_hire_rates(
    candidates: DataFrame, education: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Aggregate candidates, applications, hires and hire rate by each candidate's latest institution and degree."""
    activity = outcomes.groupBy("candidate_id").agg(
        F.count("*").alias("applications"), F.count_if("is_hired").alias("hires")
    )
    return (
        candidates.join(latest_education(education), "candidate_id", "left")
        .join(activity, "candidate_id", "left")
        .groupBy("institution", "degree")
        .agg(
            F.count("*").alias("candidates"),
            or_zero(F.sum("applications")).alias("applications"),
            or_zero(F.sum("hires")).alias("hires"),
        )
        .withColumn("hire_rate", F.try_divide("hires", "applications"))
    )
