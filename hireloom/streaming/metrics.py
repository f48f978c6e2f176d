"""Streaming hiring metrics over stored events. Results are independent of arrival order and batch boundaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.analytics.departments import events_with_department, job_departments
from hireloom.functions.dates import completed_days
from hireloom.functions.numbers import or_zero, rounded_mean
from hireloom.functions.recruiting import (
    HIRED,
    UNKNOWN_DEPARTMENT,
    is_complete_event,
    moved_to,
)
from hireloom.operators.joins import prefilter_by_keys
from hireloom.operators.merge import accumulate_totals
from hireloom.schemas import TableSpec, text
from hireloom.session import materialize
from hireloom.streaming.job import MicroBatch, StreamJob

DAILY_COUNTS = TableSpec(
    "daily_status_counts",
    {"event_date": "date"}
    | text("department", "new_status")
    | {"event_count": "bigint"},
    key=("event_date", "department", "new_status"),
)
COUNTED_HIRES = TableSpec(
    "counted_hires",
    {"application_id": "string", "days": "int"},
    key=("application_id",),
)
JOB_HIRE_TIMES = TableSpec(
    "job_hire_times",
    text("job_id", "department")
    | {
        "hires": "bigint",
        "avg_time_to_hire_days": "decimal(18,2)",
        "total_days": "bigint",
    },
    key=("job_id",),
)


class DepartmentMetric(StreamJob):
    """Base class for metrics that look up each event's department in static job and application tables."""

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        jobs: DataFrame,
        applications: DataFrame,
    ):
        super().__init__(spark, namespace)
        self.jobs = jobs
        self.applications = applications

    def named_applications(self, batch: MicroBatch) -> DataFrame:
        """Return the applications to join with ``batch``, prefiltering a large table to avoid shuffling it."""
        applications = self.applications.select(
            "application_id", "job_id", "apply_date"
        )
        return prefilter_by_keys(applications, batch.rows, ["application_id"])


class DailyStatusCounts(DepartmentMetric):
    """Counts status changes by day, department and new status. Late events count toward their event date."""

    name = "daily_status_counts"

    def prepare(self, stream: DataFrame) -> DataFrame:
        event_date = F.col("event_timestamp").cast("date").alias("event_date")
        return stream.where(is_complete_event()).select(
            "event_id", "application_id", "new_status", event_date
        )

    def apply(self, batch: MicroBatch) -> None:
        counts_table = self.table(DAILY_COUNTS)
        increments = materialize(
            events_with_department(
                batch.rows, self.named_applications(batch), self.jobs, "left"
            )
            .fillna({"department": UNKNOWN_DEPARTMENT})
            .groupBy(*DAILY_COUNTS.key)
            .agg(F.count("*").alias("event_count"))
        )
        batch.commit(
            {
                counts_table: lambda: counts_table.stage_patch(
                    accumulate_totals(counts_table.read(), increments, DAILY_COUNTS.key)
                )
            }
        )

    def result(self) -> DataFrame:
        return self.table(DAILY_COUNTS).read()


class LiveTimeToHire(DepartmentMetric):
    """Tracks the hire count and mean days to hire per job, using each application's latest hire.

    Running totals are updated with deltas, so a high-volume job is never recomputed from all its hires.
    """

    name = "live_time_to_hire"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(moved_to(HIRED) & is_complete_event()).select(
            "application_id", "event_timestamp"
        )

    def apply(self, batch: MicroBatch) -> None:
        hires_table = self.table(COUNTED_HIRES)
        totals_table = self.table(JOB_HIRE_TIMES)
        previous_hires = prefilter_by_keys(
            hires_table.read(), batch.rows, ["application_id"]
        ).withColumnRenamed("days", "earlier_days")
        updated_hires = materialize(
            batch.rows.groupBy("application_id")
            .agg(F.max("event_timestamp").alias("hired_date"))
            .join(self.named_applications(batch), "application_id")
            .join(previous_hires, "application_id", "left")
            .withColumn("days", completed_days("apply_date", "hired_date"))
            .where(F.col("days") > F.coalesce("earlier_days", F.lit(-1)))
        )
        deltas = updated_hires.groupBy("job_id").agg(
            F.count_if(F.col("earlier_days").isNull()).alias("hires"),
            F.sum(F.col("days") - or_zero("earlier_days")).alias("total_days"),
        )
        totals = (
            accumulate_totals(totals_table.read(), deltas, ["job_id"])
            .join(job_departments(self.jobs), "job_id")
            .withColumn(
                "avg_time_to_hire_days",
                rounded_mean(F.col("total_days"), F.col("hires")),
            )
        )
        batch.commit(
            {
                totals_table: lambda: totals_table.stage_patch(totals),
                hires_table: lambda: hires_table.stage_patch(updated_hires),
            }
        )

    def result(self) -> DataFrame:
        return self.table(JOB_HIRE_TIMES).read().drop("total_days")
