"""Timeline quality checks: missing events, invalid event order, volume anomalies and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.analytics.statuses import status_histories
from hireloom.functions.numbers import or_zero
from hireloom.functions.recruiting import APPLIED, HIRED, OFFER, moved_to
from hireloom.operators.frames import build_date_spine, union_with_label
from hireloom.operators.joins import lookup_join
from hireloom.operators.ranking import percentile, with_cumulative_weight
from hireloom.operators.sequences import previous
from hireloom.session import checkpoint


def broken_status_chains(events: DataFrame) -> DataFrame:
    """Return events whose old status differs from the previous event's new status.

    A mismatch indicates a missing event or an incorrect timestamp.
    """
    histories = status_histories(events).add(
        expected_status=previous("new_status"), previous_event_id=previous("event_id")
    )
    return histories.rows.where(
        ~F.col("old_status").eqNullSafe(F.col("expected_status"))
    ).select(
        "event_id",
        "application_id",
        "event_timestamp",
        "old_status",
        "expected_status",
        "previous_event_id",
    )


def timeline_anomalies(
    jobs: DataFrame, applications: DataFrame, events: DataFrame
) -> DataFrame:
    """Check each application against its job and events, returning one row per application and anomaly."""
    hire_time = F.when(moved_to(HIRED), F.col("event_timestamp"))
    milestones = events.groupBy("application_id").agg(
        F.min(hire_time).alias("first_hire"),
        F.max(hire_time).alias("last_hire"),
        F.min(F.when(moved_to(APPLIED), F.col("event_timestamp"))).alias(
            "first_applied"
        ),
        F.count_if(moved_to(HIRED)).alias("hires"),
        F.count_if(moved_to(OFFER)).alias("offers"),
    )
    anomaly_conditions = {
        "applied_before_posted": F.col("apply_date") < F.col("posted_date"),
        "hired_before_applied_event": F.col("first_hire") < F.col("first_applied"),
        "hired_twice": F.col("first_hire") < F.col("last_hire"),
        "hired_without_offer": (F.col("hires") > 0) & (F.col("offers") == 0),
        "no_events": F.col("hires").isNull(),
    }
    anomalies = F.array(
        *[F.when(condition, name) for name, condition in anomaly_conditions.items()]
    )
    return (
        lookup_join(
            applications,
            jobs.select("job_id", "posted_date"),
            "job_id",
            "left",
            spread_by="application_id",
        )
        .join(milestones, "application_id", "left")
        .select("application_id", F.explode(anomalies).alias("anomaly"), "job_id")
        .where(F.col("anomaly").isNotNull())
    )


def daily_volume_anomalies(
    applications: DataFrame, events: DataFrame, weeks: int = 4, factor: float = 2
) -> DataFrame:
    """Compare each date's row count with the average for the same weekday over the previous ``weeks``.

    A count more than ``factor`` times that baseline is a spike; one below ``baseline / factor`` is a drop.
    """
    dates_by_table = {
        "raw_applications": applications.select(
            F.col("apply_date").alias("activity_date")
        ),
        "raw_workflow_events": events.select(
            F.col("event_timestamp").cast("date").alias("activity_date")
        ),
    }
    daily_counts = checkpoint(
        union_with_label("table_name", dates_by_table)
        .where(F.col("activity_date").isNotNull())
        .groupBy("table_name", "activity_date")
        .agg(F.count("*").alias("row_count"))
    )
    date_window = Window.partitionBy("table_name").orderBy("activity_date")
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    verdict = (
        F.when(baseline.isNull(), "no_baseline")
        .when(row_count > baseline * factor, "spike")
        .when(row_count * factor < baseline, "drop")
        .otherwise("normal")
    )
    return (
        build_date_spine(daily_counts, "activity_date", ["table_name"])
        .join(daily_counts, ["table_name", "activity_date"], "left")
        .fillna({"row_count": 0})
        .withColumn(
            "baseline",
            sum(
                F.lag(row_count, 7 * week).over(date_window)
                for week in range(1, weeks + 1)
            )
            / weeks,
        )
        .withColumn("verdict", verdict)
    )


def event_arrival_lag(events: DataFrame, allowed_lag_days: int = 1) -> DataFrame:
    """Summarize ingestion lag in days per load date. Events whose lag exceeds ``allowed_lag_days`` are late."""
    load_date = F.col("created_at").cast("date")
    lag_days = F.datediff(load_date, F.col("event_timestamp").cast("date"))
    histogram = events.groupBy(load_date.alias("load_date"), lag_days.alias("lag")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_timestamp").isNull()).alias("untimed"),
        F.max("event_timestamp").alias("newest"),
    )
    return (
        with_cumulative_weight(histogram, ["load_date"], "lag", "events")
        .groupBy("load_date")
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("untimed").alias("untimed_events"),
            or_zero(
                F.sum(F.when(F.col("lag") > allowed_lag_days, F.col("events")))
            ).alias("late_events"),
            percentile("lag", 50).alias("median_lag_days"),
            percentile("lag", 99).alias("p99_lag_days"),
            F.max("lag").alias("max_lag_days"),
            F.max("newest").alias("newest_event"),
        )
    )
