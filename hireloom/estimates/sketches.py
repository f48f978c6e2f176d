"""Quantiles, distinct counts and heavy hitters from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.analytics.departments import events_with_department, with_department
from hireloom.functions.dates import midnight, month_start
from hireloom.functions.recruiting import before_apply_date, is_complete_event
from hireloom.operators.frames import build_date_spine, union_with_label
from hireloom.session import run_concurrently

# 2 ** 14 registers take 16 KB with a standard error of about 0.8%, so a 5% error is six standard deviations.
SKETCH_BITS = 14
# Percentile rank error is at most 1 / QUANTILE_ACCURACY of a group's row count.
QUANTILE_ACCURACY = 2000


def distinct_sketch(column: str) -> Column:
    """Aggregate a string column into a HyperLogLog sketch. Values are hashed because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), SKETCH_BITS)


def distinct_estimate(sketches: Column | str) -> Column:
    """Merge a group's HyperLogLog sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def time_to_status(
    jobs: DataFrame, applications: DataFrame, events: DataFrame
) -> DataFrame:
    """Estimate percentiles of the seconds from apply date to event, per department and status."""
    elapsed_seconds = (F.col("event_timestamp") - midnight("apply_date")).cast("bigint")
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        elapsed_seconds, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        events_with_department(events.where(is_complete_event()), applications, jobs)
        .where(~before_apply_date("event_timestamp"))
        .groupBy("department", "new_status")
        .agg(
            F.count("*").alias("event_count"),
            *[
                quantiles[index].alias(f"p{pct}_seconds")
                for index, pct in enumerate(percentiles)
            ],
        )
    )


def distinct_applicants(jobs: DataFrame, applications: DataFrame) -> DataFrame:
    """Count applications and estimate distinct applicants by department and month. Null keys mark subtotals.

    Sketches are built once at the finest grain and merged to compute the subtotals.
    """
    return (
        with_department(applications.where(F.col("apply_date").isNotNull()), jobs)
        .groupBy("department", month_start("apply_date").alias("apply_month"))
        .agg(
            F.count("*").alias("applications"),
            distinct_sketch("candidate_id").alias("sketch"),
        )
        .cube("department", "apply_month")
        .agg(
            F.sum("applications").alias("applications"),
            distinct_estimate("sketch").alias("applicants"),
        )
    )


def daily_activity(events: DataFrame) -> DataFrame:
    """Aggregate events by date into an event count and a sketch of application IDs."""
    return (
        events.where(F.col("event_timestamp").isNotNull())
        .groupBy(F.col("event_timestamp").cast("date").alias("activity_date"))
        .agg(
            F.count("*").alias("event_count"),
            distinct_sketch("application_id").alias("sketch"),
        )
    )


def active_applications(
    summaries: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Estimate active applications per date over each trailing window in ``window_days``."""
    age = F.col("age")
    estimates = (
        summaries.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .groupBy(F.date_add("activity_date", age).alias("activity_date"))
        .agg(
            F.sum(F.when(age == 0, F.col("event_count"))).alias("event_count"),
            *[
                distinct_estimate(F.when(age < days, F.col("sketch"))).alias(
                    f"active_{days}d"
                )
                for days in window_days
            ],
        )
    )
    return (
        build_date_spine(summaries, "activity_date")
        .join(estimates, "activity_date", "left")
        .fillna(0)
    )


def dominant_values(
    df: DataFrame, column: str, min_support: float = 0.005
) -> DataFrame:
    """Return the values of a string column that occur in at least ``min_support`` of the rows, with their counts.

    A frequent-items sketch with 2 / min_support counters finds all possible heavy hitters, and a second
    scan counts only those. Other values are never shuffled, regardless of the column's cardinality.
    """
    values = df.select(F.col(column).alias("key_value"))
    frequent_items = values.freqItems(["key_value"], min_support / 2).first()[0]
    frequent_key = F.when(F.col("key_value").isin(frequent_items), F.col("key_value"))
    counts = values.groupBy(frequent_key.alias("key_value")).agg(
        F.count("*").alias("estimated_rows")
    )
    return (
        counts.agg(
            F.collect_list(F.struct("*")).alias("counts"),
            F.sum("estimated_rows").alias("total_rows"),
        )
        .select(F.inline("counts"), "total_rows")
        .where(
            F.col("key_value").isNotNull()
            & (F.col("estimated_rows") / F.col("total_rows") >= min_support)
        )
    )


def dominant_keys(applications: DataFrame, events: DataFrame) -> DataFrame:
    """Find heavy hitters among application, job and candidate IDs."""
    key_columns = {
        "raw_workflow_events.application_id": (events, "application_id"),
        "raw_applications.job_id": (applications, "job_id"),
        "raw_applications.candidate_id": (applications, "candidate_id"),
    }
    heavy_hitters = run_concurrently(
        events.sparkSession,
        lambda source: dominant_values(*source),
        key_columns.values(),
    )
    return union_with_label("key_column", dict(zip(key_columns, heavy_hitters)))
