"""Status transition reports. To handle skew, none requires sorting all of an application's events in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.analytics.departments import with_department
from hireloom.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, elapsed_micros
from hireloom.functions.recruiting import is_complete_event
from hireloom.operators.ranking import exact_median
from hireloom.operators.sequences import (
    SequenceFunction,
    SlicedWindow,
    first,
    lead,
    length,
    row_number,
    previous,
)
from hireloom.session import checkpoint, materialize, measure

HISTORY_ORDER = ("event_timestamp", "event_id")
# Ten-second buckets: about three million per year, each spanning ten million microseconds.
MEDIAN_BUCKET_MICROS = 10_000_000


def status_histories(events: DataFrame) -> SlicedWindow:
    """Build a per-application window over events with a new status and timestamp, ordered by time, then arrival."""
    return SlicedWindow.of(
        events.where(is_complete_event()), ["application_id"], HISTORY_ORDER
    )


def enrich_histories(
    jobs: DataFrame,
    applications: DataFrame,
    events: DataFrame,
    **window_functions: SequenceFunction,
) -> DataFrame:
    """Return ``status_histories`` rows with the given window functions and nullable ``department`` and ``apply_date``.

    Each application is unioned in as a null-timestamp row that sorts first and supplies these columns
    to its events, so the events are shuffled once for the window and not again for a join.
    """
    seed_rows = with_department(applications, jobs, "left").select(
        "application_id", "department", "apply_date"
    )
    combined = events.where(is_complete_event()).unionByName(
        seed_rows, allowMissingColumns=True
    )
    window = SlicedWindow.of(
        combined, ["application_id"], HISTORY_ORDER, derived_from=events
    )
    enriched = window.add(
        department=first("department"),
        apply_date=first("apply_date"),
        **window_functions,
    )
    return enriched.rows.where(F.col("event_timestamp").isNotNull())


def status_transitions(events: DataFrame) -> DataFrame:
    """Count events and distinct applications per transition, with its share of events from the same ``old_status``."""
    return (
        events.groupBy("old_status", "new_status")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("application_id").alias("application_count"),
        )
        .withColumn(
            "share",
            F.col("event_count")
            / F.sum("event_count").over(Window.partitionBy("old_status")),
        )
    )


def status_periods(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history with one row and validity interval per consecutive run of a status."""
    run_starts = (
        status_histories(events)
        .add(
            status_before=previous("new_status"), event_no=row_number(), events=length()
        )
        .where(~F.col("new_status").eqNullSafe(F.col("status_before")))
    )
    periods = run_starts.add(
        period_no=row_number(),
        valid_to=lead("event_timestamp"),
        next_no=lead("event_no"),
    )
    return periods.rows.select(
        "application_id",
        "period_no",
        F.col("new_status").alias("status"),
        F.col("event_timestamp").alias("valid_from"),
        "valid_to",
        (F.coalesce("next_no", F.col("events") + 1) - F.col("event_no")).alias(
            "event_count"
        ),
    )


def time_in_status(
    jobs: DataFrame, applications: DataFrame, events: DataFrame
) -> DataFrame:
    """Count open and closed intervals per department and status, with mean and exact median hours for closed ones."""
    histories = enrich_histories(
        jobs, applications, events, ended_at=lead("event_timestamp")
    )
    durations = materialize(
        histories.where(F.col("department").isNotNull()).select(
            "event_id",
            "department",
            F.col("new_status").alias("status"),
            elapsed_micros("event_timestamp", "ended_at").alias("micros"),
        )
    )
    keys = ["department", "status"]
    medians = exact_median(
        durations, keys, "micros", MEDIAN_BUCKET_MICROS, spread_by="event_id"
    )
    return (
        durations.groupBy(*keys)
        .agg(
            F.count("micros").alias("closed_stays"),
            F.count_if(F.col("micros").isNull()).alias("open_stays"),
            (F.avg("micros") / MICROS_PER_HOUR).alias("avg_hours"),
        )
        .join(
            medians.select(
                *keys, (F.col("micros") / MICROS_PER_HOUR).alias("median_hours")
            ),
            keys,
            "left",
        )
    )


def daily_status_backlog(events: DataFrame) -> DataFrame:
    """Count applications by end-of-day status for every date from the first event to the last.

    Avoids exploding applications to one row per day. An application's last event of a day emits +1 for
    its new status and -1 for its previous one, and running sums of these deltas give the backlog.
    """
    end_of_day_statuses = (
        events.where(is_complete_event())
        .groupBy(
            "application_id",
            F.unix_date(F.col("event_timestamp").cast("date")).alias("day"),
        )
        .agg(
            F.max_by("new_status", F.struct("event_timestamp", "event_id")).alias(
                "entered"
            )
        )
        .withColumn(
            "left",
            F.lag("entered").over(Window.partitionBy("application_id").orderBy("day")),
        )
    )
    deltas = F.array(
        F.struct(F.col("entered").alias("status"), F.lit(1).alias("change")),
        F.struct(F.col("left").alias("status"), F.lit(-1).alias("change")),
    )
    daily_deltas = checkpoint(
        end_of_day_statuses.select("day", F.inline(deltas))
        .where(F.col("status").isNotNull())
        .groupBy("status", "day")
        .agg(F.sum("change").alias("change"))
    )
    last_day = measure(daily_deltas, day=F.max("day"))["day"]
    status_window = Window.partitionBy("status").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "applications": F.sum("change").over(status_window),
            "until": F.coalesce(F.lead("day").over(status_window) - 1, F.lit(last_day)),
        }
    )
    dates = F.sequence(F.date_from_unix_date("day"), F.date_from_unix_date("until"))
    backlog = running_totals.where(F.col("applications") > 0)
    return backlog.select(
        F.explode(dates).alias("snapshot_date"), "status", "applications"
    )


def status_paths(events: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration of each status path, with statuses ordered by first occurrence."""
    first_occurrences = (
        events.where(is_complete_event())
        .groupBy("application_id", "new_status")
        .agg(
            F.min(F.struct("event_timestamp", "event_id")).alias("first"),
            F.max("event_timestamp").alias("last_at"),
        )
    )
    ordered_statuses = F.sort_array(F.collect_list(F.struct("first", "new_status")))[
        "new_status"
    ]
    paths = checkpoint(
        first_occurrences.groupBy("application_id")
        .agg(
            F.array_join(ordered_statuses, " > ").alias("status_path"),
            elapsed_micros(F.min("first.event_timestamp"), F.max("last_at")).alias(
                "micros"
            ),
        )
        .groupBy("status_path")
        .agg(
            F.count("*").alias("applications"),
            (F.avg("micros") / MICROS_PER_DAY).alias("avg_days"),
        )
    )
    share = F.col("applications") / measure(paths, total=F.sum("applications"))["total"]
    return paths.select("status_path", "applications", share.alias("share"), "avg_days")
