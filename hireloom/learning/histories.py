"""Anomaly scoring for application status histories.

The model is a set of frequency tables fitted on all histories: status transitions, transition
durations per department, record completeness and consistency, and event counts per application.
A history's score is the surprisal, in bits, of its least likely step plus that of its length.
All events are included; those with a null timestamp sort last, in arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.analytics.departments import with_department
from hireloom.functions.dates import MICROS_PER_HOUR, elapsed_micros, midnight
from hireloom.functions.numbers import or_zero
from hireloom.functions.recruiting import UNKNOWN_DEPARTMENT
from hireloom.operators.joins import lookup_join
from hireloom.operators.ranking import with_rank_by_count
from hireloom.operators.sequences import SlicedWindow, first, previous
from hireloom.session import materialize

START, NO_STATUS = "(start)", "(none)"
BACKWARDS, UNTIMED = -1, -2
TRANSITION_COLUMNS = ("from_status", "to_status")
STEP_COLUMNS = ("department", *TRANSITION_COLUMNS, "wait", "flaws")
# A department's wait times outweigh the company-wide prior once it has this many applications with a transition.
DEPARTMENT_PRIOR = 50


def score_histories(
    jobs: DataFrame, applications: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each application's anomaly ``score``, main ``reason``, most anomalous step and ``review_rank``."""
    anomalous_steps = _most_anomalous_steps(
        materialize(_distinct_steps(jobs, applications, events))
    )
    summaries = applications.select("application_id", "job_id").join(
        anomalous_steps, "application_id", "left"
    )

    surprisals = {
        "event_count": F.col("length_bits"),
        "rare_move": or_zero("step.move_bits"),
        "odd_timing": or_zero("step.wait_bits"),
        "flawed_record": or_zero("step.flaw_bits"),
    }
    reason = F.coalesce(
        *[
            F.when(bits == F.greatest(*surprisals.values()), name)
            for name, bits in surprisals.items()
        ]
    )
    scored = _with_length_surprisal(
        materialize(summaries.fillna({"event_count": 0}))
    ).select(
        "application_id",
        "job_id",
        "event_count",
        # Rounding to two decimals leaves only a few thousand distinct scores to rank.
        F.round(sum(surprisals.values()), 2).alias("score"),
        reason.alias("reason"),
        F.concat("step.from_status", F.lit(" > "), "step.to_status").alias(
            "oddest_step"
        ),
    )
    return with_rank_by_count(
        scored, [], "score", "review_rank", spread_by="application_id"
    )


def _distinct_steps(
    jobs: DataFrame, applications: DataFrame, events: DataFrame
) -> DataFrame:
    """Deduplicate steps per application so that one looping history can't inflate their frequencies."""
    events = events.withColumn("untimed", F.col("event_timestamp").isNull()).fillna(
        {"new_status": NO_STATUS}
    )
    # Prepend a header row per application and propagate its values to the events to avoid a join.
    headers = with_department(applications, jobs, "left").select(
        "application_id", "department", "apply_date"
    )
    df = events.unionByName(headers, allowMissingColumns=True)
    order_by = ["untimed", "event_timestamp", "event_id"]
    windowed = SlicedWindow.of(
        df, ["application_id"], order_by, derived_from=events
    ).add(
        department=first("department"),
        apply_date=first("apply_date"),
        from_status=previous("new_status"),
        since=previous("event_timestamp"),
    )

    hours = (
        elapsed_micros(F.coalesce("since", midnight("apply_date")), "event_timestamp")
        / MICROS_PER_HOUR
    )
    wait_bucket = (
        F.when(F.col("untimed"), UNTIMED)
        .when(hours < 0, BACKWARDS)
        .otherwise(or_zero(_log2_bucket(hours)))
    )
    quality_flags = F.struct(
        "untimed",
        (F.col("new_status") == NO_STATUS).alias("no_status"),
        (~F.col("old_status").eqNullSafe(F.col("from_status"))).alias(
            "other_old_status"
        ),
    )
    return (
        windowed.rows.where(F.col("untimed").isNotNull())
        .withColumns(
            {
                "to_status": F.col("new_status"),
                "wait": wait_bucket,
                "flaws": quality_flags,
            }
        )
        .fillna({"department": UNKNOWN_DEPARTMENT, "from_status": START})
        .groupBy("application_id", *STEP_COLUMNS)
        .agg(F.count("*").alias("events"))
    )


def _most_anomalous_steps(steps: DataFrame) -> DataFrame:
    surprisal_cols = ("move_bits", "wait_bits", "flaw_bits")
    top_step = F.max(
        F.struct(
            sum(map(F.col, surprisal_cols)).alias("bits"),
            *surprisal_cols,
            *TRANSITION_COLUMNS,
        )
    )
    return (
        lookup_join(
            steps,
            materialize(_step_surprisal(steps)),
            STEP_COLUMNS,
            spread_by="application_id",
        )
        .groupBy("application_id")
        .agg(F.sum("events").alias("event_count"), top_step.alias("step"))
    )


def _step_surprisal(steps: DataFrame) -> DataFrame:
    """Fit the model: one row per step type, with the surprisal of its transition, wait time and quality flags."""
    p_transition = _total_count_by(*TRANSITION_COLUMNS) / (
        _total_count_by("from_status") + 1
    )
    wait_prior = _total_count_by(*TRANSITION_COLUMNS, "wait") / _total_count_by(
        *TRANSITION_COLUMNS
    )
    p_wait = (F.col("count") + DEPARTMENT_PRIOR * wait_prior) / (
        _total_count_by(*TRANSITION_COLUMNS, "department") + DEPARTMENT_PRIOR
    )
    probabilities = {
        "move_bits": p_transition,
        "wait_bits": p_wait,
        "flaw_bits": _total_count_by("flaws") / _total_count_by(),
    }
    return (
        steps.groupBy(*STEP_COLUMNS)
        .count()
        .select(
            *STEP_COLUMNS, *[_bits(p).alias(name) for name, p in probabilities.items()]
        )
    )


def _with_length_surprisal(summaries: DataFrame) -> DataFrame:
    """Add the surprisal of each history's length. Log2 bucketing limits the broadcast table to 64 rows."""
    bucketed = summaries.withColumn("length", _log2_bucket(F.col("event_count")))
    lengths = (
        bucketed.groupBy("length")
        .count()
        .select(
            "length", _bits(F.col("count") / _total_count_by()).alias("length_bits")
        )
    )
    return bucketed.join(F.broadcast(lengths), "length")


def _total_count_by(*keys: str) -> Column:
    return F.sum("count").over(Window.partitionBy(*keys))


def _log2_bucket(value: Column) -> Column:
    return F.floor(F.log2(value + 1))


def _bits(probability: Column) -> Column:
    return -F.log2(probability)
