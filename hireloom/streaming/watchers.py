"""Streaming jobs that monitor applications. Results are independent of arrival order and batch boundaries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    elapsed_micros,
    epoch_micros,
)
from hireloom.functions.numbers import or_false, integer_divide
from hireloom.functions.recruiting import (
    FINAL_STATUSES,
    HIRED,
    OFFER,
    before_apply_date,
    is_complete_event,
    moved_to,
)
from hireloom.operators.joins import lookup_join
from hireloom.schemas import TIME, TableSpec, text
from hireloom.sources.table import Table, Version
from hireloom.streaming.job import MicroBatch, StreamJob

_STATUS_CHANGE_COLUMNS = text("application_id", "new_status") | {
    "event_timestamp": TIME,
    "event_id": "bigint",
}

ALERTS = TableSpec(
    "early_hire_alerts",
    {"event_id": "bigint"}
    | text("application_id", "job_id", "candidate_id")
    | {"apply_date": "date", "event_timestamp": TIME, "days_early": "int"},
)
KNOWN_APPLICATIONS = TableSpec(
    "known_applications",
    text("application_id", "job_id", "candidate_id") | {"apply_date": "date"},
)
PENDING_HIRES = TableSpec(
    "waiting_hires",
    {"event_id": "bigint", "application_id": "string", "event_timestamp": TIME},
)
OFFERS_AND_DECISIONS = TableSpec("offers_and_decisions", _STATUS_CHANGE_COLUMNS)
OFFER_OUTCOMES = TableSpec(
    "offer_outcomes",
    {
        "application_id": "string",
        "offered_at": TIME,
        "outcome": "string",
        "decided_at": TIME,
    },
    key=("application_id",),
)
LAST_EVENTS = TableSpec("last_events", _STATUS_CHANGE_COLUMNS, key=("application_id",))
ACTIVITY_SLOTS = TableSpec(
    "activity_slots",
    {
        "application_id": "string",
        "slot": "bigint",
        "first_at": TIME,
        "last_at": TIME,
        "event_count": "bigint",
    },
)
BURSTS = TableSpec(
    "status_bursts",
    {
        "application_id": "string",
        "burst_start": TIME,
        "burst_end": TIME,
        "event_count": "bigint",
    },
    key=("application_id", "burst_start"),
)


class EarlyHireAlerts(StreamJob):
    """Joins the application and event streams, and alerts on hires dated before the apply date.

    Either side may arrive first, with unbounded delay, so state holds each application once, plus any
    hire that arrived before its application. Hires with a skewed join key are distributed across tasks.
    """

    name = ALERTS.name

    def run_on_both(
        self,
        applications: DataFrame,
        events: DataFrame,
        trigger_interval: str | None = None,
    ) -> None:
        """Call ``run`` on the union of the applications and the hire events."""
        hires = events.where(moved_to(HIRED) & is_complete_event()).select(
            *PENDING_HIRES.columns
        )
        self.run(
            applications.select(*KNOWN_APPLICATIONS.columns).unionByName(
                hires, allowMissingColumns=True
            ),
            trigger_interval,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch: MicroBatch) -> None:
        alerts_table, applications_table, pending_table = map(
            self.table, (ALERTS, KNOWN_APPLICATIONS, PENDING_HIRES)
        )
        is_hire = F.col("event_timestamp").isNotNull()
        hires = batch.rows.where(is_hire).select(*PENDING_HIRES.columns)
        new_applications = batch.rows.where(~is_hire).select(
            *KNOWN_APPLICATIONS.columns
        )
        applications = applications_table.read().union(new_applications)

        def join_applications(
            hires: DataFrame, applications: DataFrame, how: str = "inner"
        ) -> DataFrame:
            return lookup_join(
                hires, applications, "application_id", how, spread_by="event_id"
            )

        matched_hires = join_applications(hires, applications).unionByName(
            join_applications(pending_table.read(), new_applications)
        )
        days_early = F.datediff("apply_date", F.col("event_timestamp").cast("date"))
        early_hires = matched_hires.where(
            before_apply_date("event_timestamp")
        ).withColumn("days_early", days_early)
        batch.commit(
            {
                alerts_table: lambda: alerts_table.stage_append(early_hires),
                pending_table: lambda: pending_table.stage_append(
                    join_applications(hires, applications, "left_anti")
                ),
                applications_table: lambda: applications_table.stage_append(
                    new_applications
                ),
            }
        )

    def result(self) -> DataFrame:
        return self.table(ALERTS).read()


class OfferOutcomes(StreamJob):
    """Tracks the outcome of each application's first offer: an on-time decision, 'pending' or 'expired'.

    All offers and decisions are retained, since a late-arriving earlier offer shifts the decision window.
    """

    name = "offer_outcomes"

    def __init__(self, spark: SparkSession, namespace: str, days_to_decide: int = 14):
        super().__init__(spark, namespace)
        self.window_micros = days_to_decide * MICROS_PER_DAY

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(F.col("event_timestamp").isNotNull()).select(
            *_STATUS_CHANGE_COLUMNS
        )

    def apply(self, batch: MicroBatch) -> None:
        history_table = self.table(OFFERS_AND_DECISIONS)
        outcomes_table = self.table(OFFER_OUTCOMES)
        new_events = batch.rows.where(moved_to(OFFER, *FINAL_STATUSES))
        watermark = _advance_watermark(outcomes_table, batch)
        is_overdue = F.lit(watermark) - epoch_micros("offered_at") > self.window_micros

        recomputed = self._decisions(history_table.read(), new_events)
        expired = _filter_by_event_applications(
            outcomes_table.read().where((F.col("outcome") == "pending") & is_overdue),
            new_events,
            "left_anti",
        )
        outcome = F.when(F.col("decided_at").isNotNull(), F.col("outcome")).when(
            is_overdue, "expired"
        )
        updates = recomputed.unionByName(expired).withColumn(
            "outcome", outcome.otherwise("pending")
        )
        batch.commit(
            {
                outcomes_table: lambda: _with_watermark(
                    outcomes_table.stage_patch(updates), watermark
                ),
                history_table: lambda: history_table.stage_append(new_events),
            }
        )

    def result(self) -> DataFrame:
        return self.table(OFFER_OUTCOMES).read()

    def _decisions(self, history: DataFrame, new_events: DataFrame) -> DataFrame:
        """Return the first offer and its first on-time decision, if any, for each application in ``new_events``."""
        events = _filter_by_event_applications(history, new_events).unionByName(
            new_events
        )
        first_offer = F.min("event_timestamp").alias("offered_at")
        offers = (
            events.where(moved_to(OFFER)).groupBy("application_id").agg(first_offer)
        )
        is_in_window = elapsed_micros("offered_at", "event_timestamp").between(
            0, self.window_micros
        )
        first_decision = F.min(
            F.when(moved_to(*FINAL_STATUSES) & is_in_window, _status_change())
        )
        return (
            lookup_join(
                events,
                offers,
                "application_id",
                spread_by="event_id",
                derived_from=history.unionByName(new_events),
            )
            .groupBy("application_id", "offered_at")
            .agg(
                first_decision["new_status"].alias("outcome"),
                first_decision["event_timestamp"].alias("decided_at"),
            )
        )


class StalledApplications(StreamJob):
    """Finds undecided applications whose last status change is more than ``idle_days`` before the latest event.

    State holds each application's last event and the high watermark. Idle days are computed at read time,
    so a batch writes only the applications it contains.
    """

    name = "stalled_applications"

    def __init__(self, spark: SparkSession, namespace: str, idle_days: int = 30):
        super().__init__(spark, namespace)
        self.idle_micros = idle_days * MICROS_PER_DAY

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(is_complete_event()).select(*_STATUS_CHANGE_COLUMNS)

    def apply(self, batch: MicroBatch) -> None:
        last_events_table = self.table(LAST_EVENTS)
        latest_events = (
            _filter_by_event_applications(last_events_table.read(), batch.rows)
            .unionByName(batch.rows)
            .groupBy("application_id")
            .agg(F.max(_status_change()).alias("last"))
            .select("application_id", "last.*")
        )
        watermark = _advance_watermark(last_events_table, batch)
        batch.commit(
            {
                last_events_table: lambda: _with_watermark(
                    last_events_table.stage_patch(latest_events), watermark
                )
            }
        )

    def result(self) -> DataFrame:
        last_events_table = self.table(LAST_EVENTS)
        version = last_events_table.current()
        idle_duration = F.lit(version.notes.get("clock", 0)) - epoch_micros(
            "event_timestamp"
        )
        return (
            last_events_table.read(version)
            .where(~moved_to(*FINAL_STATUSES) & (idle_duration > self.idle_micros))
            .select(
                "application_id",
                "new_status",
                "event_timestamp",
                integer_divide(idle_duration, MICROS_PER_DAY).cast("int"),
            )
            .toDF("application_id", "status", "last_event_at", "idle_days")
        )


class StatusBursts(StreamJob):
    """Sessionizes each application's events into bursts of two or more, with gaps under ``gap_minutes``.

    Events are pre-aggregated into time slots of that length. A slot can't span a session gap, so bursts
    are built from slots, whose count is bounded even for a hot key. Only changed bursts are written;
    a burst that was merged into another remains as a tombstone with an event count of zero.
    """

    name = "status_bursts"

    def __init__(self, spark: SparkSession, namespace: str, gap_minutes: int = 30):
        super().__init__(spark, namespace)
        self.gap_micros = gap_minutes * MICROS_PER_MINUTE

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(F.col("event_timestamp").isNotNull()).select(
            "application_id", "event_timestamp"
        )

    def apply(self, batch: MicroBatch) -> None:
        slots_table = self.table(ACTIVITY_SLOTS)
        bursts_table = self.table(BURSTS)
        event_micros = epoch_micros("event_timestamp")
        slot_start = event_micros - F.pmod(event_micros, F.lit(self.gap_micros))
        event_slots = batch.rows.select(
            "application_id", slot_start, "event_timestamp", "event_timestamp", F.lit(1)
        )
        event_slots = event_slots.toDF(*ACTIVITY_SLOTS.columns)
        updated_bursts = self._bursts(
            _merge_slots(
                _filter_by_event_applications(
                    slots_table.read(), batch.rows
                ).unionByName(event_slots)
            )
        )
        previous_bursts = _filter_by_event_applications(
            bursts_table.read(), batch.rows
        ).select(*BURSTS.key, F.col("event_count").alias("earlier"))
        joined = updated_bursts.join(previous_bursts, list(BURSTS.key), "full").fillna(
            0, ["event_count", "earlier"]
        )
        batch.commit(
            {
                bursts_table: lambda: bursts_table.stage_patch(
                    joined.where("event_count != earlier")
                ),
                slots_table: lambda: slots_table.stage_append(
                    _merge_slots(event_slots)
                ),
            }
        )

    def result(self) -> DataFrame:
        return self.table(BURSTS).read().where("event_count > 0")

    def _bursts(self, slots: DataFrame) -> DataFrame:
        window = Window.partitionBy("application_id").orderBy("slot")
        is_new_session = or_false(
            elapsed_micros(F.lag("last_at").over(window), "first_at") >= self.gap_micros
        )
        return (
            slots.withColumn("after_gap", is_new_session)
            .withColumn("run", F.count_if("after_gap").over(window))
            .groupBy("application_id", "run")
            .agg(F.min("first_at"), F.max("last_at"), F.sum("event_count"))
            .drop("run")
            .toDF(*BURSTS.columns)
            .where(F.col("event_count") >= 2)
        )


def _merge_slots(slots: DataFrame) -> DataFrame:
    merged = slots.groupBy("application_id", "slot").agg(
        F.min("first_at"), F.max("last_at"), F.sum("event_count")
    )
    return merged.toDF(*ACTIVITY_SLOTS.columns)


def _status_change() -> Column:
    return F.struct("event_timestamp", "event_id", "new_status")


def _filter_by_event_applications(
    state: DataFrame, events: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter ``state`` to the applications in ``events``, or exclude them with 'left_anti'."""
    application_ids = events.select("application_id").distinct()
    return lookup_join(
        state, application_ids, "application_id", how, spread_by=state.columns
    )


def _advance_watermark(table: Table, batch: MicroBatch) -> int:
    """Return the maximum event time seen so far, in microseconds. ``_with_watermark`` stores it with the table."""
    batch_max = batch.rows.agg(epoch_micros(F.max("event_timestamp"))).first()[0]
    return max(batch_max, table.notes.get("clock", batch_max))


def _with_watermark(staged: Version, watermark: int) -> Version:
    return replace(staged, notes=staged.notes | {"clock": watermark})
