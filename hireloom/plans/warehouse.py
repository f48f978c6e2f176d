"""Build and refresh the star schema tables.

Each refresh creates its table if it is missing and commits independently. Refreshes are safe to
retry, so an interrupted build can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.recruiting import is_complete_event
from hireloom.operators.merge import unseen, upsert, get_upsert_changes
from hireloom.plans import models
from hireloom.plans.event_log import EventAppend, was_last_changed_by_append
from hireloom.schemas import (
    ANOMALY_FLAG,
    DIM_CANDIDATE,
    DIM_JOB,
    EVENT_NATURAL_KEY,
    FCT_APPLICATIONS,
    FCT_EVENTS,
    TableSpec,
)
from hireloom.session import run_concurrently, materialize, measure
from hireloom.sources.datasets import Datasets
from hireloom.sources.table import Table

log = logging.getLogger(__name__)


class Warehouse:
    """The two dimension tables and two fact tables in the ``namespace`` directory."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.namespace, spec)

    def refresh(self, raw: Datasets, refresh_time: datetime) -> dict[str, DataFrame]:
        """Refresh all four tables from the raw layer and return them keyed by name."""
        steps = {
            DIM_JOB.name: self.refresh_jobs,
            DIM_CANDIDATE.name: self.refresh_candidates,
            FCT_EVENTS.name: self.refresh_events,
            FCT_APPLICATIONS.name: self.refresh_applications,
        }
        return dict(
            zip(
                steps,
                run_concurrently(
                    self.spark, lambda step: step(raw, refresh_time), steps.values()
                ),
            )
        )

    def refresh_jobs(self, raw: Datasets, refresh_time: datetime) -> DataFrame:
        """Upsert the job dimension. Attributes are overwritten and no history is kept (SCD Type 1)."""
        return self._upsert(
            self.table(DIM_JOB), models.build_job_rows(raw.jobs), refresh_time
        )

    def refresh_candidates(self, raw: Datasets, refresh_time: datetime) -> DataFrame:
        """Upsert the candidate dimension. Names are immutable after insert."""
        return self._upsert(
            self.table(DIM_CANDIDATE),
            models.build_candidate_rows(raw.candidates, raw.education),
            refresh_time,
        )

    def refresh_applications(self, raw: Datasets, refresh_time: datetime) -> DataFrame:
        """Upsert the application fact table.

        Job, candidate and apply date are immutable after insert, while the anomaly flag is computed
        from the raw layer's apply date, including any corrections.
        """
        fact = self.table(FCT_APPLICATIONS)
        add_anomaly_column(fact)
        return self._upsert(
            fact,
            models.build_application_rows(raw.applications, raw.events),
            refresh_time,
        )

    def update_applications(
        self, lifecycles: DataFrame, refresh_time: datetime, **metadata: Any
    ) -> None:
        """Upsert ``lifecycles`` using the same rules as ``refresh_applications``, writing only those rows."""
        fact = self.table(FCT_APPLICATIONS)
        add_anomaly_column(fact)
        incoming = lifecycles.select(*FCT_APPLICATIONS.fields)
        fact.patch(
            get_upsert_changes(
                fact.read_for(incoming), incoming, fact.spec, refresh_time
            ),
            **metadata,
        )

    def refresh_events(self, raw: Datasets, refresh_time: datetime) -> DataFrame:
        """Append complete status changes missing from the event fact table. Existing rows keep their ids."""
        fact = self.table(FCT_EVENTS)
        if fact.exists() and not was_last_changed_by_append(fact.current()):
            purge_incomplete_events(fact)
        events, checkpoint = _get_events_since_refresh(raw.events, fact.notes)
        complete = events.where(is_complete_event()).drop("created_at")
        append = EventAppend(fact, fact.current(), events, "event_id")
        fact.commit(
            append.stage(
                unseen(append.stored, complete, EVENT_NATURAL_KEY, "event_id"),
                refresh_time,
            ),
            **checkpoint,
        )
        return fact.read()

    @staticmethod
    def _upsert(table: Table, incoming: DataFrame, refresh_time: datetime) -> DataFrame:
        table.replace(upsert(table.read(), incoming, table.spec, refresh_time))
        return table.read()


def _get_events_since_refresh(
    events: DataFrame, metadata: dict[str, Any]
) -> tuple[DataFrame, dict[str, Any]]:
    """Return the events above the fact table's high-water mark and the checkpoint to commit with them.

    Loads only append higher ids. If the row count up to the mark has changed anyway, return the full log.
    """
    checkpoint_aggs = {"highest_log_id": F.max("event_id"), "log_rows": F.count("*")}
    if (high_water_mark := metadata.get("highest_log_id")) is not None:
        # Both the filter and the count use Parquet statistics, so earlier events aren't scanned.
        new_events = materialize(events.where(F.col("event_id") > high_water_mark))
        new_stats = measure(new_events, **checkpoint_aggs)
        total_rows = events.count()
        if total_rows == metadata["log_rows"] + new_stats["log_rows"]:
            new_high_water_mark = (
                new_stats["highest_log_id"]
                if new_stats["log_rows"]
                else high_water_mark
            )
            return new_events, {
                "highest_log_id": new_high_water_mark,
                "log_rows": total_rows,
            }
    return events, measure(events, **checkpoint_aggs)


def purge_incomplete_events(events: Table) -> int:
    """Delete events missing an application, new status or timestamp, and return the number deleted."""
    deleted_count = events.delete_where(~is_complete_event())
    log.info("Purged %d incomplete event(s) from %s", deleted_count, events.spec.name)
    return deleted_count


def add_anomaly_column(fact: Table) -> bool:
    """Add the anomaly flag to an older application fact table, defaulting to false. No-op if the column exists."""
    return fact.add_column(ANOMALY_FLAG, "boolean", False)


def backfill_anomaly_flag(fact: Table) -> None:
    """Recompute the anomaly flag from the fact table's own dates, writing only the rows whose flag changes."""
    flag = models.lifecycle_columns()[ANOMALY_FLAG]
    fact.patch(
        fact.read()
        .where(~F.col(ANOMALY_FLAG).eqNullSafe(flag))
        .withColumn(ANOMALY_FLAG, flag)
    )
