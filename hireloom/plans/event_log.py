"""Incremental appends to the event log or event fact table. Cost scales with the batch, not the table size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from hireloom.operators.merge import IdRange, time_literal
from hireloom.sources.periods import day_of
from hireloom.sources.table import Table, Version


class EventAppend:
    """A single append of a subset of ``records``, ordered by ``order_col``, to ``base_version`` of an event table.

    Duplicate events always share a timestamp, however old, so ``stored`` holds only the existing
    events for the batch's dates. The maximum id is saved with each append to avoid a scan.
    ``days`` optionally provides the precomputed ``daily_aggregates`` of the records, grouped by ``day``.
    """

    def __init__(
        self,
        table: Table,
        base_version: Version,
        records: DataFrame,
        order_col: str,
        days: Sequence[Row] | None = None,
    ):
        self._table = table
        self._base = base_version
        self._order = order_col
        if days is None:
            days = (
                records.groupBy(day_of("event_timestamp").alias("day"))
                .agg(*daily_aggregates(order_col))
                .collect()
            )
        self._days = days
        self.stored = table.read_days([row.day for row in self._days], base_version)

    def stage(self, new_records: DataFrame, created_at: datetime) -> Version:
        """Add event ids and ``created_at`` to ``new_records``, and write them without committing."""
        order_bounds = [
            bound
            for row in self._days
            for bound in (row.lowest, row.highest)
            if bound is not None
        ]
        id_range = IdRange(
            self._highest_id(),
            min(order_bounds, default=0),
            max(order_bounds, default=0),
        )
        rows_per_day = {row.day: row.rows for row in self._days}
        new_events = id_range.number(new_records, "event_id", self._order).withColumn(
            "created_at", time_literal(created_at)
        )
        staged = self._table.stage_append(new_events, self._base, rows_per_day)
        appended = replace(
            staged,
            parts=[part for part in staged.parts if part not in self._base.parts],
        )
        max_new_id = self._highest_id_in(appended)
        append_metadata = {
            "highest_id": max(id_range.last_id, max_new_id),
            "appended_in": staged.number + 1,
        }
        # New ids are positive, so 0 means no rows were added. Keep the base parts then, to avoid adding an empty directory.
        return replace(
            staged if max_new_id else self._base, notes=staged.notes | append_metadata
        )

    def _highest_id(self) -> int:
        base_version = self._base
        return (
            base_version.notes["highest_id"]
            if was_last_changed_by_append(base_version)
            else self._highest_id_in(base_version)
        )

    def _highest_id_in(self, version: Version) -> int:
        if not version.parts:
            return 0
        max_id_row = (
            self._table.read(version)
            .select("event_id")
            .where("event_id > 0")
            .orderBy(F.desc("event_id"))
            .first()
        )
        return max_id_row.event_id if max_id_row else 0


def daily_aggregates(order_col: str) -> list[Column]:
    """Return the per-day aggregates an append needs: the row count and the min and max of ``order_col``."""
    return [
        F.count("*").alias("rows"),
        F.min(order_col).alias("lowest"),
        F.max(order_col).alias("highest"),
    ]


def was_last_changed_by_append(version: Version) -> bool:
    """Return whether ``version`` was produced solely by an ``EventAppend``, so its append metadata is still valid."""
    return version.notes.get("appended_in") == version.number
