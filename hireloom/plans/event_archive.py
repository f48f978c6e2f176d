"""The event log stored as Parquet, partitioned by event date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators.joins import prefilter_by_keys
from hireloom.schemas import RAW_EVENTS, TableSpec
from hireloom.sources.table import Table

EVENTS_BY_DATE = TableSpec(
    "events_by_date",
    RAW_EVENTS.columns | {"event_date": "date"},
    key=("event_id",),
    partition_by=("event_date",),
)


class EventArchive:
    """Events partitioned by date, with a null partition for events without a timestamp."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.table = Table(spark, namespace, EVENTS_BY_DATE)

    def add(self, events: DataFrame) -> None:
        """Append events whose id isn't already stored, reading only the affected partitions.

        Late-arriving events are appended to their partitions as new files; existing files are never rewritten.
        """
        dated_events = events.withColumn(
            "event_date", F.col("event_timestamp").cast("date")
        )
        existing_ids = self.table.read_partitions_of(dated_events).select("event_id")
        self.table.append(
            dated_events.join(
                prefilter_by_keys(existing_ids, dated_events, ["event_id"]),
                "event_id",
                "left_anti",
            )
        )

    def between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the events in an inclusive date range, using partition pruning."""
        return self.table.read().where(
            F.col("event_date").between(start_date, end_date)
        )

    def partition_summary(self) -> DataFrame:
        """Return the event count, distinct application count, and event id range of each partition."""
        return (
            self.table.read()
            .groupBy("event_date")
            .agg(
                F.count("*").alias("event_count"),
                F.count_distinct("application_id").alias("application_count"),
                F.min("event_id").alias("min_event_id"),
                F.max("event_id").alias("max_event_id"),
            )
        )
