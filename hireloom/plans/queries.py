"""Sandboxed runs of the ingestion and warehouse jobs on a directory of ``raw_*`` and ``src_*`` tables.

Each function takes ``(spark, data_dir)``, runs its job in a new installation in the shared directory,
and returns the output. ``data_dir`` is never modified. Timestamps are fixed by default, so that
results are reproducible across runs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.numbers import or_false
from hireloom.operators.frames import union_with_label
from hireloom.operators.merge import time_literal
from hireloom.plans import ingest as loading, models, warehouse
from hireloom.plans.event_archive import EventArchive
from hireloom.plans.ingest import Load, LoadedTable, create_sandbox_installation
from hireloom.plans.layout import Layout
from hireloom.plans.warehouse import Warehouse
from hireloom.schemas import (
    FCT_APPLICATIONS,
    LIFECYCLE_COLUMNS,
    RAW_EVENTS,
    WAREHOUSE_TABLES,
)
from hireloom.session import run_concurrently, materialize, new_folder
from hireloom.sources.datasets import Datasets, read_delivery, read_event_feed, read_raw
from hireloom.sources.event_lines import validate_event_lines
from hireloom.sources.table import Table

BUILD_TIME = datetime(2025, 10, 2)
LOAD_TIME = datetime(2026, 1, 1)


def ingest_all_sources(
    spark: SparkSession, data_dir: str, at: datetime = LOAD_TIME
) -> DataFrame:
    """Load all five sources and return the record count reconciliation report."""
    return loading.build_load_report(_load(spark, data_dir, at, *loading.ALL_SOURCES))


def ingest_jobs(
    spark: SparkSession, data_dir: str, at: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert jobs using the latest record per key and return the table."""
    return _load(spark, data_dir, at, "jobs")["jobs"].after


def ingest_candidates(
    spark: SparkSession, data_dir: str, at: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert candidates and return the table. Contact details and skills are updated; names are immutable."""
    return _load(spark, data_dir, at, "candidates")["candidates"].after


def ingest_education(
    spark: SparkSession, data_dir: str, at: datetime = LOAD_TIME
) -> DataFrame:
    """Append valid education records in excess of their stored occurrence counts and return the table."""
    return _load(spark, data_dir, at, "education")["education"].after


def ingest_applications(
    spark: SparkSession, data_dir: str, at: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert applications and return the table. For an existing key, only the apply date is updated."""
    return _load(spark, data_dir, at, "applications")["applications"].after


def ingest_workflow_events(
    spark: SparkSession, data_dir: str, at: datetime = LOAD_TIME
) -> DataFrame:
    """Load events and return the event log. Late-arriving events are appended; replays are skipped."""
    return _load(spark, data_dir, at, "workflow_events")["workflow_events"].after


def validate_delivery(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each record that a load would reject, with the reason."""
    output_dir = new_folder(spark, "validation")
    stored = read_raw(spark, data_dir)
    delivery = read_delivery(spark, data_dir)
    return loading.validate(
        stored, delivery, f"{output_dir}/accepted", f"{output_dir}/rejected", strict
    )


def read_event_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each line of the JSON Lines feed with its outcome and event fields; invalid lines are quarantined."""
    return validate_event_lines(
        read_event_feed(spark, data_dir), new_folder(spark, "quarantine"), strict=strict
    )


def dim_job(spark: SparkSession, data_dir: str, at: datetime = BUILD_TIME) -> DataFrame:
    """Build the job dimension, trimming departments and replacing blank ones with Unknown."""
    return _new_warehouse(spark).refresh_jobs(read_raw(spark, data_dir), at)


def dim_candidate(
    spark: SparkSession, data_dir: str, at: datetime = BUILD_TIME
) -> DataFrame:
    """Build the candidate dimension, with each candidate's education nested in one column."""
    return _new_warehouse(spark).refresh_candidates(read_raw(spark, data_dir), at)


def fct_workflow_events(
    spark: SparkSession, data_dir: str, at: datetime = BUILD_TIME
) -> DataFrame:
    """Build the event fact table: complete, deduplicated status changes with a surrogate key."""
    return _new_warehouse(spark).refresh_events(read_raw(spark, data_dir), at)


def fct_applications(
    spark: SparkSession, data_dir: str, at: datetime = BUILD_TIME
) -> DataFrame:
    """Build the application fact table: one lifecycle row per application, flagging hires before the apply date."""
    return _new_warehouse(spark).refresh_applications(read_raw(spark, data_dir), at)


def refresh_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the job dimension from the stored jobs, then refresh it after loading the delivery."""
    return _build_load_refresh(spark, data_dir, Warehouse.refresh_jobs, "jobs")


def refresh_dim_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the candidate dimension from the stored tables, then refresh it after loading the delivery."""
    return _build_load_refresh(
        spark, data_dir, Warehouse.refresh_candidates, "candidates", "education"
    )


def refresh_fct_workflow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event fact table from the stored log, then append to it after loading the delivery."""
    return _build_load_refresh(
        spark, data_dir, Warehouse.refresh_events, "workflow_events"
    )


def refresh_fct_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the application fact table from the stored tables, then refresh it after loading the delivery."""
    return _build_load_refresh(
        spark,
        data_dir,
        Warehouse.refresh_applications,
        "applications",
        "workflow_events",
    )


def purge_incomplete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the event log after deleting events missing an application, new status or timestamp."""
    events_copy = Table(spark, new_folder(spark, "purge"), RAW_EVENTS)
    events_copy.append(read_raw(spark, data_dir).events)
    warehouse.purge_incomplete_events(events_copy)
    return events_copy.read()


def partition_events_by_date(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = datetime(2025, 9, 1),
) -> DataFrame:
    """Archive the event log by date in two loads, replay the second load, and summarize each partition."""
    events = read_raw(spark, data_dir).events
    in_first_load = or_false(F.col("created_at") < time_literal(second_load_from))
    archive = EventArchive(spark, new_folder(spark, "archive"))
    for load_filter in (in_first_load, ~in_first_load, ~in_first_load):
        archive.add(events.where(load_filter))
    return archive.partition_summary()


def _load(
    spark: SparkSession, data_dir: str, at: datetime, *sources: str
) -> dict[str, LoadedTable]:
    return loading.ingest(
        spark, Load(data_dir, at, sources), create_sandbox_installation(spark, data_dir)
    )


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_folder(spark, "warehouse"))


def _build_load_refresh(
    spark: SparkSession,
    data_dir: str,
    refresh: Callable[[Warehouse, Datasets, datetime], DataFrame],
    *sources: str,
) -> DataFrame:
    """Run the initial build and the load concurrently, then refresh. This is safe as the build reads only existing files."""
    target = _new_warehouse(spark)
    initial_build = partial(refresh, target, read_raw(spark, data_dir), BUILD_TIME)
    load = partial(_load, spark, data_dir, LOAD_TIME, *sources)
    _, loaded = run_concurrently(spark, lambda step: step(), [initial_build, load])
    return refresh(target, Datasets(lambda name: loaded[name].after), LOAD_TIME)
