"""Starting a stream job by name, on a folder of arriving files and an installation."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hireloom.plans.ingest import read_raw_layer
from hireloom.plans.layout import Layout
from hireloom.schemas import (
    RAW_APPLICATIONS,
    RAW_EVENTS,
    SRC_CANDIDATES,
    SRC_EVENTS,
    SRC_EVENT_LINES,
)
from hireloom.sources.datasets import read_candidate_files, read_event_files
from hireloom.sources.files import UnreadableSource, read_lines
from hireloom.streaming.job import StreamJob, file_stream, parquet_stream
from hireloom.streaming.loads import (
    CandidateUpserter,
    EventDeduplicator,
    EventLoader,
    FeedMonitor,
)
from hireloom.streaming.metrics import (
    DailyStatusCounts,
    DepartmentMetric,
    LiveTimeToHire,
)
from hireloom.streaming.watchers import (
    EarlyHireAlerts,
    OfferOutcomes,
    StalledApplications,
    StatusBursts,
)

# Parquet input schema for each job.
INPUTS = {
    EventLoader: SRC_EVENTS,
    EventDeduplicator: SRC_EVENTS,
    CandidateUpserter: SRC_CANDIDATES,
    FeedMonitor: SRC_EVENT_LINES,
    DailyStatusCounts: RAW_EVENTS,
    LiveTimeToHire: RAW_EVENTS,
    OfferOutcomes: RAW_EVENTS,
    StalledApplications: RAW_EVENTS,
    StatusBursts: RAW_EVENTS,
}
# Readers for the jobs that also accept raw source files.
FILE_READERS = {
    EventLoader: read_event_files,
    EventDeduplicator: read_event_files,
    CandidateUpserter: read_candidate_files,
    FeedMonitor: read_lines,
}
STREAMS = {job.name: job for job in (*INPUTS, EarlyHireAlerts)}


@dataclass(frozen=True)
class Inbox:
    """A landing directory. Files must be added atomically, for example by a move."""

    folder: str
    source_files: bool = False
    """Whether the files are raw JSON or JSON Lines, rather than Parquet."""
    batch_files: int | None = None
    """Maximum number of files per micro-batch."""


def run_stream(
    spark: SparkSession,
    name: str,
    inbox: Inbox,
    layout: Layout,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Run the job ``name`` on the files in ``inbox``, and return its main table.

    ``early_hire_alerts`` reads the ``applications`` and ``events`` subdirectories of the inbox.
    """
    job_class = STREAMS[name]
    if inbox.source_files and job_class not in FILE_READERS:
        raise UnreadableSource(f"{name} reads only Parquet files.")
    if job_class is EarlyHireAlerts:
        job = EarlyHireAlerts(spark, layout.reports)
        applications = parquet_stream(
            spark, f"{inbox.folder}/applications", RAW_APPLICATIONS, inbox.batch_files
        )
        events = parquet_stream(
            spark, f"{inbox.folder}/events", RAW_EVENTS, inbox.batch_files
        )
        job.run_on_both(applications, events, trigger_interval)
    elif inbox.source_files:
        job = _create_job(spark, job_class, layout)
        job.run_on_files(
            file_stream(spark, inbox.folder, inbox.batch_files),
            partial(FILE_READERS[job_class], spark),
            trigger_interval,
        )
    else:
        job = _create_job(spark, job_class, layout)
        job.run(
            parquet_stream(spark, inbox.folder, INPUTS[job_class], inbox.batch_files),
            trigger_interval,
        )
    return job.result()


def _create_job(
    spark: SparkSession, job_class: type[StreamJob], layout: Layout
) -> StreamJob:
    raw = read_raw_layer(spark, layout)
    if job_class is EventLoader:
        return EventLoader(spark, layout)
    if job_class is CandidateUpserter:
        return CandidateUpserter(spark, layout.reports, raw.candidates)
    if issubclass(job_class, DepartmentMetric):
        return job_class(spark, layout.reports, raw.jobs, raw.applications)
    return job_class(spark, layout.reports)
