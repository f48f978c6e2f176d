"""Data quality checks exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the raw tables, the source delivery, or both, depending on the check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireloom.quality import timelines
from hireloom.schemas import SOURCES
from hireloom.session import new_folder
from hireloom.sources.datasets import read_delivery, read_raw
from hireloom.sources.table import publish


def broken_status_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status changes that don't start from the application's previous status."""
    return timelines.broken_status_chains(read_raw(spark, data_dir).events)


def timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logical inconsistencies across jobs, applications and events."""
    raw = read_raw(spark, data_dir)
    return timelines.timeline_anomalies(raw.jobs, raw.applications, raw.events)


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose application or event count is far above or below the baseline for that weekday."""
    raw = read_raw(spark, data_dir)
    return timelines.daily_volume_anomalies(raw.applications, raw.events)


def event_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between event date and ingestion for each load date."""
    return timelines.event_arrival_lag(read_raw(spark, data_dir).events)
