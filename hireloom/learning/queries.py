"""ML model entry points. Each takes ``(spark, data_dir)``, where ``data_dir`` contains the raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hireloom.learning import (
    departments,
    forecast,
    hires,
    histories,
    identities,
    segments,
)
from hireloom.sources.datasets import read_raw

TEST_FROM = date(2025, 6, 1)
TEST_BEFORE = date(2025, 8, 1)


def predict_hire(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    test_before: date = TEST_BEFORE,
) -> DataFrame:
    """Predict each application's hire probability, training on applications before the test period."""
    return hires.predict_hire(
        read_raw(spark, data_dir), hires.HoldOut(test_from, test_before)
    )


def predict_days_to_hire(
    spark: SparkSession,
    data_dir: str,
    test_from: date = TEST_FROM,
    test_before: date = TEST_BEFORE,
) -> DataFrame:
    """Predict each application's days to hire, assuming a hire, training on hires before the test period."""
    return hires.predict_days_to_hire(
        read_raw(spark, data_dir), hires.HoldOut(test_from, test_before)
    )


def suggest_missing_departments(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 7, 1)
) -> DataFrame:
    """Suggest a department for each job based on its title, without overwriting existing values."""
    return departments.suggest_departments(read_raw(spark, data_dir).jobs, test_from)


def segment_candidates(
    spark: SparkSession, data_dir: str, pools: int = 12
) -> DataFrame:
    """Cluster candidates into talent pools by their skills."""
    return segments.segment_candidates(read_raw(spark, data_dir).candidates, pools)


def forecast_applications(
    spark: SparkSession, data_dir: str, start: date = date(2025, 9, 1)
) -> DataFrame:
    """Forecast daily applications per department for four weeks from ``start``, alongside the actuals."""
    raw = read_raw(spark, data_dir)
    return forecast.forecast_applications(raw.jobs, raw.applications, start)


def match_candidate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each candidate profile to a person and propose a merged profile."""
    raw = read_raw(spark, data_dir)
    return identities.match_identities(raw.candidates, raw.education)


def score_unusual_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all applications by how anomalous their history is."""
    raw = read_raw(spark, data_dir)
    return histories.score_histories(raw.jobs, raw.applications, raw.events)
