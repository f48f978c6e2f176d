"""Test that each data quality check detects a defect injected into synthetic data."""

from datetime import date, datetime, timedelta

import pytest

from hireloom.quality import queries
from tests.made_up import write_tables

DAY = date(2025, 1, 10)
NOON = datetime(2025, 1, 9, 12)


@pytest.fixture(scope="module")
def faulty_dir(tmp_path_factory):
    """Write raw tables that violate the constraints normally enforced during ingestion."""
    tables = {
        "raw_candidates": [(key, *[None] * 7) for key in ("c", None)],
        "raw_education": [(1, "nobody", None, None, None, None)],
        "raw_applications": [
            (key, "j", "c", DAY, None, NOON) for key in ("a", "twice", "twice")
        ],
        "raw_workflow_events": [
            (1, "a", None, "Hired", NOON, None),
            (2, "a", None, "Hired", NOON, None),
            (3, "a", None, "hired\t", None, None),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("faulty"), tables)


def test_volume_anomalies_use_exclusive_thresholds_against_four_week_baseline(
    spark, tmp_path
):
    volumes = [4] * 28 + [8, 9, 2, 0, 1]
    dates = [
        DAY + timedelta(day)
        for day, volume in enumerate(volumes)
        for _ in range(volume)
    ]
    applications = [
        (str(i), "j", "c", apply_date, None, None) for i, apply_date in enumerate(dates)
    ]
    result = queries.daily_volume_anomalies(
        spark, write_tables(tmp_path, {"raw_applications": applications})
    )
    verdicts = [row.verdict for row in result.orderBy("activity_date").collect()]
    assert verdicts == ["no_baseline"] * 28 + [
        "normal",
        "spike",
        "normal",
        "drop",
        "drop",
    ]
