"""Tests for date partitioning of the event log and partition pruning during loads."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from hireloom.plans.ingest import (
    Load,
    ingest,
    get_raw_table,
    refile_events,
    create_sandbox_installation,
)
from hireloom.plans.layout import Layout
from hireloom.schemas import RAW_APPLICATIONS, RAW_EVENTS
from hireloom.sources import periods
from tests.comparing import collect_rows
from tests.made_up import frame, write_tables


@pytest.fixture
def layout(spark, tmp_path):
    layout = Layout.under(tmp_path / "installation")
    applications_df = frame(
        spark, RAW_APPLICATIONS, [("a", "j", "c", None, None, None)]
    )
    get_raw_table(spark, layout, "applications").replace(applications_df)
    return layout


def load(spark, layout, delivery_dir, *timestamps):
    records = [
        (i, date(2026, 1, 1), "a", None, "Offer", timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    delivery = write_tables(delivery_dir, {"src_workflow_events": records})
    ingest(spark, Load(delivery, datetime(2026, 1, 1), ["workflow_events"]), layout)
    return get_raw_table(spark, layout, "workflow_events")


def get_input_periods(df):
    return {re.search("period=([^/]+)", file)[1] for file in df.inputFiles()}


def test_load_prunes_partitions_and_deduplicates_old_replayed_events(
    spark, layout, tmp_path, monkeypatch
):
    monkeypatch.setattr(periods, "MIN_ROWS_PER_DATE", 1)
    event_log = load(
        spark,
        layout,
        tmp_path / "first",
        "2024-10-01",
        None,
        "2025-12-31",
        "2025-12-30",
    )
    assert get_input_periods(event_log.read()) == {
        "2024-10-01",
        "2025-12-30",
        "2025-12-31",
        "undated",
    }

    # Temporarily corrupt an unrelated partition, which holds the max event ID, so the load fails if it reads it.
    (unrelated_file,) = Path(event_log.location).glob(
        "data/*/period=2025-12-30/*.parquet"
    )
    original_bytes = unrelated_file.read_bytes()
    unrelated_file.write_bytes(bytes(len(original_bytes)))
    load(spark, layout, tmp_path / "second", "Oct 1, 2024", "", "2025-12-31T09:00")
    unrelated_file.write_bytes(original_bytes)

    expected = [
        datetime(2024, 10, 1),
        None,
        datetime(2025, 12, 31),
        datetime(2025, 12, 30),
        datetime(2025, 12, 31, 9),
    ]
    assert [
        row.event_timestamp for row in event_log.read().orderBy("event_id").collect()
    ] == expected


def test_low_volume_dates_share_monthly_partition(spark, layout, tmp_path):
    event_log = load(
        spark, layout, tmp_path / "first", "2025-11-01", "2025-11-02", "2025-12-31"
    )
    assert get_input_periods(event_log.read()) == {"2025-11", "2025-12-31"}
    single_day_df = event_log.read_days(["2025-11-02"])
    assert get_input_periods(single_day_df) == {"2025-11"} and collect_rows(
        single_day_df, "event_timestamp"
    ) == [(datetime(2025, 11, 2),)]


def test_direct_append_invalidates_stored_max_event_id(spark, layout, tmp_path):
    event_log = load(spark, layout, tmp_path / "first", "2025-11-01")
    event_log.append(frame(spark, RAW_EVENTS, [(900, "a", None, "Hired", None, None)]))
    load(spark, layout, tmp_path / "second", "2025-11-02")
    assert sorted(collect_rows(event_log.read(), "event_id")) == [(1,), (900,), (901,)]


def test_imported_events_can_be_repartitioned_by_date(spark, tmp_path):
    events = [
        (1, "a", None, "Offer", datetime(2025, 1, 1), None),
        (2, "a", None, "Hired", None, None),
    ]
    layout = create_sandbox_installation(
        spark, write_tables(tmp_path, {"raw_workflow_events": events})
    )
    refile_events(spark, layout)
    events_df = get_raw_table(spark, layout, "workflow_events").read()
    assert (
        get_input_periods(events_df) == {"2025-01-01", "undated"}
        and collect_rows(events_df) == events
    )
