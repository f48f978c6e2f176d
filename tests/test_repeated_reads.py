"""Test that loads and downstream steps avoid redundant table scans without changing their results."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from hireloom.plans import screening
from hireloom.plans.ingest import (
    Load,
    ingest,
    get_raw_table,
    resume_ingest,
    get_source_quarantine,
    create_sandbox_installation,
)
from hireloom.schemas import SOURCES
from hireloom.sources.table import Table
from tests.comparing import assert_rows
from tests.made_up import frame, write_tables
from tests.running import SimulatedCrash, sql_settings

AT, DAY = datetime(2026, 1, 1), date(2026, 1, 1)


def low_broadcast_threshold(spark):
    return sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 16})


def load_raw_table(spark, data_dir, source):
    layout = create_sandbox_installation(spark, data_dir)
    ingest(spark, Load(data_dir, AT, [source]), layout)
    return get_raw_table(spark, layout, source)


def make_candidate_profiles(data_dir, target_count, source_count):
    """Write synthetic source and target candidates, each with null, duplicate and unmatched keys."""
    target_keys = [None, "c0", "old", "old", *[f"c{i}" for i in range(target_count)]]
    source_keys = [None, "c0", "new", "new", *[f"c{i}" for i in range(source_count)]]
    target_rows = [
        (key, f"Ann {i}", None, "old@example.com", "1", None, None, None)
        for i, key in enumerate(target_keys)
    ]
    source_rows = [
        (i, DAY, key, f"Bo {i}", "Ng", None, str(i), None)
        for i, key in enumerate(source_keys)
    ]
    return write_tables(
        data_dir, {"raw_candidates": target_rows, "src_candidates": source_rows}
    )


@pytest.mark.parametrize(
    ("stored", "delivered", "patches"), [(50, 3000, 0), (3000, 50, 1)]
)
def test_table_is_rewritten_only_when_delivery_is_at_least_as_large(
    spark, tmp_path, stored, delivered, patches
):
    data_dir = make_candidate_profiles(tmp_path, stored, delivered)
    patched_table = load_raw_table(spark, data_dir, "candidates")
    with low_broadcast_threshold(spark):
        table = load_raw_table(spark, data_dir, "candidates")
    assert (
        len(patched_table.current().patches) == 1
        and len(table.current().patches) == patches
    )
    assert_rows(table.read(), patched_table.read())


def crash_before_applications(spark, load_request):
    def inject_crash(source):
        if source == "applications":
            raise SimulatedCrash

    layout = create_sandbox_installation(spark, load_request.delivery)
    with pytest.raises(SimulatedCrash):
        ingest(spark, load_request, layout, before_commit=inject_crash)
    return layout


@pytest.fixture(scope="module")
def unbroken(spark, awkward_dir):
    layout = create_sandbox_installation(spark, awkward_dir)
    return layout, ingest(spark, Load(awkward_dir, AT), layout)


@pytest.mark.parametrize("meanwhile", ["nothing", "files removed", "parent changed"])
def test_resumed_load_revalidates_only_when_required(
    spark, awkward_dir, unbroken, monkeypatch, meanwhile
):
    layout = crash_before_applications(spark, Load(awkward_dir, AT))
    if meanwhile == "files removed":
        for file in list(
            Path(get_raw_table(spark, layout, "applications").location).glob(
                "data/*/*.parquet"
            )
        ):
            file.unlink()
    elif meanwhile == "parent changed":
        jobs = get_raw_table(spark, layout, "jobs")
        jobs.replace(jobs.read())
    original_screen = screening.screen
    validated_sources = []
    monkeypatch.setattr(
        screening,
        "screen",
        lambda name, *args: validated_sources.append(name)
        or original_screen(name, *args),
    )

    load_results, (baseline_layout, expected) = resume_ingest(spark, layout), unbroken
    assert list(load_results) == ["applications", "workflow_events"]
    assert validated_sources == ([] if meanwhile == "nothing" else list(load_results))
    for name, result in load_results.items():
        assert result.counts == expected[name].counts
        assert_rows(result.before, expected[name].before)
    for name in SOURCES:
        assert_rows(get_raw_table(spark, layout, name).read(), expected[name].after)
        assert_rows(
            *[
                get_source_quarantine(spark, run_layout.quarantine, name).read()
                for run_layout in (layout, baseline_layout)
            ]
        )


def test_load_result_is_read_lazily_and_ignores_later_writes(
    spark, tmp_path, monkeypatch
):
    data_dir = make_candidate_profiles(tmp_path, 5, 3)
    layout = create_sandbox_installation(spark, data_dir)
    original_read = Table.read
    read_calls = []
    monkeypatch.setattr(
        Table, "read", lambda *args: read_calls.append(args) or original_read(*args)
    )
    result = ingest(spark, Load(data_dir, AT, ["candidates"]), layout)["candidates"]
    assert not read_calls

    table = get_raw_table(spark, layout, "candidates")
    table.replace(table.read().limit(0))
    assert (result.before.count(), result.after.count()) == (9, 10)


@pytest.fixture
def long_log(tmp_path):
    """Write a large event log and a small delivery with a replay, a duplicate and excess incomplete events."""
    existing_events = [
        ("Offer", "Hired", AT + timedelta(seconds=i)) for i in range(5000)
    ]
    existing_events += [
        ("Offer", None, AT),
        ("Offer", None, AT),
        (None, "Hired", None),
        ("Offer", None, None),
    ]
    incoming_events = [
        (None, "Hired", "2026-01-01"),
        ("Offer", "Rejected", "2026/01/01"),
        (None, "Rejected", "20260101"),
    ]
    incoming_events += [("Offer", None, "2026-01-01")] * 3 + [
        (None, "Hired", None),
        ("Offer", "Hired", ""),
        (None, None, None),
    ]
    source_rows = [(i, DAY, "a", *event) for i, event in enumerate(incoming_events)] + [
        (99, DAY, None, None, "Hired", None)
    ]
    tables = {
        "raw_applications": [("a", "j", "c", None, None, None)],
        "raw_workflow_events": [
            (i, "a", *event, None) for i, event in enumerate(existing_events, 1)
        ],
        "src_workflow_events": source_rows,
    }
    return write_tables(tmp_path, tables)


def test_complete_and_incomplete_events_are_deduplicated_in_one_log_scan(
    spark, long_log, monkeypatch
):
    original_stage_append = Table.stage_append
    input_files = []

    def capture_input_files(table, df, *args):
        input_files.extend(df.inputFiles())
        return original_stage_append(table, df, *args)

    monkeypatch.setattr(Table, "stage_append", capture_input_files)
    with low_broadcast_threshold(spark):
        event_log = load_raw_table(spark, long_log, "workflow_events")
    assert not [file for file in input_files if "raw_workflow_events.parquet" in file]
    expected_inserts = [
        (5006, "Offer", "Rejected"),
        (5010, "Offer", None),
        (5012, "Offer", "Hired"),
        (5013, None, None),
    ]
    assert_rows(
        event_log.read()
        .where("created_at IS NOT NULL")
        .select("event_id", "old_status", "new_status"),
        expected_inserts,
    )


def test_validated_records_are_counted_once_for_report_prefilters_and_dates(
    spark, long_log, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []

    def capture_plan(action):
        return lambda df: plans.append(
            df._jdf.queryExecution().analyzed().toString()
        ) or action(df)

    for name in ("count", "collect"):
        monkeypatch.setattr(
            dataframe_cls, name, capture_plan(getattr(dataframe_cls, name))
        )
    with low_broadcast_threshold(spark):
        ingest(
            spark,
            Load(long_log, AT, ["workflow_events"]),
            create_sandbox_installation(spark, long_log),
        )
    assert not [
        plan for plan in plans if plan.startswith("Project [xxhash64(application_id")
    ]
    assert (
        len([plan for plan in plans if " AS day#" in plan or "count(reason" in plan])
        == 1
    )
