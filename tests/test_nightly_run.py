"""End-to-end tests of the nightly run on small synthetic deliveries with hand-computed results."""

import logging
from datetime import date, datetime

import pytest

from hireloom.operators.constraints import RejectedRecords
from hireloom.plans import screening
from hireloom.plans.ingest import (
    ALL_SOURCES,
    Load,
    ingest,
    build_load_report,
    get_raw_table,
    resume_ingest,
    get_source_quarantine,
    read_raw_layer,
    create_sandbox_installation,
    validate,
)
from hireloom.plans.layout import Layout
from hireloom.schemas import SOURCES
from hireloom.sources.datasets import read_delivery, read_raw
from hireloom.sources.table import Table
from tests.comparing import assert_rows, collect_rows
from tests.made_up import DELIVERY_FILES, write_files
from tests.running import SimulatedCrash

FIRST = datetime(2025, 3, 1)
SECOND = datetime(2025, 3, 2)


def test_invalid_records_fail_strict_load_and_are_otherwise_quarantined_once(
    spark, tmp_path, caplog
):
    # Intentionally invalid records: an orphaned foreign key, an invalid year and a truncated line.
    invalid_lines = {
        "education.csv": "c9,BSc,West,2020\nc1,BSc,West,n/a\n",
        "workflow_events.jsonl": '{"application_id": "a\n',
    }
    delivery_dir = write_files(
        tmp_path / "in",
        {
            name: text + invalid_lines.get(name, "")
            for name, text in DELIVERY_FILES.items()
        },
    )
    layout = Layout.under(tmp_path / "out")
    with pytest.raises(RejectedRecords, match="2 in education, 1 in workflow_events"):
        ingest(spark, Load(delivery_dir, FIRST, strict=True), layout)
    assert not (tmp_path / "out").exists()

    with caplog.at_level(logging.WARNING):
        load_results = ingest(spark, Load(delivery_dir, FIRST), layout)
    assert "2 unreadable date(s) in workflow_events" in caplog.text
    assert [result.counts.unreadable_dates for result in load_results.values()] == [
        1,
        0,
        0,
        0,
        2,
    ]
    assert collect_rows(build_load_report(load_results))[-1] == (
        "raw_workflow_events",
        0,
        11,
        1,
        9,
        1,
        9,
    )

    ingest(spark, Load(delivery_dir, SECOND, ["education", "workflow_events"]), layout)
    education, events = (
        get_source_quarantine(spark, layout.quarantine, name)
        for name in ("education", "workflow_events")
    )
    assert collect_rows(education.read(), "year_text", "reason") == [
        ("2020", "unknown_candidate"),
        ("n/a", "bad_year"),
    ]
    assert collect_rows(events.read(), "line_text", "reason") == [
        ('{"application_id": "a', "malformed")
    ]


def test_load_resumed_after_crash_before_each_commit_matches_uninterrupted_load(
    spark, awkward_dir, monkeypatch
):
    load_request = Load(awkward_dir, FIRST)
    baseline_layout = create_sandbox_installation(spark, awkward_dir)
    layout = create_sandbox_installation(spark, awkward_dir)
    expected = ingest(spark, load_request, baseline_layout)
    original_commit = Table.commit

    for index, name in enumerate(ALL_SOURCES):

        def commit_or_crash(
            table,
            *args,
            crash_location=get_raw_table(spark, layout, name).location,
            **kwargs
        ):
            if table.location == crash_location:
                raise SimulatedCrash
            return original_commit(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Table, "commit", commit_or_crash)
            (
                resume_ingest(spark, layout)
                if index
                else ingest(spark, load_request, layout)
            )
        assert_rows(read_raw_layer(spark, layout)[name], expected[name].before)

    assert list(resume_ingest(spark, layout)) == ["workflow_events"]
    assert resume_ingest(spark, layout) == {}
    for name in ALL_SOURCES:
        assert_rows(read_raw_layer(spark, layout)[name], expected[name].after)
        assert_rows(
            *[
                get_source_quarantine(spark, run_layout.quarantine, name).read()
                for run_layout in (layout, baseline_layout)
            ]
        )


def test_load_fails_on_concurrent_table_modification(spark, awkward_dir, monkeypatch):
    layout = create_sandbox_installation(spark, awkward_dir)
    jobs = get_raw_table(spark, layout, "jobs")
    original_screen = screening.screen

    def screen_with_concurrent_write(*args):
        jobs.replace(jobs.read().where("job_id = 'j0'"))
        return original_screen(*args)

    monkeypatch.setattr(screening, "screen", screen_with_concurrent_write)
    with pytest.raises(FileExistsError):
        ingest(spark, Load(awkward_dir, FIRST, ["jobs"]), layout)
    assert jobs.read().count() == 1


def test_validation_routes_each_record_to_exactly_one_output(
    spark, awkward_dir, tmp_path
):
    raw = read_raw(spark, awkward_dir)
    delivery = read_delivery(spark, awkward_dir)
    output_dirs = str(tmp_path / "accepted"), str(tmp_path / "rejected")
    with pytest.raises(RejectedRecords):
        validate(raw, delivery, *output_dirs, strict=True)
    assert list(tmp_path.iterdir()) == []

    validate(raw, delivery, *output_dirs)
    for name, spec in SOURCES.items():
        accepted_df, rejected_df = (
            Table.named(spark, output_dir, spec.name).read().select(*spec.columns)
            for output_dir in output_dirs
        )
        assert not accepted_df.isEmpty() and not rejected_df.isEmpty()
        assert_rows(accepted_df.union(rejected_df), delivery[name])
