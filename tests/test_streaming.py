"""Test streaming jobs on small synthetic batches, covering late data, restarts and crashes between commits."""

import json
import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hireloom.plans.ingest import (
    Load,
    register_raw_files,
    ingest,
    get_source_quarantine,
    read_raw_layer,
)
from hireloom.plans.layout import Layout, register_views
from hireloom.plans.warehouse import Warehouse
from hireloom.schemas import FCT_APPLICATIONS, RAW_APPLICATIONS, RAW_EVENTS, SRC_EVENTS
from hireloom.sources.table import Table
from hireloom.streaming.launch import INPUTS, STREAMS, Inbox, run_stream
from tests.comparing import assert_rows, collect_rows
from tests.made_up import write_files, write_table, write_tables
from tests.running import SimulatedCrash

DAY = date(2025, 1, 10)
STORED_TABLES = {
    "raw_jobs": [("j", None, " Data ", None, None, None, None)],
    "raw_candidates": [
        (name, "Zoë", None, "old@example.com", "555", "[]", None, None)
        for name in ("c", "quiet")
    ],
    "raw_applications": [
        (*ids, "c", DAY, None, None)
        for ids in [("a", "j"), ("b", "j"), ("jobless", "gone")]
    ],
    "raw_workflow_events": [(50, "b", None, "Screening", None, None)],
}


def make_timestamp(days, minutes=0):
    return datetime(2025, 1, 10) + timedelta(days, minutes=minutes)


def make_event(event_id, application_id, status, event_time):
    return event_id, application_id, None, status, event_time, None


@pytest.fixture
def layout(spark, tmp_path):
    layout = Layout.under(tmp_path / "an installation")
    register_raw_files(spark, write_tables(tmp_path / "stored", STORED_TABLES), layout)
    return layout


@pytest.fixture
def stream(spark, layout, tmp_path, monkeypatch):
    """Run batches through a streaming job, crashing and restarting it after every commit in the last batch."""
    file_numbers = count()

    def write_batch(name, rows):
        write_table(
            path := tmp_path / "inbox" / f"{(file_no := next(file_numbers))}.parquet",
            INPUTS[STREAMS[name]],
            rows,
        )
        os.utime(path, (file_no * 10**6, file_no * 10**6))

    def commit_and_crash(table, *args, commit=Table.commit, **kwargs):
        commit(table, *args, **kwargs)
        raise SimulatedCrash

    def run(name, *batches):
        for rows in batches[:-1]:
            write_batch(name, rows)
        run_stream(spark, name, Inbox(str(tmp_path / "inbox"), batch_files=1), layout)
        write_batch(name, batches[-1])
        monkeypatch.setattr(Table, "commit", commit_and_crash)
        for crash_count in range(8):
            try:
                result_df = run_stream(
                    spark, name, Inbox(str(tmp_path / "inbox")), layout
                )
            except SimulatedCrash:
                continue
            assert crash_count > 0
            return result_df
        pytest.fail("The job keeps committing.")

    return run


def test_event_loader_matches_single_batch_load(spark, layout, stream):
    fact_df = stream(
        "event_loader",
        [
            (1, DAY, "a", None, "Hired", "2025-01-09"),
            (2, DAY, "b", None, "Screening", None),
            (3, DAY, "b", None, "Offer", "?"),
        ],
        [
            (4, DAY, "a", "x", "Hired", "Jan 9, 2025"),
            (5, DAY, "b", None, "Screening", ""),
            (6, DAY, "z", None, "Hired", ""),
        ],
    )
    expected = [
        ("a", "Hired", True),
        ("b", "Screening", False),
        ("jobless", None, False),
    ]
    assert (
        collect_rows(
            fact_df,
            "application_id",
            "current_status",
            "is_hired_before_applied_anomaly",
        )
        == expected
    )
    raw_events = read_raw_layer(spark, layout).events.orderBy("event_id").collect()
    assert [row.new_status for row in raw_events] == [
        "Screening",
        "Hired",
        "Offer",
        "Screening",
    ]
    quarantine_df = get_source_quarantine(
        spark, layout.quarantine, "workflow_events"
    ).read()
    assert collect_rows(quarantine_df, "record_no", "reason") == [
        (6, "unknown_application")
    ]


def test_event_loader_preserves_jsonl_line_order_and_picks_up_new_applications(
    spark, layout, tmp_path
):
    def to_jsonl(*events):
        records = [
            (application_id, None, status, "2025-02-01")
            for application_id, status in events
        ]
        return "".join(
            json.dumps(dict(zip(SRC_EVENTS.fields, record))) + "\n"
            for record in records
        )

    inbox = write_files(
        tmp_path / "inbox",
        {"day 1.jsonl": to_jsonl(("a", "Offer"), ("a", "Hired")) + "cut off\n"},
    )
    run_stream(spark, "event_loader", Inbox(inbox, source_files=True), layout)
    new_application_csv = "application_id,job_id,candidate_id,apply_date\nn,j,c,\n"
    source_dir = write_files(tmp_path / "in", {"applications.csv": new_application_csv})
    ingest(spark, Load(source_dir, make_timestamp(30), ["applications"]), layout)
    write_files(
        tmp_path / "inbox", {"day 2.jsonl": to_jsonl(("a", "Offer"), ("n", "Applied"))}
    )

    fact_df = run_stream(spark, "event_loader", Inbox(inbox, source_files=True), layout)
    expected = [("a", "Hired"), ("b", "Screening"), ("jobless", None), ("n", "Applied")]
    assert collect_rows(fact_df, "application_id", "current_status") == expected
    quarantine_df = get_source_quarantine(
        spark, layout.quarantine, "workflow_events"
    ).read()
    assert collect_rows(quarantine_df, "line_text", "reason") == [
        ("cut off", "malformed")
    ]


def test_streamed_hire_updates_warehouse_fact_without_nightly_run(
    spark, layout, stream, tmp_path
):
    Warehouse(spark, layout.warehouse).refresh_applications(
        read_raw_layer(spark, layout), make_timestamp(1)
    )
    correction = {
        "applications.csv": "application_id,job_id,candidate_id,apply_date\na,j,c,2025-03-01\n"
    }
    ingest(
        spark,
        Load(
            write_files(tmp_path / "in", correction),
            make_timestamp(2),
            ["applications"],
        ),
        layout,
    )
    stream(
        "event_loader",
        [(1, DAY, "b", None, "Offer", "2025-02-01")],
        [(2, DAY, "a", None, "Hired", "2025-02-01")],
    )

    register_views(spark, layout)
    columns = (
        "application_id",
        "apply_date",
        "is_hired_before_applied_anomaly",
        "created_at",
    )
    warehouse_df = Table.named(spark, layout.warehouse, FCT_APPLICATIONS.name).read()
    for fact_df in (spark.sql("SELECT * FROM fct_applications"), warehouse_df):
        assert collect_rows(fact_df.where("is_hired"), *columns) == [
            ("a", DAY, True, make_timestamp(1))
        ]


def test_batches_are_applied_exactly_once_across_sink_log_compactions(
    spark, layout, tmp_path, monkeypatch
):
    applied_batches = []
    monkeypatch.setattr(
        STREAMS["offer_outcomes"],
        "apply",
        lambda _, batch: applied_batches.append(batch.rows.collect()),
    )
    for event_ids in (range(7), range(7, 12)):
        for event_id in event_ids:
            event_time = None if event_id == 3 else make_timestamp(0)
            write_table(
                tmp_path / "inbox" / f"{event_id}.parquet",
                RAW_EVENTS,
                [make_event(event_id, "a", "Offer", event_time)],
            )
        run_stream(
            spark,
            "offer_outcomes",
            Inbox(str(tmp_path / "inbox"), batch_files=1),
            layout,
        )
    assert sorted([row.event_id for row in rows] for rows in applied_batches) == [
        [i] for i in range(12) if i != 3
    ]


@pytest.mark.parametrize("name", ["status_bursts", "stalled_applications"])
def test_single_event_batch_writes_few_rows_regardless_of_state_size(
    spark, layout, tmp_path, name
):
    def run_and_count_stored_rows(file_name, events):
        write_table(tmp_path / "inbox" / file_name, RAW_EVENTS, events)
        run_stream(spark, name, Inbox(str(tmp_path / "inbox")), layout)
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(layout.reports).rglob("*.parquet")
        )

    initial_events = [
        make_event(i, f"a{i % 1000}", "Offer", make_timestamp(i // 2000))
        for i in range(20_000)
    ]
    initial_row_count = run_and_count_stored_rows("0.parquet", initial_events)
    assert (
        run_and_count_stored_rows(
            "1.parquet", [make_event(-1, "a7", "Offer", make_timestamp(60))]
        )
        - initial_row_count
        <= 3
    )


def test_source_file_record_numbers_continue_across_batches(spark, layout, tmp_path):
    for batch_no, candidate_ids in enumerate([["x", "y", "c"], ["y"]]):
        inbox = write_files(
            tmp_path / "inbox",
            {
                f"{batch_no}.json": json.dumps(
                    [{"candidate_id": key} for key in candidate_ids]
                )
            },
        )
        candidates_df = run_stream(
            spark, "candidate_upserter", Inbox(inbox, source_files=True), layout
        )
    assert collect_rows(candidates_df, "candidate_id", "last_record_no") == [
        ("c", 3),
        ("quiet", None),
        ("x", 1),
        ("y", 4),
    ]


def test_events_are_deduplicated_within_and_across_batches(stream):
    events_df = stream(
        "event_deduplicator",
        [
            (2, DAY, "a", "second", "Hired", "2020/01/10"),
            (1, DAY, "a", None, "Hired", "2020-01-10"),
        ],
        [
            (3, DAY, None, None, "Hired", "2025-01-10"),
            (4, DAY, "a", None, "Hired", "TBD"),
        ],
        [
            (5, DAY, "a", "again", "Hired", "2020-01-10T02:00+02:00"),
            (6, DAY, "a", None, "Hired ", "10-01-2020"),
        ],
    )
    assert collect_rows(events_df, "record_no", "old_status") == [(1, None), (6, None)]


def test_candidate_upsert_applies_latest_record_but_preserves_names(stream):
    candidates_df = stream(
        "candidate_upserter",
        [
            (1, DAY, "new", None, "Ng", "a@example.com", None, "[]"),
            (2, DAY, None, "No", "Key", None, None, None),
        ],
        [
            (3, DAY, "new", "Ari", "Øst", None, "556", None),
            (4, DAY, "c", "Zoe", "Ng", "new@example.com", None, '"go"'),
        ],
    )
    assert collect_rows(candidates_df) == [
        ("c", "Zoë", None, "new@example.com", None, '"go"', 4),
        ("new", None, "Ng", None, "556", "null", 3),
        ("quiet", "Zoë", None, "old@example.com", "555", "[]", None),
    ]


def test_late_event_updates_count_for_its_event_date(stream):
    counts_df = stream(
        "daily_status_counts",
        [
            make_event(1, "a", "Offer", make_timestamp(0)),
            make_event(2, "a", "Offer", make_timestamp(400)),
            make_event(3, "a", None, make_timestamp(0)),
        ],
        [
            make_event(4, "b", "Offer", make_timestamp(0, 5)),
            make_event(5, "jobless", "Offer", make_timestamp(0)),
            make_event(6, "z", "Offer", make_timestamp(0)),
        ],
    )
    assert_rows(
        counts_df,
        [
            (DAY, "Data", "Offer", 2),
            (DAY, "Unknown", "Offer", 2),
            (make_timestamp(400).date(), "Data", "Offer", 1),
        ],
    )


def test_time_to_hire_uses_latest_hire_event(stream):
    time_to_hire_df = stream(
        "live_time_to_hire",
        [
            make_event(1, "a", "Hired", make_timestamp(3)),
            make_event(2, "b", "Hired", make_timestamp(-1)),
            make_event(3, "jobless", "Hired", make_timestamp(1)),
        ],
        [
            make_event(4, "a", "Hired", make_timestamp(9, 600)),
            make_event(5, "b", "Hired", None),
        ],
        [
            make_event(6, "a", "Hired", make_timestamp(5)),
            make_event(7, "b", "Hired", make_timestamp(0)),
        ],
    )
    assert_rows(time_to_hire_df, [("j", "Data", 2, Decimal("4.50"))])


def test_offer_outcomes_update_on_late_events_and_as_event_time_advances(stream):
    outcomes_df = stream(
        "offer_outcomes",
        [
            make_event(1, "moved", "Offer", make_timestamp(0)),
            make_event(2, "moved", "Hired", make_timestamp(1)),
            make_event(3, "lapses", "Offer", make_timestamp(0)),
        ],
        [
            make_event(5, "tie", "Hired", make_timestamp(14)),
            make_event(4, "tie", "Rejected", make_timestamp(14)),
            make_event(6, "waits", "Offer", make_timestamp(0, 1)),
        ],
        [
            make_event(7, "moved", "Offer", make_timestamp(-14)),
            make_event(8, "tie", "Offer", make_timestamp(0)),
            make_event(9, "other", None, make_timestamp(14, 1)),
        ],
    )
    assert collect_rows(outcomes_df) == [
        ("lapses", make_timestamp(0), "expired", None),
        ("moved", make_timestamp(-14), "expired", None),
        ("tie", make_timestamp(0), "Rejected", make_timestamp(14)),
        ("waits", make_timestamp(0, 1), "pending", None),
    ]


def test_stalled_applications_are_determined_by_latest_event(stream):
    stalled_df = stream(
        "stalled_applications",
        [
            make_event(0, "idle", "Applied", make_timestamp(0)),
            make_event(1, "revived", "Applied", make_timestamp(0)),
            make_event(2, "x", "Offer", make_timestamp(40)),
        ],
        [
            make_event(3, "revived", "Offer", make_timestamp(10)),
            make_event(4, "idle", "Rejected", make_timestamp(-1)),
            make_event(5, "done", "Hired", make_timestamp(0)),
        ],
    )
    assert_rows(stalled_df, [("idle", "Applied", make_timestamp(0), 40)])


def test_late_event_merges_two_bursts(stream):
    bursts_df = stream(
        "status_bursts",
        [
            make_event(minute, "a", None, make_timestamp(0, minute))
            for minute in (0, 10, 60, 70, 100)
        ],
        [
            make_event(1, "b", "Offer", make_timestamp(0)),
            make_event(2, "b", "Offer", make_timestamp(0)),
        ],
        [
            make_event(3, "a", None, make_timestamp(0, 35)),
            make_event(4, "c", None, make_timestamp(0)),
            make_event(5, "c", None, None),
        ],
    )
    assert_rows(
        bursts_df,
        [
            ("a", make_timestamp(0), make_timestamp(0, 70), 5),
            ("b", make_timestamp(0), make_timestamp(0), 2),
        ],
    )


def test_gap_spanning_unix_epoch_splits_bursts(stream):
    before_epoch = datetime(1969, 12, 31, 23, 40)
    after_epoch = datetime(1970, 1, 1, 0, 20)
    bursts_df = stream(
        "status_bursts",
        [make_event(1, "a", None, before_epoch)],
        [make_event(event_id, "a", None, after_epoch) for event_id in (2, 3)],
    )
    assert_rows(bursts_df, [("a", after_epoch, after_epoch, 2)])


def test_early_hires_alert_once_regardless_of_arrival_order(spark, layout, tmp_path):
    application_a, application_b, _ = STORED_TABLES["raw_applications"]
    batches = [
        (
            [application_a],
            [
                make_event(1, "b", "Hired", make_timestamp(0, -1)),
                make_event(2, "a", "Hired", make_timestamp(0)),
                make_event(3, "z", "Hired", make_timestamp(-1)),
            ],
        ),
        (
            [application_b],
            [
                make_event(4, "a", "Hired", make_timestamp(-400)),
                make_event(5, "a", "hired", make_timestamp(-1)),
            ],
        ),
    ]
    for batch_no, (applications, events) in enumerate(batches):
        write_table(
            tmp_path / f"inbox/applications/{batch_no}.parquet",
            RAW_APPLICATIONS,
            applications,
        )
        write_table(tmp_path / f"inbox/events/{batch_no}.parquet", RAW_EVENTS, events)
        alerts_df = run_stream(
            spark, "early_hire_alerts", Inbox(str(tmp_path / "inbox")), layout
        )
    assert collect_rows(alerts_df, "event_id", "days_early") == [(1, 1), (4, 400)]
