"""Test that source files are parsed once when opened, rather than by each step of a load."""

import json

from hireloom.session import scratch_folder
from hireloom.sources.datasets import read_delivery
from tests.comparing import assert_rows
from tests.running import get_physical_plan


def test_events_are_parsed_once_and_remain_readable_after_scratch_cleanup(
    spark, tmp_path
):
    event = {
        "application_id": "a",
        "old_status": None,
        "new_status": "Hired",
        "event_timestamp": "2025-01-01",
    }
    # The second line is intentionally malformed.
    (tmp_path / "workflow_events.jsonl").write_text(json.dumps(event) + "\n{broken\n")
    delivery = read_delivery(spark, str(tmp_path))
    with scratch_folder(spark):
        assert "from_json" not in get_physical_plan(delivery.events)
    expected = [(1, "ok", *event.values()), (2, "malformed", *[None] * 4)]
    assert_rows(delivery.events.select("record_no", "outcome", *event), expected)
