"""Tests for upserts, inserts and keyless appends."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.operators import merge
from hireloom.schemas import TIME, TableSpec, text
from tests.comparing import assert_rows
from tests.made_up import frame

SPEC = TableSpec(
    "people",
    text("id", "name", "email") | {"created_at": TIME, "updated_at": TIME},
    key=("id",),
    frozen=("name",),
)
EARLIER = datetime(2025, 1, 1)
NOW = datetime(2025, 3, 9, 2, 30)
VALUES = st.sampled_from(["x", "", None])
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@few_examples
@given(
    stored=st.dictionaries(
        st.sampled_from("abc"),
        st.tuples(VALUES, VALUES, st.sampled_from([EARLIER, None])),
    ),
    records=st.lists(st.tuples(st.sampled_from("bcde"), VALUES, VALUES), min_size=5),
)
def test_upsert_matches_applying_records_sequentially(spark, stored, records):
    expected = {key: (key, *row, EARLIER) for key, row in stored.items()}
    target_df = frame(spark, SPEC, list(expected.values()))
    for key, name, email in records:
        _, name, _, created_at, _ = expected.get(key, (key, name, email, NOW, NOW))
        expected[key] = (key, name, email, created_at, NOW)

    source_df = frame(
        spark,
        "no int, id string, name string, email string",
        [(i, *record) for i, record in enumerate(records)],
    )
    deduplicated_df = merge.collapse_by_key(
        source_df, SPEC.key, "no", first=SPEC.frozen, last=SPEC.updatable
    )
    assert_rows(merge.upsert(target_df, deduplicated_df, SPEC, NOW), expected.values())
    assert_rows(
        merge.get_upsert_changes(target_df, deduplicated_df, SPEC, NOW),
        [row for row in expected.values() if row[4] == NOW],
    )


def test_unseen_returns_first_record_per_new_key(spark):
    target_df = frame(spark, "id string", [("a",), ("a",)])
    source_df = frame(
        spark,
        "no int, id string, note string",
        [(3, "b", "late"), (1, "a", "known"), (2, "b", None)],
    )
    assert_rows(merge.unseen(target_df, source_df, ["id"], "no"), [(2, "b", None)])


def test_get_excess_records_skips_one_record_per_existing_occurrence(spark):
    target_df = frame(spark, "value string", [(None,), (None,), ("x",), ("x",)])
    source_df = frame(
        spark,
        "no int, value string",
        [(9, None), (1, None), (5, None), (2, "x"), (3, ""), (4, "")],
    )
    excess_df = merge.get_excess_records(
        source_df, merge.count_occurrences(target_df, ["value"]), ["value"], "no"
    )
    assert_rows(excess_df, [(9, None), (3, ""), (4, "")])


@pytest.mark.parametrize(
    ("stored_ids", "places", "new_ids"),
    [
        ([], [-5, 2**40], [1, 2**40 + 6]),
        ([-9], [-5, 2**40], [1, 2**40 + 6]),
        ([2**33, 4], [-5, 2**40], [2**33 + 1, 2**33 + 2**40 + 6]),
        ([7], [-(2**63), 0, 2**63 - 1], [8, 9, 10]),
        ([2**63 - 3], [1, 1000], [2**63 - 2, 2**63 - 1]),
    ],
)
def test_new_ids_are_positive_increasing_and_above_existing_max(
    spark, stored_ids, places, new_ids
):
    target_df = frame(spark, "id bigint", [*zip(stored_ids)])
    source_df = frame(spark, "no bigint", [*zip(places)])
    assert_rows(
        merge.with_new_ids(source_df, "id", "no", stored=target_df, source=source_df),
        zip(places, new_ids),
    )
