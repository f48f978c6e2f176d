"""Compute each raw table's inserts and updates from accepted source records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from hireloom.functions.recruiting import is_complete_event
from hireloom.operators.joins import prefilter_by_keys
from hireloom.operators.merge import (
    collapse_by_key,
    count_occurrences,
    get_excess_records,
    time_literal,
    unseen,
    upsert,
    get_upsert_changes,
    with_new_ids,
)
from hireloom.operators.sieve import (
    KEYS_PER_WORD,
    MAX_WORDS,
    should_prefilter,
    build_key_prefilter,
)
from hireloom.operators.sizes import largest_scan_bytes
from hireloom.schemas import EVENT_NATURAL_KEY, SRC_EVENTS, TableSpec
from hireloom.session import materialize

EDUCATION_VALUES = ("candidate_id", "degree", "institution", "graduation_year")


def get_upserted_records(
    stored: DataFrame,
    records: DataFrame,
    spec: TableSpec,
    load_time: datetime | None = None,
) -> DataFrame:
    """Return one row per incoming key, as if the records were upserted sequentially in ``record_no`` order."""
    return get_upsert_changes(
        stored, _deduplicate_by_key(records, spec), spec, load_time
    )


def apply_upsert(
    stored: DataFrame, records: DataFrame, spec: TableSpec, load_time: datetime
) -> DataFrame:
    """Return the rows from ``get_upserted_records`` plus the stored rows of all other keys."""
    return upsert(stored, _deduplicate_by_key(records, spec), spec, load_time)


def get_new_education(
    stored: DataFrame, records: DataFrame, load_time: datetime
) -> DataFrame:
    """Return education records not yet stored. They have no key, so duplicates are matched by occurrence count."""
    stored_counts = count_occurrences(
        prefilter_by_keys(stored, records, ["candidate_id"]), EDUCATION_VALUES
    )
    inserts = get_excess_records(
        records, stored_counts, EDUCATION_VALUES, "record_no"
    ).withColumn("created_at", time_literal(load_time))
    return with_new_ids(
        inserts, "education_id", "record_no", stored=stored, source=records
    )


def prefilter_stored_events(
    stored: DataFrame, records: DataFrame, record_count: int
) -> DataFrame:
    """Return the stored events, complete or not, that ``records`` may duplicate. False positives are possible.

    ``get_new_events`` scans them once per record kind, so they are materialized if the prefilter can exclude
    most of the log. Prefiltering takes two passes, so it is skipped if the log is no larger than the records.
    """
    key_projections = stored.select(*EVENT_NATURAL_KEY), records.select(
        *EVENT_NATURAL_KEY
    )
    if not should_prefilter(*key_projections) or largest_scan_bytes(
        stored
    ) <= largest_scan_bytes(records):
        return stored
    prefiltered = stored.select(*SRC_EVENTS.fields).transform(
        build_key_prefilter(stored, records, EVENT_NATURAL_KEY, record_count)
    )
    return (
        materialize(prefiltered)
        if record_count <= MAX_WORDS * KEYS_PER_WORD
        else prefiltered
    )


def get_new_events(
    stored: DataFrame,
    records: DataFrame,
    stored_counts: DataFrame | None = None,
    incomplete: DataFrame | None = None,
    *,
    sift: bool = True,
) -> DataFrame:
    """Return event records not yet stored, regardless of late arrival or timestamp format.

    Complete events are deduplicated on application, new status and timestamp. Events missing a status
    or timestamp have no natural key, so they are matched by occurrence count against ``stored_counts``
    (by default, computed from all of ``stored``). These records are taken from ``incomplete`` if given.
    Set ``sift=False`` to skip prefiltering if ``stored`` comes from ``prefilter_stored_events``.
    """
    if stored_counts is None:
        stored_counts = count_incomplete_events(stored)
    if incomplete is None:
        incomplete = records.where(~is_complete_event())
    complete = unseen(
        stored,
        records.where(is_complete_event()),
        EVENT_NATURAL_KEY,
        "record_no",
        sift=sift,
    )
    return complete.unionByName(
        get_excess_records(incomplete, stored_counts, SRC_EVENTS.fields, "record_no")
    )


def count_incomplete_events(events: DataFrame) -> DataFrame:
    """Count the occurrences of each event missing a new status or timestamp."""
    return count_occurrences(events.where(~is_complete_event()), SRC_EVENTS.fields)


def _deduplicate_by_key(records: DataFrame, spec: TableSpec) -> DataFrame:
    return collapse_by_key(
        records, spec.key, "record_no", first=spec.frozen, last=spec.updatable
    )
