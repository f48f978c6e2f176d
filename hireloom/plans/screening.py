"""Validate incoming records and assign rejection reasons.

Validation preserves every record and its original fields. It adds ``reason``, which is null for an
accepted record, and ``parsed_at`` for sources with a date field. A foreign key is valid if the parent
is stored or appears anywhere in the same delivery, so the sources can be validated independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import parse_outcome, parse_timestamp
from hireloom.functions.numbers import or_false, parse_int
from hireloom.operators.constraints import any_null, first_violation, with_parent_flag
from hireloom.operators.joins import lookup_join, prefilter_by_keys
from hireloom.operators.sizes import fits_broadcast, repartition_to_cores
from hireloom.schemas import RAW_TABLES
from hireloom.sources.datasets import Datasets
from hireloom.sources.event_lines import OK
from hireloom.sources.periods import day_of

DATE_FIELDS = {
    "jobs": "posted_date",
    "applications": "apply_date",
    "workflow_events": "event_timestamp",
}

# Kinds of validated records; a load handles each kind differently.
REGULAR = "regular"
INCOMPLETE = "incomplete"
REJECTED = "rejected"
RECORD_KINDS = (REGULAR, INCOMPLETE, REJECTED)


def screen(
    name: str,
    stored: Datasets,
    delivery: Datasets,
    applications: DataFrame | None = None,
) -> DataFrame:
    """Return all incoming records of the source ``name`` with their validation results.

    If already validated incoming ``applications`` are given, they are reused to check events.
    """
    records = delivery[name]
    if name == "jobs":
        return _with_parsed_date(validate_key(records, "job_id"), name)
    if name == "candidates":
        return validate_key(records, "candidate_id")
    if name == "education":
        return _validate_education(stored, delivery)
    if name == "applications":
        return _with_parsed_date(_validate_applications(stored, delivery), name)
    incoming = (
        _get_insertable_applications(stored, delivery)
        if applications is None
        else accepted("applications", applications)
    )
    return validate_events(
        records,
        stored.applications.select("application_id").union(
            incoming.select("application_id")
        ),
    )


def accepted(name: str, validated: DataFrame) -> DataFrame:
    """Return the accepted records with ``record_no`` and their fields cast to the raw table's schema."""
    spec = RAW_TABLES[name]
    records = validated.where(F.col("reason").isNull())
    if date_field := DATE_FIELDS.get(name):
        records = records.withColumn(
            date_field, F.col("parsed_at").cast(spec.columns[date_field])
        )
    elif name == "education":
        records = records.withColumn("graduation_year", parse_int(F.col("year_text")))
    elif name == "candidates":
        records = records.fillna({"skills": "null"})
    return records.select(
        "record_no", *[field for field in spec.fields if field in records.columns]
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected records with their original fields and rejection reason."""
    return validated.where(F.col("reason").isNotNull())


def classify_record(name: str) -> Column:
    """Assign a validated record to one of ``RECORD_KINDS``. Accepted events missing a new status or timestamp are incomplete."""
    kind = F.when(F.col("reason").isNotNull(), REJECTED)
    if name == "workflow_events":
        kind = kind.when(any_null("new_status", "parsed_at"), INCOMPLETE)
    return kind.otherwise(REGULAR)


def has_unparseable_date(name: str) -> Column:
    """Check whether a validated record has a non-blank date string that failed to parse."""
    if name not in DATE_FIELDS:
        return F.lit(False)
    return parse_outcome(F.col(DATE_FIELDS[name]), F.col("parsed_at")) == "unreadable"


def event_day(name: str) -> Column:
    """Return the partition date of an accepted event, or null for any other record."""
    if name != "workflow_events":
        return F.lit(None).cast("string")
    return F.when(F.col("reason").isNull(), day_of("parsed_at"))


def validate_key(records: DataFrame, key: str) -> DataFrame:
    """Validate a source with no foreign keys, requiring only a non-null ``key``."""
    return records.withColumn("reason", first_violation(missing_key=any_null(key)))


def validate_events(records: DataFrame, applications: DataFrame) -> DataFrame:
    """Validate events against the known ``applications``.

    Events read from JSON Lines files retain their ``line_text``, and malformed lines are rejected
    with their parse outcome as the reason.
    """
    # Only a broadcast join needs this; a shuffle join already distributes the records across the cores.
    if fits_broadcast(applications.select("application_id")):
        records = repartition_to_cores(records, "record_no")
    flagged = with_parent_flag(
        records,
        applications,
        "application_id",
        "_has_application",
        spread_by="record_no",
    )
    reason = first_violation(
        missing_key=any_null("application_id"),
        unknown_application=~F.col("_has_application"),
    )
    if "outcome" in records.columns:
        reason = F.coalesce(F.nullif("outcome", F.lit(OK)), reason)
    else:
        flagged = flagged.withColumn("line_text", F.lit(None).cast("string"))
    validated = flagged.withColumn("reason", reason).drop("_has_application", "outcome")
    return _with_parsed_date(validated, "workflow_events")


def _validate_education(stored: Datasets, delivery: Datasets) -> DataFrame:
    flagged = _with_parent_flags(delivery.education, stored, delivery, "candidates")
    reason = first_violation(
        missing_key=any_null("candidate_id"),
        unknown_candidate=~F.col("_in_candidates"),
        bad_year=F.col("year_text").isNotNull()
        & parse_int(F.col("year_text")).isNull(),
    )
    return flagged.select(*delivery.education.columns, reason.alias("reason"))


def _validate_applications(stored: Datasets, delivery: Datasets) -> DataFrame:
    """Validate applications. The referenced job and candidate must exist on insert, but not on update."""
    records = delivery.applications
    flagged = _with_parent_flags(records, stored, delivery, "jobs", "candidates")
    stored_ids = prefilter_by_keys(
        stored.applications.select("application_id"), records, ["application_id"]
    )
    insertable = flagged.where(_can_insert()).select("application_id", "record_no")
    id_lookup = (
        insertable.unionByName(stored_ids, allowMissingColumns=True)
        .groupBy("application_id")
        .agg(
            F.bool_or(F.col("record_no").isNull()).alias("_is_stored"),
            F.min("record_no").alias("_inserted_at"),
        )
    )
    is_insert = ~or_false(
        F.col("_is_stored") | (F.col("_inserted_at") < F.col("record_no"))
    )
    reason = first_violation(
        missing_key=any_null("application_id", "job_id", "candidate_id"),
        unknown_job=is_insert & ~F.col("_in_jobs"),
        unknown_candidate=is_insert & ~F.col("_in_candidates"),
    )
    joined = lookup_join(
        flagged,
        id_lookup,
        "application_id",
        "left",
        spread_by="record_no",
        derived_from=records,
    )
    return joined.select(*records.columns, reason.alias("reason"))


def _get_insertable_applications(stored: Datasets, delivery: Datasets) -> DataFrame:
    ids = delivery.applications.select(
        "record_no", "application_id", "job_id", "candidate_id"
    )
    return _with_parent_flags(ids, stored, delivery, "jobs", "candidates").where(
        _can_insert()
    )


def _can_insert() -> Column:
    return (
        F.col("application_id").isNotNull()
        & F.col("_in_jobs")
        & F.col("_in_candidates")
    )


def _with_parent_flags(
    records: DataFrame, stored: Datasets, delivery: Datasets, *parents: str
) -> DataFrame:
    """Add an ``_in_<parent>`` flag per parent source, true if the foreign key matches a stored or incoming record."""
    flagged = records
    for parent in parents:
        (key,) = RAW_TABLES[parent].key
        parent_keys = (
            stored[parent].select(key).unionByName(delivery[parent].select(key))
        )
        flagged = with_parent_flag(
            flagged,
            parent_keys,
            key,
            f"_in_{parent}",
            spread_by="record_no",
            derived_from=records,
        )
    return flagged


def _with_parsed_date(records: DataFrame, name: str) -> DataFrame:
    return records.withColumn("parsed_at", parse_timestamp(F.col(DATE_FIELDS[name])))
