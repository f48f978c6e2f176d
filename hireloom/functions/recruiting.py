"""Business rules for statuses, departments, skills and contact details."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.functions.dates import midnight
from hireloom.functions.json_text import (
    as_plain_text,
    evaluate_once,
    is_string,
    json_elements,
    json_value,
)

APPLIED = "Applied"
OFFER = "Offer"
HIRED = "Hired"
STAGES = (APPLIED, "Screening", "Interview", OFFER, HIRED)
FINAL_STATUSES = (HIRED, "Rejected", "Withdrawn")
UNKNOWN_DEPARTMENT = "Unknown"
MIN_PHONE_DIGITS = 7

# Fast path: skills are usually an array of strings without escapes, which needs no JSON parser.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_STRING_ARRAY = rf"\A\[{_PLAIN_STRING}(?:, ?+{_PLAIN_STRING})*+\]\z"


def moved_to(*statuses: str) -> Column:
    """Check whether an event's new status is in ``statuses`` (case- and whitespace-sensitive)."""
    return F.col("new_status").isin(*statuses)


def is_complete_event() -> Column:
    """Check whether an event has a non-null application ID, new status and timestamp."""
    return (
        F.col("application_id").isNotNull()
        & F.col("new_status").isNotNull()
        & F.col("event_timestamp").isNotNull()
    )


def is_open_job() -> Column:
    """Check whether a job's status is 'open', ignoring case. Whitespace is not trimmed."""
    return F.col("status").rlike(r"(?i)\Aopen\z")


def lacks_department() -> Column:
    """Check whether a job's department is null, empty or only spaces."""
    return F.coalesce(F.trim("department"), F.lit("")) == ""


def clean_department() -> Column:
    """Return a job's trimmed department, or 'Unknown' if it is missing."""
    return (
        F.when(lacks_department(), UNKNOWN_DEPARTMENT)
        .otherwise(F.trim("department"))
        .alias("department")
    )


def before_apply_date(timestamp_col: str) -> Column:
    """Check whether a timestamp precedes 00:00 on ``apply_date``; null if either is null."""
    return F.col(timestamp_col) < midnight("apply_date")


def skill_set(skills: Column) -> Column:
    """Return a profile's distinct skills, trimmed, lowercased and sorted; empty if it has none.

    Skills are the string elements of a JSON array, or the comma-separated values in a JSON string.
    """
    parsed = F.coalesce(
        F.when(
            skills.rlike(_PLAIN_STRING_ARRAY),
            F.regexp_extract_all(skills, F.lit('"([^"]*)"')),
        ),
        F.when(
            skills.rlike(r"\A\s*+\["),
            F.transform(F.filter(json_elements(skills), is_string), as_plain_text),
        ),
        F.when(
            skills.rlike(r'\A\s*+"'),
            F.split(evaluate_once(json_value(skills), as_plain_text), ","),
        ),
        F.array(),
    )
    cleaned = F.transform(parsed, lambda skill: F.lower(F.trim(skill)))
    return F.sort_array(F.array_distinct(F.array_remove(cleaned, "")))


def email_key(email: Column) -> Column:
    """Normalize an email for matching; null for a placeholder without '@'."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def phone_key(phone: Column) -> Column:
    """Normalize a phone number to digits only; null for a placeholder with too few digits."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
