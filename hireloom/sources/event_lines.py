"""Parsing and validation for the JSON Lines event feed, in which any line may be malformed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import parse_timestamp
from hireloom.functions.json_text import as_plain_text, json_fields, last_field
from hireloom.operators.constraints import RejectedRecords, any_null
from hireloom.operators.sizes import repartition_to_cores
from hireloom.schemas import SRC_EVENTS, SRC_EVENT_LINES
from hireloom.session import materialize
from hireloom.sources.quarantine import Quarantine

OK = "ok"
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"


def split_event_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding an ``outcome`` and, for 'ok' lines, the four event fields as strings.

    The outcome is 'malformed' unless the line is exactly one JSON object, and 'missing_field' if an
    event field is absent or the application ID is null. For duplicate JSON keys, the last value is used.
    """
    parsed = lines.withColumn("_fields", json_fields(F.col("line_text"))).withColumns(
        {name: last_field(F.col("_fields"), name) for name in SRC_EVENTS.fields}
    )
    outcome = (
        F.when(F.col("_fields").isNull(), MALFORMED)
        .when(any_null(*SRC_EVENTS.fields, "application_id.value"), MISSING_FIELD)
        .otherwise(OK)
    )
    event_columns = [
        F.when(outcome == OK, as_plain_text(F.col(name)["value"])).alias(name)
        for name in SRC_EVENTS.fields
    ]
    return parsed.select(*lines.columns, outcome.alias("outcome"), *event_columns)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Apply ``split_event_lines`` and parse ``event_timestamp``. Unparseable timestamps become null."""
    return split_event_lines(lines).withColumn(
        "event_timestamp", parse_timestamp(F.col("event_timestamp"))
    )


def get_invalid_lines(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that aren't 'ok', with ``outcome`` renamed to ``reason``."""
    return parsed.where(F.col("outcome") != OK).withColumnRenamed("outcome", "reason")


def validate_event_lines(
    lines: DataFrame, quarantine_folder: str, *, strict: bool = False
) -> DataFrame:
    """Parse a feed, quarantine invalid lines, and return every line's outcome and fields.

    With ``strict``, any invalid line raises RejectedRecords instead.
    """
    parsed = materialize(parse_event_lines(repartition_to_cores(lines, "record_no")))
    if strict and (invalid_count := get_invalid_lines(parsed).count()):
        raise RejectedRecords(f"The event feed has {invalid_count} bad line(s).")
    Quarantine(lines.sparkSession, quarantine_folder, SRC_EVENT_LINES).add(
        get_invalid_lines(parsed)
    )
    return parsed.select("record_no", "outcome", *SRC_EVENTS.fields)
