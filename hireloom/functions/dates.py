"""Date string parsing, format detection and TIMESTAMP_NTZ arithmetic.

Nothing here depends on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireloom.schemas import TIME

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MONTH_NAMES = "january february march april may june july august september october november december".split()

# Format profile labels and their regex patterns. The first match wins, so the fifth
# pattern shadows the sixth.
FORMAT_PATTERNS = {
    "YYYY-MM-DD (ISO standard)": r"\d{4}-\d{2}-\d{2}",
    "YYYY/MM/DD (slash)": r"\d{4}/\d{2}/\d{2}",
    "YYYY.MM.DD (dot)": r"\d{4}\.\d{2}\.\d{2}",
    "DD-Mon-YYYY (abbreviated month)": r"\d{2}-[A-Za-z]{3}-\d{4}",
    "Month DD, YYYY (full month)": r"[A-Za-z]+ \d{1,2}, \d{4}",
    "Mon DD, YYYY (abbreviated month)": r"[A-Za-z]{3} \d{1,2}, \d{4}",
    "DD-MM-YYYY": r"\d{2}-\d{2}-\d{4}",
    "ISO timestamp": r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}",
}
UNMATCHED = "UNMATCHED"

_YEAR = r"((?!0000)\d{4})"
_LOCAL_TIME = rf"{_YEAR}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d{{1,6}})?)?"
_ISO_UTC = rf"\A(?:{_LOCAL_TIME}Z?|{_YEAR}-\d\d?-\d\d?)\z"
_ISO_OFFSET = rf"\A{_LOCAL_TIME}[+-](?:[01]\d|2[0-3]):[0-5]\d\z"
_YEAR_FIRST = rf"\A{_YEAR}([/.])(\d\d?)\2(\d\d?)\z"
_DAY_FIRST = rf"\A(\d\d?)-(\d\d?)-{_YEAR}\z"
_COMPACT = rf"\A{_YEAR}(\d\d)(\d\d)\z"
_DAY_THEN_NAME = rf"\A(\d\d?)-([A-Za-z]{{3}})-{_YEAR}\z"
_NAME_THEN_DAY = rf"\A([A-Za-z]+) +(\d\d?), +{_YEAR}\z"


def strip_whitespace_and_quotes(text: Column) -> Column:
    """Strip surrounding whitespace, then double quotes, then single quotes."""
    for characters in (WHITE_SPACE, '"', "'"):
        text = F.btrim(text, F.lit(characters))
    return text


def parse_timestamp(text: Column) -> Column:
    """Parse a date string as a UTC timestamp, returning null for invalid or unsupported input.

    Supported formats are Y-M-D, Y/M/D, Y.M.D, D-M-Y (day first), D-Mon-Y, "Mon D, Y", "Month D, Y",
    YYYYMMDD and ISO timestamps with an optional zone. Each value is matched by regex,
    normalized to an ISO string and cast once, which avoids the exception overhead of each failed
    ``try_to_timestamp`` pattern.
    """
    value = strip_whitespace_and_quotes(text)
    iso_text = (
        F.when(
            value.rlike(_YEAR_FIRST), F.regexp_replace(value, _YEAR_FIRST, "$1-$3-$4")
        )
        .when(value.rlike(_DAY_FIRST), F.regexp_replace(value, _DAY_FIRST, "$3-$2-$1"))
        .when(value.rlike(_COMPACT), F.regexp_replace(value, _COMPACT, "$1-$2-$3"))
        .when(
            value.rlike(_DAY_THEN_NAME),
            _with_month_number(value, _DAY_THEN_NAME, month_group=2, day_group=1),
        )
        .when(
            value.rlike(_NAME_THEN_DAY),
            _with_month_number(value, _NAME_THEN_DAY, month_group=1, day_group=2),
        )
    )
    return (
        F.when(value.rlike(_ISO_UTC), F.rtrim(value, F.lit("Z")).try_cast(TIME))
        .when(value.rlike(_ISO_OFFSET), _convert_to_utc(value))
        .otherwise(iso_text.try_cast(TIME))
    )


def _with_month_number(
    value: Column, pattern: str, month_group: int, day_group: int
) -> Column:
    month_names = F.split(
        F.lit(" ".join([name[:3] for name in MONTH_NAMES] + MONTH_NAMES)), " "
    )
    position = F.array_position(
        month_names, F.lower(F.regexp_extract(value, pattern, month_group))
    )
    # An unknown name has position 0 and therefore month 0, which casts to null.
    month = (position - 1) % 12 + 1
    return F.concat_ws(
        "-",
        F.regexp_extract(value, pattern, 3),
        month,
        F.regexp_extract(value, pattern, day_group),
    )


def _convert_to_utc(value: Column) -> Column:
    local_time = F.left(value, F.length(value) - len("+hh:mm")).try_cast(TIME)
    offset_minutes = F.substring(value, -5, 2).try_cast("int") * 60 + F.substring(
        value, -2, 2
    ).try_cast("int")
    sign = F.when(F.substring(value, -6, 1) == "+", -1).otherwise(1)
    return F.timestamp_add("MINUTE", sign * offset_minutes, local_time)


def parse_outcome(text: Column, parsed: Column) -> Column:
    """Classify a parse result as 'parsed', 'blank' (null or whitespace-only input) or 'unreadable'."""
    has_content = F.btrim(text, F.lit(WHITE_SPACE)) != ""
    return (
        F.when(parsed.isNotNull(), "parsed")
        .when(has_content, "unreadable")
        .otherwise("blank")
    )


def format_label(text: Column, patterns: dict[str, str] = FORMAT_PATTERNS) -> Column:
    """Return the label of the first pattern that matches the whole value, or null if the value is blank.

    Only the format is checked: 2025-02-30 gets a label even though it is not a valid date.
    """
    value = strip_whitespace_and_quotes(text)
    label = F.when(F.coalesce(value, F.lit("")) == "", F.lit(None))
    for name, pattern in patterns.items():
        label = label.when(value.rlike(rf"(?U)\A(?:{pattern})\z"), name)
    return label.otherwise(UNMATCHED)


def midnight(date_col: Column | str) -> Column:
    """Cast a date to a timestamp at 00:00. A timestamp passes through unchanged."""
    return (F.col(date_col) if isinstance(date_col, str) else date_col).cast(TIME)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed between two dates or timestamps."""
    return epoch_micros(end) - epoch_micros(start)


def epoch_micros(timestamp_col: Column | str) -> Column:
    """Convert a date or TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    since_epoch = midnight(timestamp_col) - F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return (since_epoch.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def completed_days(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour days from ``start`` to ``end``; null if either is null or ``end`` is earlier."""
    start, end = midnight(start), midnight(end)
    return F.when(end >= start, F.extract(F.lit("DAY"), end - start))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")
