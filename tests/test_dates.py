"""Tests for date parsing and format detection."""

import random
import re
from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from hireloom.functions import dates
from tests.comparing import assert_rows
from tests.made_up import frame

FORMAT_LABELS = [None, *dates.FORMAT_PATTERNS, dates.UNMATCHED]
DAY = datetime(2023, 9, 14)

# (input string, expected timestamp, FORMAT_LABELS index). Index 9 means unmatched and 0 means blank.
CASES = [
    ("2023-09-14", DAY, 1),
    (' "2023-09-14" ', DAY, 1),
    ('\xa0\t""\'2023-09-14\'"\n', DAY, 1),
    ("'\"2023-09-14\"'", None, 9),
    ('" 2023-09-14"', None, 9),
    ('"2023-09-14\n"', None, 9),
    ("2023/09/14", DAY, 2),
    ("2023.09.14", DAY, 3),
    ("2023.09/14", None, 9),
    ("14-Sep-2023", DAY, 4),
    ("14-Sec-2023", None, 4),
    ("14-September-2023", None, 9),
    ("September 14, 2023", DAY, 5),
    ("Sep 14, 2023", DAY, 5),
    ("dEcEmBeR 1, 2023", datetime(2023, 12, 1), 5),
    ("Sep  14,  2023", DAY, 9),
    ("Sept 5, 2024", None, 5),
    ("03-04-2025", datetime(2025, 4, 3), 7),
    ("2024-1-5", datetime(2024, 1, 5), 9),
    ("5-JUN-2025", datetime(2025, 6, 5), 9),
    ("20230914", DAY, 9),
    ("2023-09-14T08:15:00", datetime(2023, 9, 14, 8, 15), 8),
    ("2023-09-14 08:15", datetime(2023, 9, 14, 8, 15), 9),
    ("2023-09-14T08:15Z", datetime(2023, 9, 14, 8, 15), 9),
    ("2023-09-14T08:15:07.25", datetime(2023, 9, 14, 8, 15, 7, 250000), 9),
    ("2023-09-14T08:15:07.1234567", None, 9),
    ("2023-09-14T23:30:00+02:00", datetime(2023, 9, 14, 21, 30), 9),
    ("2023-09-14T23:30-00:45", datetime(2023, 9, 15, 0, 15), 9),
    ("2025-03-09T02:30:00", datetime(2025, 3, 9, 2, 30), 8),
    ("2025-03-09T03:30:00+01:00", datetime(2025, 3, 9, 2, 30), 9),
    ("2023-09-14T24:00:00", None, 8),
    ("2023-09-14T23:59:60", None, 8),
    ("2023-9-14T08:15", None, 9),
    ("2024-02-29", datetime(2024, 2, 29), 1),
    ("2025-02-30", None, 1),
    ("0000-01-01", None, 1),
    ("２０２３-09-14", None, 1),
    ("12/31/2025", None, 9),
    ("14-Sep-23", None, 9),
    ("2025", None, 9),
    ('""', None, 0),
    ("  ", None, 0),
    (None, None, 0),
]


def read(spark, texts, *columns):
    return frame(spark, "text string", [(text,) for text in texts]).select(
        "text", *columns
    )


def test_parses_and_labels_known_cases(spark):
    text_col = F.col("text")
    result_df = read(
        spark,
        [case[0] for case in CASES],
        dates.parse_timestamp(text_col),
        dates.format_label(text_col),
    )
    assert_rows(
        result_df,
        [
            (text, timestamp, FORMAT_LABELS[label_index])
            for text, timestamp, label_index in CASES
        ],
    )


def test_parse_outcome_distinguishes_blank_from_unparseable(spark):
    outcome = dates.parse_outcome(F.col("text"), dates.parse_timestamp(F.col("text")))
    expected = {
        None: "blank",
        "": "blank",
        "\t ": "blank",
        '""': "unreadable",
        "2025/1/1": "parsed",
    }
    assert_rows(read(spark, expected, outcome), expected.items())


def parse_date_with_python(text):
    if re.fullmatch(
        r"\d{8}|\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?",
        text,
    ):
        timestamp = datetime.fromisoformat(text)
        return (
            timestamp.astimezone(UTC).replace(tzinfo=None)
            if timestamp.tzinfo
            else timestamp
        )
    if match := re.fullmatch(r"(\d{4})([-/.])(\d\d?)\2(\d\d?)", text):
        return datetime(*map(int, match.group(1, 3, 4)))
    if match := re.fullmatch(r"(\d\d?)-(\d\d?)-(\d{4})", text):
        return datetime(*map(int, match.group(3, 2, 1)))
    if match := re.fullmatch(r"([A-Za-z]+) +(\d\d?), +(\d{4})", text):
        return datetime.strptime(
            " ".join(match.groups()), "%b %d %Y" if len(match[1]) == 3 else "%B %d %Y"
        )
    return datetime.strptime(text, "%d-%b-%Y")


def test_parse_timestamp_matches_python_on_fuzzed_input(spark):
    # Mutate valid date strings at one random position.
    rng = random.Random(3)
    valid_texts = [
        text for text, timestamp, _ in CASES if timestamp and text[0].isalnum()
    ]
    expected = {}
    for _ in range(4000):
        text = rng.choice(valid_texts)
        index = rng.randrange(len(text))
        text = (
            text[:index]
            + rng.choice(["", *"0123469-/.:,TZ+ a"])
            + text[index + rng.randint(0, 1) :]
        ).strip()
        try:
            expected[text] = parse_date_with_python(text)
        except ValueError:
            expected[text] = None
    assert sum(timestamp is not None for timestamp in expected.values()) > 300
    assert_rows(
        read(spark, expected, dates.parse_timestamp(F.col("text"))), expected.items()
    )


def test_elapsed_time_ignores_daylight_saving(spark):
    end_times = [
        datetime(2025, 3, 10),
        datetime(2025, 3, 9, 23, 59, 59, 999999),
        datetime(2025, 3, 8, 12),
        None,
    ]
    intervals_df = frame(
        spark,
        "start date, end timestamp_ntz",
        [(date(2025, 3, 9), end) for end in end_times],
    )
    result_df = intervals_df.select(
        dates.completed_days("start", "end"), dates.elapsed_micros("start", "end")
    )
    day_micros = dates.MICROS_PER_DAY
    assert_rows(
        result_df,
        [(1, day_micros), (0, day_micros - 1), (None, -day_micros // 2), (None, None)],
    )
