"""Synthetic recruiting data for tests. All names, addresses and malformed records are fictitious."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hireloom.schemas import RAW_TABLES, SOURCES, SRC_EVENT_LINES, TableSpec

SPECS = {
    spec.name: spec
    for spec in (*RAW_TABLES.values(), *SOURCES.values(), SRC_EVENT_LINES)
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def build_arrow_table(columns: dict[str, str], rows: list[tuple]) -> pa.Table:
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(columns.items())
        }
    )


def frame(spark: SparkSession, schema: str | TableSpec, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame whose schema is a TableSpec or a 'name type, ...' DDL string."""
    column_types = (
        schema.columns
        if isinstance(schema, TableSpec)
        else dict(map(str.split, schema.split(", ")))
    )
    return spark.createDataFrame(
        build_arrow_table(column_types, rows), TableSpec("rows", column_types).ddl
    )


def write_table(path: Path, spec: TableSpec, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(build_arrow_table(spec.columns, rows), path)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all eleven tables as Parquet. Any table missing from ``tables`` is written with no rows."""
    for name, spec in SPECS.items():
        write_table(output_dir / f"{name}.parquet", spec, tables.get(name, []))
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_files(output_dir: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with many ties, duplicates, nulls, blanks and orphan records.

    Foreign keys are skewed: one job, one candidate and one application each account for about a third
    of the child rows.
    """
    rng = random.Random(seed)
    choice = rng.choice

    job_ids = ["j0", "", "j1 ", "J1", "jö", "j\U0001f600", "jＡ"] + [
        f"j{n}" for n in range(1, 8)
    ]
    candidate_ids = ["c0", "", "c1 ", "C1", "c\U0001f600", "cＡ"] + [
        f"c{n}" for n in range(1, 30)
    ]
    application_ids = ["a0", "", "a1 ", "A1", "a\U0001f600", "aＡ"] + [
        f"a{n}" for n in range(1, 110)
    ]
    dates = [
        date(2025, 3, 8) + timedelta(n)
        for n in (0, 1, 2, 7, 15, 16, 31, 32, 61, 91, 100, 130, 170, 180, 206, 207)
    ]
    time_offsets = [timedelta(minutes=n) for n in (0, 0, 29, 30, 59, 150)] + [
        timedelta(days=1, microseconds=-1)
    ]
    statuses = [
        "Applied",
        "Screening",
        "Interview",
        "Offer",
        "Offer",
        "Hired",
        "Hired",
        "Rejected",
        "Withdrawn",
    ]
    statuses += ["On Hold", "hired", "Hired ", "", "Applied > Offer", None, None]
    departments = [
        "Data",
        "Data",
        " Data ",
        "data",
        "Data\t",
        "Sales",
        "Sales",
        "",
        "  ",
        None,
        "Unknown",
    ]
    titles = [
        "Analyst",
        'Chef, "Senior"',
        "two\nlines",
        "back\\slash\\",
        "a\r\nb",
        " padded ",
        "#1",
        "",
        None,
    ]

    def skewed_key(keys: list[str], *extra_keys: str | None) -> str | None:
        return keys[0] if rng.random() < 1 / 3 else choice([*keys, *extra_keys])

    def random_date() -> date | None:
        return choice([*dates, None])

    def random_timestamp() -> datetime | None:
        return (base_date := random_date()) and datetime(
            base_date.year, base_date.month, base_date.day
        ) + choice(time_offsets)

    def random_date_string() -> str | None:
        formats = [
            "%Y-%m-%dT%H:%M:%S.%f",
            "%Y-%m-%d %H:%MZ",
            "%Y/%m/%d",
            ' "%d-%b-%Y"',
            "%B %d, %Y",
            "%Y%m%d",
        ]
        timestamp = random_timestamp() if rng.random() < 0.85 else None
        return (
            timestamp.strftime(choice(formats))
            if timestamp
            else choice([None, "", " ", "TBD", '""', "2025-02-30"])
        )

    def random_skills() -> str | None:
        elements = [
            "sql",
            "SQL ",
            "python",
            "Ünïcode",
            "a, b",
            "",
            "excel",
            None,
            7,
            ["x"],
        ]
        non_array_values = [
            '"sql, Python,,go"',
            '{"main": "sql"}',
            "null",
            "12",
            '["sql"] x',
            "sql",
            None,
        ]
        return choice(
            [json.dumps(rng.sample(elements, rng.randint(0, 7)))] * 9 + non_array_values
        )

    def random_job() -> tuple:
        return choice(titles), choice(departments)

    def random_job_status() -> str | None:
        return choice(
            ["Open", "OPEN", "open", " open", "Open\n", "Closed", "Reopened", "", None]
        )

    def random_profile() -> tuple:
        email = choice(
            [f"p{rng.randint(0, 40)}@example.com"] * 4
            + [" P1@Example.com ", "n/a", "", None]
        )
        phone = choice(
            [f"+999 555-01{rng.randint(10, 50)}"] * 4
            + ["(999)5550110", "123456", "", None]
        )
        return (
            choice(["Zoë", "Ari", "明", "", None]),
            choice(["Ng", "Øst", None]),
            email,
            phone,
            random_skills(),
        )

    def random_degree() -> tuple:
        return choice(["BSc", "BSc", "", None]), choice(
            ["North College", "North College", "", None]
        )

    def random_event_line() -> str | None:
        fields = dict(
            application_id=skewed_key(application_ids, None, 7),
            old_status=choice(statuses),
            new_status=choice(statuses),
        )
        text = json.dumps(
            fields | {"event_timestamp": random_date_string()},
            ensure_ascii=choice([True, False]),
        )
        malformed_lines = [
            text[:-3],
            text + " x",
            f"[{text}]",
            json.dumps(fields),
            "null",
            "",
            None,
        ]
        return choice(
            [text] * 8
            + [f" {text} ", text[:-1] + ', "new_status": "Offer"}']
            + malformed_lines
        )

    def generate_rows_with_ids(count: int, row_factory) -> list[tuple]:
        rows = [
            (row_id, *row_factory())
            for row_id in sorted(rng.sample(range(-50, 10**10, 10**6 + 3), count))
        ]
        return rng.sample(rows, count)

    def generate_source_rows(count: int, row_factory) -> list[tuple]:
        return generate_rows_with_ids(
            count, lambda: (date(2025, 10, rng.randint(1, 4)), *row_factory())
        )

    incoming_application_ids = application_ids[:20] + [f"new{n}" for n in range(15)]
    years = [
        "2019",
        "2019",
        " +2019 ",
        "-1",
        None,
        "",
        "n/a",
        "2019.0",
        "2147483648",
        "\t2019",
    ]
    return {
        "raw_jobs": [
            (
                job_id,
                *random_job(),
                random_date(),
                random_job_status(),
                random_timestamp(),
                random_timestamp(),
            )
            for job_id in job_ids
        ],
        "raw_candidates": [
            (candidate_id, *random_profile(), random_timestamp(), random_timestamp())
            for candidate_id in candidate_ids
        ],
        "raw_education": generate_rows_with_ids(
            60,
            lambda: (
                skewed_key(candidate_ids, "gone"),
                *random_degree(),
                choice([2019, 2020, None]),
                random_timestamp(),
            ),
        ),
        "raw_applications": [
            (
                application_id,
                skewed_key(job_ids, "gone"),
                skewed_key(candidate_ids, "gone"),
                choice([*dates[:8], random_date()]),
                random_timestamp(),
                random_timestamp(),
            )
            for application_id in application_ids
        ],
        "raw_workflow_events": generate_rows_with_ids(
            600,
            lambda: (
                skewed_key(application_ids, "gone"),
                choice(statuses),
                choice(statuses),
                random_timestamp(),
                random_timestamp(),
            ),
        ),
        "src_jobs": generate_source_rows(
            25,
            lambda: (
                skewed_key(job_ids, "newjob", "newjob", None, None),
                *random_job(),
                random_date_string(),
                random_job_status(),
            ),
        ),
        "src_candidates": generate_source_rows(
            60,
            lambda: (
                skewed_key(candidate_ids[:12], "newcomer", "novice", "novice", None),
                *random_profile(),
            ),
        ),
        "src_education": generate_source_rows(
            120,
            lambda: (
                skewed_key(candidate_ids[:5], "newcomer", "gone", None),
                *random_degree(),
                choice(years),
            ),
        ),
        "src_applications": generate_source_rows(
            150,
            lambda: (
                skewed_key(incoming_application_ids, None),
                skewed_key(job_ids[:3], "newjob", "gone", "gone", None),
                skewed_key(candidate_ids[:3], "newcomer", "gone", "gone", None),
                random_date_string(),
            ),
        ),
        "src_workflow_events": generate_source_rows(
            400,
            lambda: (
                skewed_key(incoming_application_ids, "gone", None),
                choice(statuses[-4:]),
                choice(statuses),
                random_date_string(),
            ),
        ),
        "src_event_lines": generate_source_rows(120, lambda: (random_event_line(),)),
    }


# Source files for a small delivery. Record order matters, and most records exercise a single rule.
DELIVERY_FILES = {
    "jobs.csv": '''job_id,title,department,posted_date,status
j1,Analyst,Data,2025-01-01,Closed
j2,"Chef, ""Senior""",,2025/01/02,OPEN
j3,Designer, Data ,someday, open
j1,Lead Analyst,Data,"Jan 3, 2025",Open
''',
    "candidates.json": """[
 {"candidate_id": "c1", "first_name": "Zoë", "last_name": "Ng", "email": "old@example.com", "phone": "555-0101"},
 {"candidate_id": "c2", "first_name": "Ari", "last_name": "Øst", "skills": "sql,python"},
 {"candidate_id": "c3", "first_name": "明", "last_name": "李"},
 {"candidate_id": "c1", "first_name": "Zoe", "last_name": "Ng", "email": "new@example.com", "skills": ["sql", "spark"]}
]""",
    "education.csv": """candidate_id,degree,institution,year
c1,MSc,North College,2020
c1,BSc,South College,2018
c2,,East College,2019
""",
    "applications.csv": """application_id,job_id,candidate_id,apply_date
a1,j1,c1,2025-01-05
a2,j1,c1,2025.01.10
a3,j2,c1,10-Jan-2025
a4,j2,c1,10-01-2025
a5,j3,c2,"January 10, 2025"
a6,j1,c3,
a1,j2,c2,2025-01-10
""",
    "workflow_events.jsonl": "".join(
        json.dumps(dict(zip(SOURCES["workflow_events"].fields, event))) + "\n"
        for event in [
            ("a1", "Offer", "Hired", "2025-01-20T23:00:00"),
            ("a1", "Hired", None, "2025-02-01"),
            ("a2", None, "Hired", "2025-01-02"),
            ("a2", "Offer", "Hired", "2025-01-25"),
            ("a2", "Hired", "Declined", "2025-01-25"),
            ("a3", "Offer", "Hired", "2025-01-09T12:00:00"),
            ("a4", "Offer", "Hired", "2025-01-10"),
            ("a4", "Replay", "Hired", "2025/01/10"),
            ("a5", "Offer", "Hired", "unknown"),
            ("a5", "Offer", "Hired", "unknown"),
        ]
    ),
}
