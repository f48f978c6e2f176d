"""Explicit schemas and keys for the source, raw and warehouse tables. No schema is inferred."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

TIME = "timestamp_ntz"
ANOMALY_FLAG = "is_hired_before_applied_anomaly"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema (column names and SQL types) and merge behavior.

    ``frozen`` columns are set on insert and never updated by later merges. If ``dated_by`` is set,
    rows are partitioned by the date of that timestamp column.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    frozen: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    dated_by: str | None = None

    @classmethod
    def of(cls, name: str, df: DataFrame, key: tuple[str, ...] = ()) -> TableSpec:
        """Build a table spec from the schema of ``df``."""
        return cls(name, dict(df.dtypes), key)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def fields(self) -> list[str]:
        """The business columns, excluding the record position and audit columns."""
        return [
            name
            for name in self.columns
            if name not in _POSITION_COLUMNS | _AUDIT_COLUMNS
        ]

    @property
    def updatable(self) -> list[str]:
        """The business columns that an upsert overwrites when the key already exists."""
        return [name for name in self.fields if name not in self.key + self.frozen]


def text(*names: str) -> dict[str, str]:
    """Map each column name to the SQL ``string`` type."""
    return dict.fromkeys(names, "string")


_POSITION_COLUMNS = {"record_no": "bigint", "file_date": "date"}
_CREATED_COLUMNS = {"created_at": TIME}
_AUDIT_COLUMNS = {"created_at": TIME, "updated_at": TIME}
_PROFILE_COLUMNS = text(
    "candidate_id", "first_name", "last_name", "email", "phone", "skills"
)
_JOB_COLUMNS = text("job_id", "title", "department") | {
    "posted_date": "date",
    "status": "string",
}
_APPLICATION_COLUMNS = text("application_id", "job_id", "candidate_id") | {
    "apply_date": "date"
}
_EVENT_COLUMNS = text("application_id", "old_status", "new_status") | {
    "event_timestamp": TIME
}

# Events that match on these columns are duplicates of the same status change.
EVENT_NATURAL_KEY = ("application_id", "new_status", "event_timestamp")

SRC_JOBS = TableSpec("src_jobs", _POSITION_COLUMNS | text(*_JOB_COLUMNS))
SRC_CANDIDATES = TableSpec("src_candidates", _POSITION_COLUMNS | _PROFILE_COLUMNS)
SRC_EDUCATION = TableSpec(
    "src_education",
    _POSITION_COLUMNS | text("candidate_id", "degree", "institution", "year_text"),
)
SRC_APPLICATIONS = TableSpec(
    "src_applications", _POSITION_COLUMNS | text(*_APPLICATION_COLUMNS)
)
SRC_EVENTS = TableSpec("src_workflow_events", _POSITION_COLUMNS | text(*_EVENT_COLUMNS))
SRC_EVENT_LINES = TableSpec("src_event_lines", _POSITION_COLUMNS | text("line_text"))

RAW_JOBS = TableSpec("raw_jobs", _JOB_COLUMNS | _AUDIT_COLUMNS, key=("job_id",))
RAW_CANDIDATES = TableSpec(
    "raw_candidates",
    _PROFILE_COLUMNS | _AUDIT_COLUMNS,
    key=("candidate_id",),
    frozen=("first_name", "last_name"),
)
RAW_EDUCATION = TableSpec(
    "raw_education",
    {"education_id": "bigint"}
    | text("candidate_id", "degree", "institution")
    | {"graduation_year": "int"}
    | _CREATED_COLUMNS,
    key=("education_id",),
)
RAW_APPLICATIONS = TableSpec(
    "raw_applications",
    _APPLICATION_COLUMNS | _AUDIT_COLUMNS,
    key=("application_id",),
    frozen=("job_id", "candidate_id"),
)
RAW_EVENTS = TableSpec(
    "raw_workflow_events",
    {"event_id": "bigint"} | _EVENT_COLUMNS | _CREATED_COLUMNS,
    key=("event_id",),
    dated_by="event_timestamp",
)

LIFECYCLE_COLUMNS = {
    "hired_date": TIME,
    "current_status": "string",
    "is_hired": "boolean",
    ANOMALY_FLAG: "boolean",
}

DIM_JOB = TableSpec("dim_job", _JOB_COLUMNS | _AUDIT_COLUMNS, key=("job_id",))
DIM_CANDIDATE = TableSpec(
    "dim_candidate",
    _PROFILE_COLUMNS
    | {"education": "array<struct<degree:string,institution:string,year:int>>"}
    | _AUDIT_COLUMNS,
    key=("candidate_id",),
    frozen=("first_name", "last_name"),
)
FCT_EVENTS = TableSpec(
    "fct_workflow_events",
    RAW_EVENTS.columns,
    key=EVENT_NATURAL_KEY,
    dated_by="event_timestamp",
)
FCT_APPLICATIONS = TableSpec(
    "fct_applications",
    _APPLICATION_COLUMNS | LIFECYCLE_COLUMNS | _AUDIT_COLUMNS,
    key=("application_id",),
    frozen=("job_id", "candidate_id", "apply_date"),
)

# Both mappings are keyed by source name and list parent tables before child tables.
SOURCES = {
    "jobs": SRC_JOBS,
    "candidates": SRC_CANDIDATES,
    "education": SRC_EDUCATION,
    "applications": SRC_APPLICATIONS,
    "workflow_events": SRC_EVENTS,
}
RAW_TABLES = {
    "jobs": RAW_JOBS,
    "candidates": RAW_CANDIDATES,
    "education": RAW_EDUCATION,
    "applications": RAW_APPLICATIONS,
    "workflow_events": RAW_EVENTS,
}
WAREHOUSE_TABLES = (DIM_JOB, DIM_CANDIDATE, FCT_EVENTS, FCT_APPLICATIONS)
