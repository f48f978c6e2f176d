"""Readers for the five recruiting datasets, from either the raw layer or a source delivery."""

from __future__ import annotations

from collections.abc import Callable, Collection
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.json_text import json_type
from hireloom.schemas import (
    RAW_TABLES,
    SOURCES,
    SRC_CANDIDATES,
    SRC_EVENT_LINES,
    TableSpec,
)
from hireloom.sources.event_lines import split_event_lines
from hireloom.sources.files import Paths, read_csv, read_json_arrays, read_lines
from hireloom.sources.storage import Location
from hireloom.sources.table import Table

# The file format that each source is delivered in.
FILE_EXTENSIONS = {
    "jobs": "csv",
    "candidates": "json",
    "education": "csv",
    "applications": "csv",
    "workflow_events": "jsonl",
}


class Datasets:
    """Lazily loaded DataFrames for jobs, candidates, education, applications and workflow events."""

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._open = loader
        self._opened: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in SOURCES}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._opened:
                self._opened[name] = self._open(name)
            return self._opened[name]

    @property
    def jobs(self) -> DataFrame:
        return self["jobs"]

    @property
    def candidates(self) -> DataFrame:
        return self["candidates"]

    @property
    def education(self) -> DataFrame:
        return self["education"]

    @property
    def applications(self) -> DataFrame:
        return self["applications"]

    @property
    def events(self) -> DataFrame:
        return self["workflow_events"]


def parquet_path(folder: str, spec: TableSpec) -> str:
    """Return the path of a plain Parquet table in ``folder``, which may be a single file or a folder."""
    return f"{folder}/{spec.name}.parquet"


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table that this library wrote to ``folder``, falling back to ``<name>.parquet``."""
    if (table := Table(spark, folder, spec)).exists():
        return table.read()
    if not Location(spark, parquet_path(folder, spec)).exists():
        raise FileNotFoundError(f"{folder} has no table {spec.name}.")
    return spark.read.schema(spec.ddl).parquet(parquet_path(folder, spec))


def read_raw(spark: SparkSession, folder: str) -> Datasets:
    """Read the raw layer stored in ``folder``."""
    return Datasets(lambda name: read_table(spark, folder, RAW_TABLES[name]))


def read_delivery(
    spark: SparkSession, folder: str, required: Collection[str] = tuple(SOURCES)
) -> Datasets:
    """Read the unvalidated source records in ``folder``.

    Each source is read from the table ``src_<name>.parquet``, the file ``<name>.<extension>``, or the
    folder ``<name>``. A missing source raises an error if it is ``required``, and is otherwise empty.
    """

    def load_source(name: str) -> DataFrame:
        spec = SOURCES[name]
        if Location(spark, parquet_path(folder, spec)).exists():
            return read_table(spark, folder, spec)
        for path in (f"{folder}/{name}.{FILE_EXTENSIONS[name]}", f"{folder}/{name}"):
            if Location(spark, path).exists():
                return _read_source_files(spark, path, name)
        if name in required:
            raise FileNotFoundError(
                f"{folder} has no {name}.{FILE_EXTENSIONS[name]}, {name}/ or {spec.name}.parquet."
            )
        return Table(spark, folder, spec).read()

    return Datasets(load_source)


def _read_source_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    if name == "candidates":
        return read_candidate_files(spark, path)
    if name == "workflow_events":
        return read_event_files(spark, path)
    headers = [
        "year" if field == "year_text" else field for field in SOURCES[name].fields
    ]
    return read_csv(spark, path, headers).withColumnRenamed("year", "year_text")


def read_event_files(spark: SparkSession, path: Paths) -> DataFrame:
    """Read events from JSON Lines files, including each record's ``line_text`` and parse ``outcome``."""
    return read_lines(spark, path, split_event_lines)


def read_candidate_files(
    spark: SparkSession, path: Paths, *, numbered: bool = False
) -> DataFrame:
    """Read candidate profiles from JSON array files. Set ``numbered`` if they already include ``record_no``."""
    text_fields = [field for field in SRC_CANDIDATES.fields if field != "skills"]
    return read_json_arrays(
        spark,
        path,
        ["record_no", *text_fields] if numbered else text_fields,
        ["skills"],
    )


def with_skills_metadata(candidates: DataFrame) -> DataFrame:
    """Add ``skills_type`` (the JSON type) and, for arrays, ``skill_count`` to profiles read from files."""
    skills = F.col("skills")
    return candidates.withColumns(
        {"skills_type": json_type(skills), "skill_count": F.json_array_length(skills)}
    )


def read_event_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unparsed event feed from ``src_event_lines.parquet``, falling back to text files in ``event_lines``."""
    if Location(spark, parquet_path(folder, SRC_EVENT_LINES)).exists():
        return read_table(spark, folder, SRC_EVENT_LINES)
    return read_lines(spark, f"{folder}/event_lines")
