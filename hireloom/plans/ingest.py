"""Ingest a delivery into the raw layer.

A load validates every source, quarantines rejected records, stages the changed rows of each table,
and commits the tables sequentially, parents first. Write volume scales with the delivery, not with
the stored tables. Loads are idempotent: reloading the same delivery adds no rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hireloom.operators.constraints import RejectedRecords
from hireloom.operators.frames import union_with_label
from hireloom.operators.sizes import fits_broadcast, largest_scan_bytes
from hireloom.plans import raw_rows, screening
from hireloom.plans.event_log import EventAppend, daily_aggregates
from hireloom.plans.layout import Layout
from hireloom.plans.screening import INCOMPLETE, RECORD_KINDS, REGULAR, REJECTED
from hireloom.schemas import RAW_TABLES, SOURCES, text
from hireloom.session import run_concurrently, new_folder, scratch_folder
from hireloom.sources.datasets import Datasets, parquet_path, read_delivery
from hireloom.sources.quarantine import Quarantine
from hireloom.sources.split import PartitionedRows, LabelPartitioner
from hireloom.sources.storage import Journal, Location
from hireloom.sources.table import Table, Version, publish

log = logging.getLogger(__name__)

ALL_SOURCES = tuple(SOURCES)


@dataclass(frozen=True)
class Load:
    """Parameters of a load, persisted so that a later run can resume it."""

    delivery: str
    """The directory containing the source tables or files."""
    load_time: datetime
    sources: Sequence[str] = ALL_SOURCES
    """Sources to load. Delivered records of omitted parent sources still satisfy foreign key checks."""
    strict: bool = False
    """Raise RejectedRecords before writing anything, instead of quarantining invalid records."""


@dataclass(frozen=True)
class RecordCounts:
    """Validation counts for one source, logged and saved in the table's commit metadata."""

    read: int
    rejected: int
    unreadable_dates: int

    @property
    def accepted(self) -> int:
        return self.read - self.rejected


@dataclass(frozen=True)
class ValidatedSource:
    """A source's records with their validation results, partitioned by record kind."""

    name: str
    records: PartitionedRows
    counts: RecordCounts
    days: list[Row]
    """The ``daily_aggregates`` of the accepted events; empty for other sources."""

    def accepted(self, *kinds: str) -> DataFrame:
        return screening.accepted(self.name, self.records.read(*kinds))

    def rejected(self) -> DataFrame:
        return screening.rejected(self.records.read(REJECTED))


@dataclass(frozen=True)
class StagedTable:
    """A written but uncommitted raw table version, persisted so that a later run can commit it."""

    version: Version
    counts: RecordCounts
    new_folders: list[str]
    new_bytes: int

    @classmethod
    def from_json(cls, entry: dict[str, Any]) -> StagedTable:
        return cls(
            **entry
            | {
                "version": Version(**entry["version"]),
                "counts": RecordCounts(**entry["counts"]),
            }
        )


@dataclass(frozen=True)
class LoadedTable:
    """The load result for one raw table. Snapshots are read lazily because opening a patched one triggers a Spark job."""

    table: Table
    base: Version
    committed: Version
    counts: RecordCounts

    @property
    def table_name(self) -> str:
        return self.table.spec.name

    @cached_property
    def before(self) -> DataFrame:
        return self.table.read(self.base)

    @cached_property
    def after(self) -> DataFrame:
        return self.table.read(self.committed)


def get_raw_table(spark: SparkSession, layout: Layout, name: str) -> Table:
    """Return the raw table for the source ``name``."""
    return Table(spark, layout.raw, RAW_TABLES[name])


def read_raw_layer(spark: SparkSession, layout: Layout) -> Datasets:
    """Read an installation's raw layer, treating missing tables as empty."""
    return Datasets(lambda name: get_raw_table(spark, layout, name).read())


def get_source_quarantine(spark: SparkSession, namespace: str, name: str) -> Quarantine:
    """Return the quarantine for the source ``name``. Quarantined events also retain their input line."""
    spec = SOURCES[name]
    if name == "workflow_events":
        spec = replace(spec, columns=spec.columns | text("line_text"))
    return Quarantine(spark, namespace, spec)


def register_raw_files(spark: SparkSession, source_dir: str, layout: Layout) -> None:
    """Start an installation from the raw tables in ``folder``, without copying or ever changing their files."""
    for name, spec in RAW_TABLES.items():
        if (source_table := Table(spark, source_dir, spec)).exists():
            get_raw_table(spark, layout, name).create_from(source_table)
        elif Location(spark, parquet_path(source_dir, spec)).exists():
            get_raw_table(spark, layout, name).create(parquet_path(source_dir, spec))


def refile_events(spark: SparkSession, layout: Layout) -> None:
    """Rewrite the event log partitioned by date. Until then, every load scans the event files registered in place."""
    log_table = get_raw_table(spark, layout, "workflow_events")
    log_table.replace(log_table.read())


def create_sandbox_installation(spark: SparkSession, source_dir: str) -> Layout:
    """Create an installation in the shared directory from the raw layer in ``source_dir``, leaving the source unchanged."""
    layout = Layout.under(new_folder(spark, "installation"))
    register_raw_files(spark, source_dir, layout)
    return layout


def ingest(
    spark: SparkSession,
    request: Load,
    layout: Layout,
    before_commit: Callable[[str], None] | None = None,
) -> dict[str, LoadedTable]:
    """Run a load, creating missing tables, and return the results keyed by source name.

    ``before_commit`` is called with each source's name once its rows are staged. If it raises,
    the load stops and can be resumed with ``resume_ingest``.
    """
    return _run_load(
        spark, request, layout, len(_load_journal(spark, layout)) + 1, before_commit
    )


def resume_ingest(spark: SparkSession, layout: Layout) -> dict[str, LoadedTable]:
    """Resume the latest load from its persisted state, skipping the tables it already committed.

    The remaining tables are committed directly if already staged, or else reloaded from the delivery.
    """
    journal = _load_journal(spark, layout)
    if not (load_no := len(journal)):
        return {}
    entry = journal.read(load_no)
    remaining = [
        name
        for name in entry["sources"]
        if get_raw_table(spark, layout, name).notes.get("load_no") != load_no
    ]
    if staged := _recover_staged_tables(spark, layout, load_no, remaining):
        return _commit_sequentially(spark, layout, load_no, staged, None)
    request = Load(
        **entry
        | {
            "load_time": datetime.fromisoformat(entry["load_time"]),
            "sources": remaining,
        }
    )
    return _run_load(spark, request, layout, load_no, None)


def build_load_report(loaded: dict[str, LoadedTable]) -> DataFrame:
    """Reconcile a load's record counts per table: rejected, inserted, or matched to an existing row."""
    snapshots = {
        table.table_name: table.before.selectExpr("true AS is_before").union(
            table.after.selectExpr("false")
        )
        for table in loaded.values()
    }
    row_counts = (
        union_with_label("table_name", snapshots)
        .groupBy("table_name")
        .agg(F.count_if("is_before"), F.count("*"))
    )
    values_sql = ", ".join(
        f"('{t.table_name}', {t.counts.read}L, {t.counts.rejected}L)"
        for t in loaded.values()
    )
    record_counts = row_counts.sparkSession.sql(f"VALUES {values_sql}").toDF(
        "table_name", "records_read", "records_rejected"
    )
    report = record_counts.join(
        row_counts.toDF("table_name", "rows_before", "both"), "table_name", "left"
    ).fillna(0)
    return report.withColumn(
        "rows_after", F.col("both") - F.col("rows_before")
    ).selectExpr(
        "table_name",
        "rows_before",
        "records_read",
        "records_rejected",
        "rows_after - rows_before AS rows_added",
        "records_read - records_rejected - (rows_after - rows_before) AS records_matched",
        "rows_after",
    )


def validate(
    stored: Datasets,
    delivery: Datasets,
    accepted_dir: str,
    quarantine_dir: str,
    strict: bool = False,
) -> DataFrame:
    """Validate a delivery without loading it, splitting its records into ``accepted_dir`` and ``quarantine_dir``.

    Both outputs retain the original fields. Returns each rejected record's dataset, number and reason.
    """
    spark = stored.jobs.sparkSession

    def write_outputs(source: ValidatedSource) -> DataFrame:
        spec = SOURCES[source.name]
        publish(
            source.records.read(REGULAR, INCOMPLETE).select(*spec.columns),
            accepted_dir,
            spec.name,
        )
        return publish(source.rejected().drop("parsed_at"), quarantine_dir, spec.name)

    with scratch_folder(spark):
        sources = _validate_sources(spark, stored, delivery, ALL_SOURCES, strict)
        rejected = run_concurrently(spark, write_outputs, sources)
    return union_with_label(
        "dataset",
        {
            name: df.select("record_no", "reason")
            for name, df in zip(ALL_SOURCES, rejected)
        },
    )


def _load_journal(spark: SparkSession, layout: Layout) -> Journal:
    return Journal(spark, f"{layout.raw}/_loads")


def _staging_journal(spark: SparkSession, layout: Layout, load_no: int) -> Journal:
    return Journal(spark, f"{layout.raw}/_staged/{load_no}")


def _run_load(
    spark: SparkSession,
    request: Load,
    layout: Layout,
    load_no: int,
    before_commit: Callable[[str], None] | None,
) -> dict[str, LoadedTable]:
    if unknown := set(request.sources) - set(SOURCES):
        raise ValueError(f"Unknown source(s): {', '.join(sorted(unknown))}.")
    names = [name for name in SOURCES if name in request.sources]
    tables = {name: get_raw_table(spark, layout, name) for name in SOURCES}
    # Optimistic concurrency: all changes derive from these versions, so a commit fails if another writer commits first.
    base_versions = {name: table.current() for name, table in tables.items()}
    stored = Datasets(lambda name: tables[name].read(base_versions[name]))

    def stage_source(source: ValidatedSource) -> StagedTable:
        if source.counts.rejected:
            get_source_quarantine(spark, layout.quarantine, source.name).add(
                source.rejected()
            )
        table = tables[source.name]
        base = base_versions[source.name]
        version = _stage_changes(table, base, source, request.load_time)
        new_folders = [
            folder for folder in version.folders if folder not in base.folders
        ]
        return StagedTable(version, source.counts, new_folders, table.size(new_folders))

    with scratch_folder(spark):
        sources = _validate_sources(
            spark,
            stored,
            read_delivery(spark, request.delivery, names),
            names,
            request.strict,
        )
        _record_load(spark, request, layout, load_no)
        missing = [name for name, base in base_versions.items() if base.number == 0]
        base_versions |= {
            name: tables[name].commit(base_versions[name]) for name in missing
        }
        staged = dict(zip(names, run_concurrently(spark, stage_source, sources)))
    if staged:
        _record_staging(spark, layout, load_no, base_versions, staged)
    return _commit_sequentially(spark, layout, load_no, staged, before_commit)


def _commit_sequentially(
    spark: SparkSession,
    layout: Layout,
    load_no: int,
    staged: dict[str, StagedTable],
    before_commit: Callable[[str], None] | None,
) -> dict[str, LoadedTable]:
    loaded = {}
    for name, change in staged.items():
        if before_commit:
            before_commit(name)
        table = get_raw_table(spark, layout, name)
        counts = change.counts
        base = table.current()
        committed = table.commit(
            change.version, load_no=load_no, records=asdict(counts)
        )
        loaded[name] = LoadedTable(table, base, committed, counts)
        log.info(
            "Loaded %s: %d record(s), %d rejected",
            table.spec.name,
            counts.read,
            counts.rejected,
        )
    return loaded


def _record_staging(
    spark: SparkSession,
    layout: Layout,
    load_no: int,
    base_versions: dict[str, Version],
    staged: dict[str, StagedTable],
) -> None:
    """Write a load's staged tables and the raw layer's base versions to the staging journal."""
    journal = _staging_journal(spark, layout, load_no)
    version_numbers = {name: base.number for name, base in base_versions.items()}
    journal.write(
        len(journal) + 1,
        {
            "bases": version_numbers,
            "tables": {name: asdict(staged[name]) for name in staged},
        },
    )


def _recover_staged_tables(
    spark: SparkSession, layout: Layout, load_no: int, names: Sequence[str]
) -> dict[str, StagedTable]:
    """Return staged tables for ``names``, parents first; empty if files are missing or another job changed a raw table."""
    if not (entry := _staging_journal(spark, layout, load_no).latest()):
        return {}
    tables = {name: get_raw_table(spark, layout, name) for name in SOURCES}
    staged = {
        name: StagedTable.from_json(change)
        for name, change in entry["tables"].items()
        if name in names
    }
    committed = entry["tables"].keys() - staged.keys()
    expected_versions = {
        name: number + 1 if name in committed else number
        for name, number in entry["bases"].items()
    }
    is_current = all(
        table.current().number == expected_versions[name]
        for name, table in tables.items()
    )
    sizes_match = all(
        tables[name].size(change.new_folders) == change.new_bytes
        for name, change in staged.items()
    )
    return staged if is_current and sizes_match else {}


def _record_load(
    spark: SparkSession, request: Load, layout: Layout, load_no: int
) -> None:
    """Write the request to the load journal, unless it is being resumed from an existing entry."""
    journal = _load_journal(spark, layout)
    if len(journal) < load_no:
        delivery_path = Location(spark, request.delivery).absolute()
        journal.write(
            load_no,
            asdict(request)
            | {"delivery": delivery_path, "load_time": request.load_time.isoformat()},
        )


def _validate_sources(
    spark: SparkSession,
    stored: Datasets,
    delivery: Datasets,
    names: Sequence[str],
    strict: bool,
) -> list[ValidatedSource]:
    """Validate each source once and materialize it as Parquet, so merges can choose a join strategy by size."""
    validated = {}
    partitioner = LabelPartitioner(spark, RECORD_KINDS)

    def validate_sequentially(names: list[str]) -> None:
        for name in names:
            applications = (
                validated["applications"].read(REGULAR)
                if "applications" in validated
                else None
            )
            records = screening.screen(name, stored, delivery, applications)
            validated[name] = partitioner.materialize(
                records, screening.classify_record(name)
            )

    dependent = [name for name in names if name in ("applications", "workflow_events")]
    run_concurrently(
        spark,
        validate_sequentially,
        [[name] for name in names if name not in dependent] + [dependent],
    )
    totals = _collect_record_totals(
        {name: records.read(*RECORD_KINDS) for name, records in validated.items()}
    )
    sources = [
        ValidatedSource(
            name,
            validated[name],
            _build_record_counts(name, totals[name]),
            [t for t in totals[name] if t.day],
        )
        for name in names
    ]
    rejections = [
        f"{source.counts.rejected} in {source.name}"
        for source in sources
        if source.counts.rejected
    ]
    if strict and rejections:
        raise RejectedRecords(f"The delivery has bad records: {', '.join(rejections)}.")
    return sources


def _collect_record_totals(validated: dict[str, DataFrame]) -> dict[str, list[Row]]:
    """Collect validation counts per source in a single pass, with accepted events grouped by date."""
    if not validated:
        return {}
    results = {
        name: records.select(
            "record_no",
            "reason",
            screening.has_unparseable_date(name).alias("unreadable"),
            screening.event_day(name).alias("day"),
        )
        for name, records in validated.items()
    }
    error_aggs = F.count("reason").alias("rejected"), F.count_if("unreadable").alias(
        "unreadable"
    )
    totals = (
        union_with_label("source", results)
        .groupBy("source", "day")
        .agg(*daily_aggregates("record_no"), *error_aggs)
        .collect()
    )
    return {
        name: [total for total in totals if total.source == name] for name in validated
    }


def _build_record_counts(name: str, totals: list[Row]) -> RecordCounts:
    counts = RecordCounts(
        *[
            sum(total[field] for total in totals)
            for field in ("rows", "rejected", "unreadable")
        ]
    )
    if counts.unreadable_dates:
        log.warning(
            "%d unreadable date(s) in %s are read as null",
            counts.unreadable_dates,
            name,
        )
    return counts


def _stage_changes(
    table: Table, base: Version, source: ValidatedSource, load_time: datetime
) -> Version:
    records = source.accepted(REGULAR)
    if source.name == "workflow_events":
        incoming = source.accepted(REGULAR, INCOMPLETE)
        append = EventAppend(table, base, incoming, "record_no", source.days)
        stored = raw_rows.prefilter_stored_events(
            append.stored, incoming, source.counts.accepted
        )
        new_events = raw_rows.get_new_events(
            stored, records, incomplete=source.accepted(INCOMPLETE), sift=False
        )
        return append.stage(new_events, load_time)
    if source.name == "education":
        return table.stage_append(
            raw_rows.get_new_education(table.read(base), records, load_time), base
        )
    # A patch as large as the table costs as much to write as a full rewrite and adds merge-on-read overhead.
    if (
        base.parts
        and not fits_broadcast(records)
        and largest_scan_bytes(records) >= table.size(base.folders)
    ):
        return table.stage_replace(
            raw_rows.apply_upsert(table.read(base), records, table.spec, load_time),
            base,
        )
    stored = table.read_for(records, base, source.counts.accepted)
    return table.stage_patch(
        raw_rows.get_upserted_records(stored, records, table.spec, load_time), base
    )
