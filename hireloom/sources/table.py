"""Versioned Parquet tables with atomic commits.

Spark can't overwrite a directory that it is reading, and a failed overwrite loses the previous state.
So each write goes to a new directory, and a numbered JSON manifest then lists the directories that
make up the table. Nothing is overwritten or deleted. A table supports a single writer; a concurrent
writer fails on commit, provided that the storage supports atomic renames.

    <table>/data/part=<id>/*.parquet
    <table>/data/part=<id>/period=<date>/*.parquet, if partitioned by period
    <table>/_versions/0000000001.json
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.numbers import or_false
from hireloom.operators.frames import union_all
from hireloom.operators.merge import collapse_by_key
from hireloom.operators.sieve import build_key_prefilter, bloom_anti_join
from hireloom.operators.sizes import largest_scan_bytes
from hireloom.schemas import TableSpec
from hireloom.session import write_parquet
from hireloom.sources import periods
from hireloom.sources.storage import Journal, Location

MAX_PARTS = 32
MAX_PATCHES = 8
# Compaction rewrites the full table only once the patches reach this fraction of its size.
REWRITE_RATIO = 0.25
# Below this size, adaptive query execution would coalesce all partitions of a write into one task.
SMALL_WRITE_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot."""

    number: int
    columns: dict[str, str]
    key: list[str]
    partition_by: list[str]
    parts: list[str] = field(default_factory=list)
    """Base data directories, unioned on read."""
    patches: list[str] = field(default_factory=list)
    """Upsert directories, whose rows replace those with the same key in the parts and earlier patches."""
    defaults: dict[str, Any] = field(default_factory=dict)
    """Default values for rows written before a column was added."""
    notes: dict[str, Any] = field(default_factory=dict)
    """Job progress metadata, committed atomically with the data."""

    @property
    def folders(self) -> list[str]:
        return [*self.parts, *self.patches]


class Table:
    """A versioned table named ``spec.name``, stored under the ``namespace`` directory."""

    def __init__(self, spark: SparkSession, namespace: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.location = f"{str(namespace).rstrip('/')}/{spec.name}"
        self._versions = Journal(spark, f"{self.location}/_versions")

    @classmethod
    def named(cls, spark: SparkSession, namespace: str, name: str) -> Table:
        """Open an existing table using its stored schema and key."""
        table = cls(spark, namespace, TableSpec(name, {}))
        if not table.exists():
            raise FileNotFoundError(f"There is no table at {table.location}.")
        return table

    def exists(self) -> bool:
        return len(self._versions) > 0

    def create(self, source_path: str | None = None) -> Table:
        """Create the table if it doesn't exist, either empty or referencing existing Parquet files in place."""
        return self._create_over([source_path] if source_path else [], [])

    def create_from(self, source: Table) -> Table:
        """Create the table if it doesn't exist, as a shallow clone of an unpartitioned ``source``."""
        version = source.current()
        return self._create_over(
            *[
                list(map(source._path, folders))
                for folders in (version.parts, version.patches)
            ]
        )

    def current(self) -> Version:
        """Return the latest committed version. A missing table is empty until its first commit creates it."""
        if entry := self._versions.latest():
            return Version(**entry)
        return Version(
            0, self.spec.columns, list(self.spec.key), list(self.spec.partition_by)
        )

    @property
    def notes(self) -> dict[str, Any]:
        return self.current().notes

    def size(self, folders: Collection[str]) -> int:
        """Return the total size of ``folders`` in bytes, skipping any that don't exist."""
        return sum(
            self._size(folder)
            for folder in folders
            if Location(self.spark, self._path(folder)).exists()
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a snapshot, by default the latest. Later commits don't affect the returned DataFrame."""
        return self._read(version or self.current())

    def read_for(
        self,
        keys_df: DataFrame,
        version: Version | None = None,
        key_count: int | None = None,
    ) -> DataFrame:
        """Read a superset of the rows matching ``keys_df``, so a join can avoid shuffling the full table."""
        version = version or self.current()
        return self._read(
            version,
            build_key_prefilter(
                self._scan(version, version.parts), keys_df, version.key, key_count
            ),
        )

    def read_days(
        self, days: Collection[str], version: Version | None = None
    ) -> DataFrame:
        """Read the rows for the given dates, using partition pruning (see ``periods``)."""
        version, target_partitions = (
            version or self.current(),
            periods.partitions_for_days(days),
        )

        def prune_partitions(part: str) -> list[str]:
            names = (
                Location(self.spark, self._path(part)).names()
                if _is_managed_folder(part)
                else []
            )
            partitions = {
                name for name in names if name.startswith(f"{periods.PERIOD}=")
            }
            return (
                [f"{part}/{name}" for name in sorted(partitions & target_partitions)]
                if partitions
                else [part]
            )

        pruned = replace(
            version,
            parts=[
                folder for part in version.parts for folder in prune_partitions(part)
            ],
        )
        return self.read(pruned).where(periods.is_on_days(self.spec.dated_by, days))

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` belong to. The table must be partitioned by one date column."""
        version = self.current()
        table_df = self.read(version)
        if not version.parts:
            return table_df
        (column,) = version.partition_by
        epoch_day = F.unix_date(column)
        days = [value for (value,) in rows.select(epoch_day).distinct().collect()]
        date_filter = epoch_day.isin([value for value in days if value is not None])
        return table_df.where(
            date_filter | F.col(column).isNull() if None in days else date_filter
        )

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows without modifying existing files."""
        self.commit(self.stage_append(rows), **notes)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self.commit(self.stage_replace(rows), **notes)

    def recreate(self, rows: DataFrame) -> None:
        """Overwrite the table like ``replace``, and reset its schema to that of ``self.spec``."""
        self.commit(
            self.stage_replace(
                rows, replace(self.current(), columns=self.spec.columns, defaults={})
            )
        )

    def patch(self, rows: DataFrame, **notes: Any) -> None:
        """Upsert by key, writing only the given rows. ``rows`` must have unique keys."""
        self.commit(self.stage_patch(rows), **notes)

    def delete_where(self, condition: Column) -> int:
        """Delete the rows for which ``condition`` is true, and return the number deleted."""
        rows = self.read()
        deleted_count = rows.where(condition).count()
        if deleted_count:
            self.replace(rows.where(~or_false(condition)))
        return deleted_count

    def add_column(self, name: str, sql_type: str, default: Any) -> bool:
        """Add a column if it doesn't exist, without rewriting data files. Return whether it was added."""
        version = self.current()
        if name in version.columns:
            return False
        columns = version.columns | {name: sql_type}
        defaults = version.defaults | {name: default}
        self.commit(replace(version, columns=columns, defaults=defaults))
        return True

    def stage_append(
        self,
        rows: DataFrame,
        base: Version | None = None,
        rows_per_day: Mapping[str, int] | None = None,
    ) -> Version:
        """Write the files for an ``append`` without committing. ``base`` is the version ``rows`` were derived from.

        For a table partitioned by period, passing an estimated ``rows_per_day`` avoids counting the rows.
        """
        version = base or self.current()
        version = replace(
            version, parts=[*version.parts, self._write(version, rows, rows_per_day)]
        )
        return (
            self._with_fewer_parts(version)
            if len(version.parts) > MAX_PARTS
            else version
        )

    def stage_replace(self, rows: DataFrame, base: Version | None = None) -> Version:
        """Write the files for a ``replace`` without committing."""
        version = base or self.current()
        return replace(version, parts=[self._write(version, rows)], patches=[])

    def stage_patch(self, rows: DataFrame, base: Version | None = None) -> Version:
        """Write the files for a ``patch`` without committing."""
        version = base or self.current()
        if not version.parts:
            return self.stage_replace(rows, version)
        version = replace(
            version, patches=[*version.patches, self._write(version, rows)]
        )
        return (
            self._with_fewer_patches(version)
            if len(version.patches) > MAX_PATCHES
            else version
        )

    def commit(self, staged: Version, **notes: Any) -> Version:
        """Make a staged version visible to readers. Raise FileExistsError if its base version is stale."""
        version = replace(staged, number=staged.number + 1, notes=staged.notes | notes)
        self._versions.write(version.number, asdict(version))
        return version

    def _create_over(self, parts: list[str], patches: list[str]) -> Table:
        if not self.exists():
            parts, patches = (
                [Location(self.spark, path).absolute() for path in paths]
                for paths in (parts, patches)
            )
            self.commit(replace(self.current(), parts=parts, patches=patches))
        return self

    def _with_fewer_parts(self, version: Version) -> Version:
        """Compact the smaller half of the parts, so that frequent small appends don't slow down reads."""
        small_parts = sorted(version.parts, key=self._size)[: len(version.parts) // 2]
        compacted = self._write(version, self._scan(version, small_parts))
        return replace(
            version,
            parts=[part for part in version.parts if part not in small_parts]
            + [compacted],
        )

    def _with_fewer_patches(self, version: Version) -> Version:
        if sum(map(self._size, version.patches)) >= REWRITE_RATIO * sum(
            map(self._size, version.parts)
        ):
            return self.stage_replace(self.read(version), version)
        return replace(
            version, patches=[self._write(version, self._latest_patched_rows(version))]
        )

    def _size(self, folder: str) -> int:
        return Location(self.spark, self._path(folder)).size()

    def _read(
        self,
        version: Version,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        apply_filter = prefilter or (lambda rows: rows)
        rows = apply_filter(self._scan(version, version.parts))
        if version.patches:
            patched_keys = apply_filter(
                self._scan(version, version.patches).select(*version.key)
            )
            if prefilter:
                unpatched = rows.join(patched_keys, version.key, "left_anti")
            else:
                unpatched = bloom_anti_join(rows, patched_keys, version.key)
            rows = apply_filter(self._latest_patched_rows(version)).unionByName(
                unpatched
            )
        return rows.select(*version.columns)

    def _latest_patched_rows(self, version: Version) -> DataFrame:
        patch_dfs = [self._scan(version, [patch]) for patch in version.patches]
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        numbered = union_all(
            rows.withColumn("_patch_no", F.lit(index))
            for index, rows in enumerate(patch_dfs)
        )
        value_columns = [
            column for column in version.columns if column not in version.key
        ]
        return collapse_by_key(numbered, version.key, "_patch_no", last=value_columns)

    def _scan(self, version: Version, folders: list[str]) -> DataFrame:
        def scan(paths: list[str], **options: str | bool) -> DataFrame:
            reader = self.spark.read.schema(
                TableSpec(self.spec.name, version.columns).ddl
            ).options(**options)
            return reader.parquet(*map(self._path, paths)).select(*version.columns)

        if not folders:
            return scan([]).limit(0)
        read_options = (
            {"basePath": f"{self.location}/data"}
            if version.partition_by
            else {"recursiveFileLookup": True}
        )
        managed_folders = [folder for folder in folders if _is_managed_folder(folder)]
        external_dfs = [
            scan([folder]) for folder in folders if not _is_managed_folder(folder)
        ]
        rows = union_all(
            [*external_dfs, scan(managed_folders, **read_options)]
            if managed_folders
            else external_dfs
        )
        return rows.fillna(version.defaults) if version.defaults else rows

    def _write(
        self,
        version: Version,
        rows: DataFrame,
        rows_per_day: Mapping[str, int] | None = None,
    ) -> str:
        folder = f"data/part={uuid.uuid4().hex}"
        partition_by = version.partition_by
        rows = rows.selectExpr(
            *[
                f"CAST(`{name}` AS {sql_type})"
                for name, sql_type in version.columns.items()
            ]
        )
        if time_column := self.spec.dated_by:
            daily_counts = (
                periods.count_rows_per_day(rows, time_column)
                if rows_per_day is None
                else rows_per_day
            )
            rows = rows.select("*", periods.period_of(time_column, daily_counts))
            partition_by = [periods.PERIOD]
        # Both branches limit the number of files per partition. Rebalancing also splits skewed partitions across tasks.
        if partition_by and largest_scan_bytes(rows) < SMALL_WRITE_BYTES:
            rows = rows.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_by
            )
        elif partition_by:
            rows = rows.hint("rebalance", *partition_by)
        write_parquet(rows, self._path(folder), partition_by)
        return folder

    def _path(self, folder: str) -> str:
        return f"{self.location}/{folder}" if folder.startswith("data/") else folder


def _is_managed_folder(folder: str) -> bool:
    """Return whether the folder was written by a table, rather than registered as external data."""
    return "data/part=" in folder


def publish(rows: DataFrame, namespace: str, name: str) -> DataFrame:
    """Overwrite a result table with ``rows``, and return a DataFrame that reads from it."""
    table = Table(rows.sparkSession, namespace, TableSpec.of(name, rows))
    table.recreate(rows)
    return table.read()
