"""Idempotent merges: upsert by key, insert if absent, and append for rows without a key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.numbers import or_zero
from hireloom.operators.joins import lookup_join, prefilter_by_keys
from hireloom.operators.sequences import SlicedWindow, row_number
from hireloom.operators.sieve import (
    KeyBloomFilter,
    should_prefilter,
    build_key_prefilter,
)
from hireloom.operators.sizes import fits_broadcast
from hireloom.schemas import TIME, TableSpec
from hireloom.session import materialize, measure

# Offset-based IDs have gaps, so limit them to half of the positive 64-bit range.
MAX_SHIFTED_ID = 2**62


def time_literal(timestamp: datetime) -> Column:
    """Return a UTC timestamp literal without a time zone. Naive datetimes are used as is, in any system zone."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast(TIME)


def collapse_by_key(
    records: DataFrame,
    key: Sequence[str],
    order: str,
    *,
    first: Sequence[str] = (),
    last: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key, with ``first`` columns from its earliest record and ``last`` from its latest.

    Nulls are not skipped. Partial aggregation reduces duplicates before the shuffle.
    """
    agg_specs = {"_first": (F.min_by, first), "_last": (F.max_by, last)}
    aggregates = {
        name: agg_fn(F.struct(*columns), order).alias(name)
        for name, (agg_fn, columns) in agg_specs.items()
        if columns
    }
    return (
        records.groupBy(*key)
        .agg(*aggregates.values())
        .select(*key, *[f"{name}.*" for name in aggregates])
    )


def first_per_key(records: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping all columns of the earliest record."""
    value_columns = [column for column in records.columns if column not in key]
    return collapse_by_key(records, key, order, first=value_columns).select(
        *records.columns
    )


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    spec: TableSpec,
    audit_time: datetime | None = None,
) -> DataFrame:
    """Upsert ``incoming``, which must have one row per key, and return the full table.

    Matched rows keep their frozen columns; all others are overwritten, even by nulls. If the table has
    audit columns, ``audit_time`` sets ``created_at`` on inserted rows and ``updated_at`` on all incoming rows.
    """
    return _merged(stored, incoming, spec, audit_time, "full")


def get_upsert_changes(
    stored: DataFrame,
    incoming: DataFrame,
    spec: TableSpec,
    audit_time: datetime | None = None,
) -> DataFrame:
    """Return only the rows that ``upsert`` would insert or update, for incremental writes to a large table."""
    required_columns = [
        column
        for column in spec.columns
        if column in (*spec.key, *spec.frozen, "created_at")
    ]
    return _merged(
        prefilter_by_keys(stored.select(*required_columns), incoming, spec.key),
        incoming,
        spec,
        audit_time,
        "left",
    )


def _merged(
    stored: DataFrame,
    incoming: DataFrame,
    spec: TableSpec,
    audit_time: datetime | None,
    how: str,
) -> DataFrame:
    if audit_time is not None:
        incoming = incoming.withColumns(
            {
                "created_at": time_literal(audit_time),
                "updated_at": time_literal(audit_time),
            }
        )
    old_df = stored.withColumn("_is_stored", F.lit(True)).alias("old")
    new_df = incoming.withColumn("_is_incoming", F.lit(True)).alias("new")

    def merge_column(column: str) -> Column:
        old_value = F.col(f"old.{column}")
        new_value = F.col(f"new.{column}")
        if column in spec.key:
            return F.col(column)
        if column in (*spec.frozen, "created_at"):
            return F.when(F.col("_is_stored"), old_value).otherwise(new_value)
        return (
            new_value
            if how == "left"
            else F.when(F.col("_is_incoming"), new_value).otherwise(old_value)
        )

    return new_df.join(old_df, list(spec.key), how).select(
        *[merge_column(column).alias(column) for column in spec.columns]
    )


def accumulate_totals(
    stored: DataFrame, increments: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments`` by adding its non-key columns to the stored values."""
    existing_df = stored.join(increments, list(key), "left_semi").select(
        *increments.columns
    )
    totals = [
        F.sum(column).alias(column)
        for column in increments.columns
        if column not in key
    ]
    return existing_df.unionByName(increments).groupBy(*key).agg(*totals)


def unseen(
    stored: DataFrame,
    records: DataFrame,
    key: Sequence[str],
    order: str,
    *,
    sift: bool = True,
) -> DataFrame:
    """Return the earliest record for each key that is not in ``stored``. Keys must not contain nulls.

    ``sift`` prefilters the stored keys. It can be disabled if most of them also appear in ``records``.
    """
    stored_keys_df = prefilter_by_keys(stored.select(*key), records, key)
    deduplicated_df = first_per_key(records, key, order)
    if not fits_broadcast(stored_keys_df):
        stored_keys_df = (
            stored_keys_df.transform(build_key_prefilter(stored_keys_df, records, key))
            if sift
            else stored_keys_df
        ).distinct()
    elif should_prefilter(records):
        deduplicated_df = _deduplicate_by_hash(records, key, order)
    return deduplicated_df.join(stored_keys_df, list(key), "left_anti").select(
        *records.columns
    )


def _deduplicate_by_hash(
    records: DataFrame, key: Sequence[str], order: str
) -> DataFrame:
    """Like ``first_per_key``, but shuffle key hashes first, and full rows only for possible duplicates."""
    duplicate_hashes_df = (
        records.groupBy(F.xxhash64(*key).alias("hash"))
        .count()
        .where("count > 1")
        .select("hash")
    )
    bloom_filter = KeyBloomFilter.of_hashes(materialize(duplicate_hashes_df), key)
    return bloom_filter.ruled_out(records).unionByName(
        first_per_key(bloom_filter.possible(records), key, order)
    )


def count_occurrences(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each combination of ``columns`` as ``copies``, treating nulls as equal."""
    return rows.groupBy(*columns).agg(F.count("*").alias("copies"))


def get_excess_records(
    records: DataFrame,
    existing_counts_df: DataFrame,
    columns: Sequence[str],
    order: str,
) -> DataFrame:
    """Drop the first ``copies`` occurrences of each record, as given by ``existing_counts_df``, and return the rest.

    This makes loading rows without a key idempotent: duplicates within a batch are preserved, and
    reloading the same batch adds nothing.
    """
    numbered_df = (
        SlicedWindow.of(records, columns, [order]).add(_copy_no=row_number()).rows
    )
    joined_df = lookup_join(
        numbered_df.withColumn("_values", F.struct(*columns)),
        existing_counts_df.select(F.struct(*columns).alias("_values"), "copies"),
        "_values",
        "left",
        spread_by=order,
        derived_from=records.select(F.struct(*columns).alias("_values")),
    )
    return joined_df.where(F.col("_copy_no") > or_zero("copies")).select(
        *records.columns
    )


@dataclass(frozen=True)
class IdRange:
    """Assigns IDs above ``last_id`` to rows whose unique order values range from ``lowest`` to ``highest``.

    Each ID is the order value plus a constant offset. IDs may have gaps, but need no sort and are
    deterministic across task retries. Falls back to consecutive row numbers if they would overflow.
    """

    last_id: int
    lowest: int
    highest: int

    def number(self, rows: DataFrame, id_column: str, order: str) -> DataFrame:
        if self.last_id + self.highest - self.lowest < MAX_SHIFTED_ID:
            return rows.withColumn(
                id_column,
                F.col(order) - F.lit(self.lowest).cast("bigint") + (self.last_id + 1),
            )
        numbered_df = (
            SlicedWindow.of(rows.withColumn("_all", F.lit(0)), ["_all"], [order])
            .add(_no=row_number())
            .rows
        )
        return numbered_df.withColumn(id_column, F.col("_no") + self.last_id).drop(
            "_all", "_no"
        )


def with_new_ids(
    new_df: DataFrame,
    id_column: str,
    order: str,
    *,
    stored: DataFrame,
    source: DataFrame,
) -> DataFrame:
    """Assign positive IDs above all stored IDs, increasing with ``order``, to ``new_df``, a subset of ``source``."""
    ids_and_order_df = stored.select(F.col(id_column).alias("id")).unionByName(
        source.select(F.col(order).alias("place")), allowMissingColumns=True
    )
    bounds = measure(
        ids_and_order_df,
        last_id=F.max("id"),
        lowest=F.min("place"),
        highest=F.max("place"),
    )
    id_range = IdRange(
        max(bounds["last_id"] or 0, 0), bounds["lowest"] or 0, bounds["highest"] or 0
    )
    return id_range.number(new_df, id_column, order)
