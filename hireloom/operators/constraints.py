"""Uniqueness, not-null and foreign key checks, since Parquet tables don't enforce constraints."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.numbers import or_false
from hireloom.operators.joins import lookup_join
from hireloom.operators.sizes import fits_broadcast


class RejectedRecords(ValueError):
    """Raised in strict mode when input violates a constraint, before any data is written."""


def any_null(*columns: str) -> Column:
    """Return a condition that is true if any of ``columns`` is null."""
    return reduce(or_, (F.col(column).isNull() for column in columns))


def first_violation(**violations: Column) -> Column:
    """Return the name of the first matching violation, or null for a valid row."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in violations.items()]
    )


def with_parent_flag(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    flag_column: str,
    spread_by: str,
    derived_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each child's ``key`` exists in ``parent_df``.

    Parent keys need not be unique. See ``lookup_join`` for ``spread_by`` and ``derived_from``.
    """
    if fits_broadcast(parent_df.select(key)):
        matches_df = parent_df.select(F.col(key).alias("_parent")).where(
            F.col("_parent") == F.col("_child").outer()
        )
        return (
            child_df.withColumn("_child", F.col(key))
            .withColumn(flag_column, matches_df.exists())
            .drop("_child")
        )
    parent_keys_df = (
        parent_df.select(key).distinct().withColumn(flag_column, F.lit(True))
    )
    flagged_df = lookup_join(
        child_df,
        parent_keys_df,
        key,
        "left",
        spread_by=spread_by,
        derived_from=derived_from,
    )
    return flagged_df.select(
        *child_df.columns, or_false(flag_column).alias(flag_column)
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``, ignoring keys that contain nulls."""
    counts_df = (
        df.where(~any_null(*key)).groupBy(*key).agg(F.count("*").alias("row_count"))
    )
    return counts_df.where(F.col("row_count") > 1)


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each non-null ``key`` in ``child_df`` that is missing from ``parent_df``, with its ``row_count``."""
    counts_df = (
        child_df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.join(parent_df.select(key), key, "left_anti")
