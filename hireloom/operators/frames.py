"""Helpers for combining and reshaping DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_column: str, dfs: dict[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate an expensive expression only once per row.

    Predicate pushdown inlines a column's expression into every filter pushed below its projection.
    Exploding a single-element array leaves the rows unchanged and blocks pushdown of filters on the result.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def build_date_spine(
    df: DataFrame, date_column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and date, from the group's earliest ``date_column`` value to its latest."""
    date_ranges_df = df.groupBy(*keys).agg(
        F.sequence(F.min(date_column), F.max(date_column)).alias("days")
    )
    return date_ranges_df.select(*keys, F.explode("days").alias(date_column))
