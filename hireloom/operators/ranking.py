"""Ranks, top-k and exact quantiles per group, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.numbers import integer_divide
from hireloom.operators.joins import lookup_join
from hireloom.session import materialize


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Spark plans this with a partial group limit, so each task sends at most ``k`` rows per group
    into the shuffle.
    """
    return df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ).where(F.col(rank_column) <= k)


def with_rank_by_count(
    df: DataFrame,
    keys: Sequence[str],
    count_column: str,
    rank_column: str,
    spread_by: str,
) -> DataFrame:
    """Add ``rank_column``: 1 plus the number of rows in the group with a higher ``count_column``.

    The window runs over the distinct counts only. Counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values, regardless of the group size.
    """
    df = materialize(df)
    ties_df = df.groupBy(*keys, count_column).agg(F.count("*").alias("ties"))
    cumulative_count = F.sum("ties").over(
        Window.partitionBy(*keys).orderBy(F.desc(count_column))
    )
    ranks_df = ties_df.select(
        *keys, count_column, (cumulative_count - F.col("ties") + 1).alias(rank_column)
    )
    return lookup_join(df, ranks_df, [*keys, count_column], spread_by=spread_by).select(
        *df.columns, rank_column
    )


def with_cumulative_weight(
    histogram_df: DataFrame, keys: Sequence[str], value_column: str, weight_column: str
) -> DataFrame:
    """Add the cumulative and total weights required by ``percentile``.

    The histogram should have few distinct values per group, such as days.
    """
    weight = F.when(F.col(value_column).isNotNull(), F.col(weight_column))
    window = Window.partitionBy(*keys)
    return histogram_df.withColumns(
        {
            "_at_or_below": F.sum(weight).over(window.orderBy(value_column)),
            "_total": F.sum(weight).over(window),
        }
    )


def percentile(value_column: str, percent: int) -> Column:
    """Return an aggregate for the smallest value whose cumulative weight reaches ``percent`` of the total."""
    return F.min(
        F.when(
            F.col("_at_or_below") * 100 >= F.col("_total") * percent,
            F.col(value_column),
        )
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    bucket_width: int,
    spread_by: str,
) -> DataFrame:
    """Compute the lower median per group of a non-negative integer column of any cardinality.

    The first pass finds the bucket containing the median, and the second finds the median within it.
    One window therefore covers a group's buckets, and the other at most ``bucket_width`` values.
    """
    values_df = df.where(F.col(value_column).isNotNull()).withColumn(
        "_bucket", integer_divide(F.col(value_column), bucket_width)
    )
    window = Window.partitionBy(*keys)

    buckets_df = values_df.groupBy(*keys, "_bucket").agg(F.count("*").alias("_size"))
    preceding_count = F.sum("_size").over(window.orderBy("_bucket")) - F.col("_size")
    rank_in_bucket = (
        integer_divide(F.sum("_size").over(window) + 1, 2) - preceding_count
    )
    median_buckets_df = buckets_df.withColumn("_rank", rank_in_bucket).where(
        F.col("_rank").between(1, F.col("_size"))
    )

    bucket_values_df = lookup_join(
        values_df,
        materialize(median_buckets_df),
        [*keys, "_bucket"],
        spread_by=spread_by,
    )
    histogram_df = bucket_values_df.groupBy(*keys, "_rank", value_column).agg(
        F.count("*").alias("_size")
    )
    reached_median = F.sum("_size").over(window.orderBy(value_column)) >= F.col("_rank")
    return (
        histogram_df.withColumn("_reached", reached_median)
        .where("_reached")
        .groupBy(*keys)
        .agg(F.min(value_column).alias(value_column))
    )
