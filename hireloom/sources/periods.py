"""Date partitioning on a timestamp column, so that readers can prune partitions.

Partitions are daily by default. When a write spreads few rows over several dates in a month, those rows go to
a monthly partition instead, to avoid small files. Rows with a null timestamp have their own partition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD = "period"
UNDATED = "undated"
MIN_ROWS_PER_DATE = 100_000


def day_of(time_column: str) -> Column:
    """Return the date of ``time_column`` as an ISO string, or ``UNDATED`` if it is null."""
    return F.expr(_day_sql(time_column))


def count_rows_per_day(rows: DataFrame, time_column: str) -> dict[str, int]:
    return dict(rows.groupBy(day_of(time_column)).count().collect())


def period_of(time_column: str, rows_per_day: Mapping[str, int]) -> Column:
    """Return each row's partition value, choosing day or month from the write's estimated ``rows_per_day``."""
    daily_counts_by_month = defaultdict(list)
    for day, row_count in rows_per_day.items():
        daily_counts_by_month[_month(day)].append(row_count)
    sparse_months = [
        month
        for month, counts in daily_counts_by_month.items()
        if len(counts) > 1 and sum(counts) < MIN_ROWS_PER_DATE * len(counts)
    ]
    day = _day_sql(time_column)
    month = f"left({day}, length({day}) - 3)"
    return F.expr(f"if({_in_list_sql(month, sparse_months)}, {month}, {day})").alias(
        PERIOD
    )


def partitions_for_days(days: Collection[str]) -> set[str]:
    """Return the names of all daily and monthly partitions that may contain rows for ``days``."""
    return {f"{PERIOD}={period}" for day in days for period in (day, _month(day))}


def is_on_days(time_column: str, days: Collection[str]) -> Column:
    """Return a predicate that is true when ``time_column`` falls on one of ``days``."""
    return F.expr(_in_list_sql(_day_sql(time_column), days))


def _day_sql(time_column: str) -> str:
    return f"coalesce(string(date(`{time_column}`)), '{UNDATED}')"


def _month(day: str) -> str:
    return day.rpartition("-")[0] or day


def _in_list_sql(value: str, texts: Collection[str]) -> str:
    return f"{value} IN ({', '.join(map(repr, texts))})" if texts else "false"
