"""Skew-resistant window functions for groups of any size.

A standard window processes a whole group in one task. ``SlicedWindow`` splits large groups into ordered
slices, evaluates the window within each slice, and corrects the results using one summary row per slice.
Small groups aren't split, and if there are no large groups the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hireloom.functions.numbers import or_zero
from hireloom.operators.frames import with_column_evaluated_once
from hireloom.operators.skew import HOT_SLICES, MAX_SLICES, sample_for_skew
from hireloom.session import checkpoint, measure


@dataclass(frozen=True)
class SequenceFunction:
    """A window function decomposed into three parts for per-slice evaluation."""

    summary: Column
    """An aggregate over one slice."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried in from other slices, given the summaries and a window over the group's slices."""
    value: Callable[[WindowSpec, Column], Column]
    """Computes the result, given a window over the slice's rows and the carry (null for an unsliced group)."""


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def previous(column: str) -> SequenceFunction:
    """Return the column's value in the previous row, like ``lag``."""
    return SequenceFunction(
        F.max_by(column, "_order"),
        lambda last_value, slice_window: F.lag(last_value).over(slice_window),
        lambda row_window, carry: F.call_function("lag", column, F.lit(1), carry).over(
            row_window
        ),
    )


def lead(column: str) -> SequenceFunction:
    """Return the column's value in the next row, like ``lead``."""
    return SequenceFunction(
        F.min_by(column, "_order"),
        lambda first_value, slice_window: F.lead(first_value).over(slice_window),
        lambda row_window, carry: F.call_function("lead", column, F.lit(1), carry).over(
            row_window
        ),
    )


def first(column: str) -> SequenceFunction:
    """Return the column's value in the group's first row.

    The carry is a struct to distinguish a null value from a missing carry.
    """
    return SequenceFunction(
        F.min_by(F.struct(column), "_order"),
        lambda first_value, slice_window: F.first(first_value).over(slice_window),
        lambda row_window, carry: F.coalesce(
            carry, F.struct(F.first(column).over(row_window).alias(column))
        )[column],
    )


def row_number() -> SequenceFunction:
    """Return the 1-based row number within the group as a bigint."""
    return SequenceFunction(
        F.count("*"),
        lambda row_count, slice_window: F.sum(row_count).over(slice_window) - row_count,
        lambda row_window, carry: F.row_number().over(row_window).cast("bigint")
        + or_zero(carry),
    )


def exclusive_running_sum(amount: Column) -> SequenceFunction:
    """Return the sum of a non-null ``amount`` over the preceding rows in the group."""
    return SequenceFunction(
        F.sum(amount),
        lambda total, slice_window: F.sum(total).over(slice_window) - total,
        lambda row_window, carry: F.sum(amount).over(row_window)
        - amount
        + or_zero(carry),
    )


def length() -> SequenceFunction:
    """Return the number of rows in the group."""
    return SequenceFunction(
        F.count("*"),
        lambda row_count, slice_window: F.sum(row_count).over(
            _unbounded_frame(slice_window)
        ),
        lambda row_window, carry: F.coalesce(
            carry, F.count("*").over(_unbounded_frame(row_window))
        ),
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted by ``order``. Create it with ``of``; read results from ``rows``."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        derived_from: DataFrame | None = None,
    ) -> SlicedWindow:
        """Create a window over ``df``. ``order`` sorts ascending, nulls first, and must be unique within a group.

        ``derived_from`` is a cheaper DataFrame with the same large groups, which is sampled instead of ``df``.
        """
        boundaries_df, max_boundaries = _compute_slice_boundaries(
            df if derived_from is None else derived_from, keys, order
        )
        if not max_boundaries:
            return cls(df, tuple(keys), tuple(order), sliced=False)
        df = df.withColumn("_group", F.xxhash64(*keys)).join(
            F.broadcast(boundaries_df), "_group", "left"
        )
        return cls(
            _assign_slices(df, order, max_boundaries),
            tuple(keys),
            tuple(order),
            sliced=True,
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop("_group", "_slice")

    def where(self, condition: Column) -> SlicedWindow:
        """Filter the rows seen by subsequent window functions, without requiring another shuffle."""
        return replace(self, frame=self.frame.where(condition))

    def add(self, **functions: SequenceFunction) -> SlicedWindow:
        """Add a column per named function."""
        row_window = Window.partitionBy(
            *self.keys, *(["_slice"] if self.sliced else [])
        ).orderBy(*self.order)
        df = self._with_carries(functions) if self.sliced else self.frame
        new_columns = {
            name: function.value(
                row_window, F.col("_carry")[name] if self.sliced else F.lit(None)
            )
            for name, function in functions.items()
        }
        return replace(self, frame=df.withColumns(new_columns).drop("_carry"))

    def _with_carries(self, functions: dict[str, SequenceFunction]) -> DataFrame:
        df = self.frame.withColumn("_keys", F.struct(*self.keys))
        summaries_df = (
            df.where(F.col("_slice").isNotNull())
            .withColumn("_order", F.struct(*self.order))
            .groupBy("_keys", "_slice")
            .agg(
                *[function.summary.alias(name) for name, function in functions.items()]
            )
        )
        slice_window = Window.partitionBy("_keys").orderBy("_slice")
        carry = F.struct(
            *[
                function.carry(F.col(name), slice_window).alias(name)
                for name, function in functions.items()
            ]
        )
        # Safe to broadcast: one row per slice of a large group, at most 2 * MAX_SLICES in total.
        carries_df = F.broadcast(
            summaries_df.select("_keys", "_slice", carry.alias("_carry"))
        )
        return df.join(carries_df, ["_keys", "_slice"], "left").drop("_keys")


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return the sorted slice start values of each large group, and the maximum number of boundaries per group."""
    sample_result = sample_for_skew(df.select(*keys, *order))
    if sample_result is None:
        return None, 0
    sample_df, samples_per_slice = sample_result
    boundaries_df = (
        sample_df.select(
            F.xxhash64(*keys).alias("_group"), F.struct(*order).alias("cut")
        )
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("_group").orderBy("cut"))
        )
        .where(F.col("rank") % samples_per_slice == 0)
        .limit(MAX_SLICES)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("cut")).alias("_cuts"))
        .where(F.size("_cuts") >= HOT_SLICES)
    )
    boundaries_df = checkpoint(boundaries_df)
    return (
        boundaries_df,
        measure(boundaries_df, most=F.max(F.size("_cuts")))["most"] or 0,
    )


def _assign_slices(
    df: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Assign each row a slice index by binary search over its group's boundaries, one projection per step."""
    df = df.withColumn("_slice", F.when(F.col("_cuts").isNotNull(), 0))
    for bit in reversed(range(max_boundaries.bit_length())):
        probe_index = F.col("_slice") + (1 << bit)
        reached_boundary = F.try_element_at("_cuts", probe_index) <= F.struct(*order)
        df = df.withColumn(
            "_slice", F.when(reached_boundary, probe_index).otherwise(F.col("_slice"))
        )
    # Block predicate pushdown, which would inline each step's expression into the next.
    return with_column_evaluated_once(df.drop("_cuts"), "_slice", F.col("_slice"))
