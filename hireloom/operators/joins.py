"""Many-to-one joins that handle skewed join keys.

Adaptive query execution splits a skewed join only if both inputs come directly from shuffles, which
rules out the common case of joining to an aggregate. ``lookup_join`` doesn't depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.sizes import fits_broadcast, largest_scan_bytes
from hireloom.operators.skew import HotKeys

# Prefilter only when a table is at least this many times the size of the one supplying the keys.
MIN_PREFILTER_GAIN = 2


def lookup_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    derived_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``fact_df`` to a dimension with one or a few rows per key, using an inner, left, semi or anti join.

    A dimension within the broadcast threshold is broadcast. One that is much larger than the fact
    table is prefiltered to the fact keys. If the fact table is also large, its hot keys are salted
    using ``spread_by``, which names columns that vary within a key.

    ``derived_from`` is a cheaper DataFrame with all the fact keys in a similar distribution, such as
    the underlying table. It replaces ``fact_df`` for prefiltering and skew detection.
    """
    keys = _as_list(on)
    if fits_broadcast(dimension_df):
        return fact_df.join(F.broadcast(dimension_df), keys, how)
    key_source_df = fact_df if derived_from is None else derived_from
    dimension_df = prefilter_by_keys(dimension_df, key_source_df, keys)
    hot_keys = (
        HotKeys(keys) if fits_broadcast(fact_df) else HotKeys.find(key_source_df, keys)
    )
    return (
        hot_keys.scatter(fact_df, *_as_list(spread_by))
        .join(hot_keys.replicate(dimension_df), hot_keys.join_keys, how)
        .drop("_shard")
    )


def prefilter_by_keys(
    df: DataFrame, key_source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``key_source_df`` with a broadcast semi join, so a later join shuffles less.

    Return ``df`` unchanged if it is too small to benefit or the keys exceed the broadcast threshold.
    """
    if fits_broadcast(df) or largest_scan_bytes(
        df
    ) < MIN_PREFILTER_GAIN * largest_scan_bytes(key_source_df):
        return df
    keys_df = key_source_df.select(*keys)
    return (
        df.join(F.broadcast(keys_df), list(keys), "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def _as_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
