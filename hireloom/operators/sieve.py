"""Bloom filter that reduces shuffle input when the join keys are too large to broadcast.

Each key sets a few bits in one row of a small table, which is broadcast instead of the keys. A row whose
bits aren't all set cannot match. The remaining rows may match, and are passed to the exact join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.operators.sizes import broadcast_threshold, fits_broadcast

# This density gives a false positive rate of about 10%. The rate rises once the filter is capped at MAX_WORDS.
KEYS_PER_WORD = 12
MAX_WORDS = 2**20


@dataclass(frozen=True)
class KeyBloomFilter:
    """Bloom filter on the ``keys`` columns that separates possible matches from definite non-matches."""

    keys: Sequence[str]
    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], count: int | None = None
    ) -> KeyBloomFilter:
        """Build a filter from the keys of ``df``, which should be cheap to rescan. Passing ``count`` saves a scan."""
        return cls.of_hashes(df.select(F.xxhash64(*keys)), keys, count)

    @classmethod
    def of_hashes(
        cls, hashes_df: DataFrame, keys: Sequence[str], count: int | None = None
    ) -> KeyBloomFilter:
        """Build a filter from a single-column DataFrame containing the ``xxhash64`` of the keys."""
        count = hashes_df.count() if count is None else count
        num_words = min(count // KEYS_PER_WORD + 1, MAX_WORDS)
        key_hash = F.col("_hash")
        by_word = hashes_df.toDF("_hash").groupBy(
            F.pmod(key_hash, F.lit(num_words)).alias("_word")
        )
        return cls(
            keys, by_word.agg(F.bit_or(_bits(key_hash)).alias("_bits")), num_words
        )

    def possible(self, df: DataFrame) -> DataFrame:
        """Return all matching rows plus some false positives. Rows with equal keys get the same outcome."""
        return self._join(df, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that definitely don't match, the complement of ``possible``."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        key_hash = F.xxhash64(*self.keys)
        word_matches = F.pmod(key_hash, F.lit(self.size)) == F.col("_word")
        all_bits_set = _bits(key_hash).bitwiseAND(F.bitwise_not("_bits")) == 0
        return df.join(F.broadcast(self.words), word_matches & all_bits_set, how)


def should_prefilter(*join_sides: DataFrame) -> bool:
    """Return whether broadcast joins are enabled but none of ``join_sides`` is small enough to broadcast."""
    return broadcast_threshold(join_sides[0]) >= 0 and not any(
        map(fits_broadcast, join_sides)
    )


def build_key_prefilter(
    probe_df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    build_count: int | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a filter for ``probe_df`` or similar data that drops most keys absent from ``build_df``, if a join would shuffle both."""
    build_keys_df = build_df.select(*keys)
    # Equal values of different types have different hashes.
    if (
        should_prefilter(probe_df, build_keys_df)
        and probe_df.select(*keys).dtypes == build_keys_df.dtypes
    ):
        return KeyBloomFilter.of(build_keys_df, keys, build_count).possible
    return lambda df: df


def bloom_anti_join(
    df: DataFrame, exclude_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join on ``keys``, shuffling only the rows of ``df`` that may match. Key types must be the same on both sides."""
    if not should_prefilter(df, exclude_df):
        return df.join(exclude_df, list(keys), "left_anti")
    bloom_filter = KeyBloomFilter.of(exclude_df, keys)
    return (
        bloom_filter.possible(df)
        .join(exclude_df, list(keys), "left_anti")
        .unionByName(bloom_filter.ruled_out(df))
    )


def _bits(key_hash: Column) -> Column:
    positions = [
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    ]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
