"""Data skew handling: detect hot keys and salt them across multiple tasks."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.session import shuffle_partitions

# A group of at least HOT_SLICES slices is hot and gets split. Smaller groups are cheap enough for a single task.
MIN_SLICE_ROWS_SETTING = "spark.hireloom.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
HOT_SLICES = 3
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 16
MAX_SLICES = 262_144
MAX_HOT_KEYS = 10_000
MAX_HOT_KEY_CACHE_SIZE = 256

_hot_key_cache: dict[tuple, HotKeys] = {}


def sample_for_skew(df: DataFrame) -> tuple[DataFrame, int] | None:
    """Return a sample for hot key detection and the number of sampled rows that represent one slice.

    Returns None if the input is too small to have a hot key. A slice is a fixed fraction of a shuffle
    partition, so the sample and any hot key metadata later collected or broadcast are bounded
    regardless of input size. The sample only affects how work is distributed, never the results.
    """
    spark, row_count = df.sparkSession, df.count()
    num_slices = min(SLICES_PER_PARTITION * shuffle_partitions(spark), MAX_SLICES)
    min_slice_rows = int(
        spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
    )
    slice_rows = max(min_slice_rows, math.ceil(row_count / num_slices))
    if row_count < HOT_SLICES * slice_rows:
        return None
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    return df.sample(samples_per_slice / slice_rows, seed=0), samples_per_slice


@dataclass(frozen=True)
class HotKeys:
    """The number of shards (salt values) for each hot join key. All other keys have one shard."""

    keys: Sequence[str]
    hashes_by_shards: dict[int, list[int]] = field(default_factory=dict)
    """Key hashes by shard count. Counts are powers of two, so finding a key's count takes only a few set lookups."""

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect the hot keys of ``df``. They only affect work distribution, so they are safe to cache per query plan."""
        keys_df, spark = df.select(*keys), df.sparkSession
        cache_key = (
            keys_df.semanticHash(),
            *keys,
            shuffle_partitions(spark),
            spark.conf.get(MIN_SLICE_ROWS_SETTING, None),
        )
        if len(_hot_key_cache) >= MAX_HOT_KEY_CACHE_SIZE:
            _hot_key_cache.clear()
        return _hot_key_cache.get(cache_key) or _hot_key_cache.setdefault(
            cache_key, cls._search(keys_df, keys)
        )

    @classmethod
    def _search(cls, keys_df: DataFrame, keys: Sequence[str]) -> HotKeys:
        sample_result = sample_for_skew(keys_df)
        if sample_result is None:
            return cls(keys)
        sample_df, samples_per_slice = sample_result
        key_sizes_df = sample_df.groupBy(F.xxhash64(*keys)).agg(
            (F.count("*") / samples_per_slice).alias("slices")
        )
        hot_keys_df = (
            key_sizes_df.where(F.col("slices") >= HOT_SLICES)
            .orderBy(F.desc("slices"))
            .limit(MAX_HOT_KEYS)
        )
        hashes_by_shards = defaultdict(list)
        for key_hash, num_slices in hot_keys_df.collect():
            hashes_by_shards[2 ** math.ceil(math.log2(num_slices))].append(key_hash)
        return cls(keys, hashes_by_shards)

    @property
    def join_keys(self) -> list[str]:
        """The columns for joining the salted side to the replicated side."""
        return [*self.keys, "_shard"] if self.hashes_by_shards else list(self.keys)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows whose key has multiple shards."""
        return self._shards() > 1

    def scatter(self, df: DataFrame, *salt_cols: str) -> DataFrame:
        """Salt each row with one of its key's shards, using a hash so that task retries are deterministic."""
        if not self.hashes_by_shards:
            return df
        return df.withColumn(
            "_shard", F.pmod(F.xxhash64(*salt_cols), self._shards()).cast("int")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's shards."""
        if not self.hashes_by_shards:
            return df
        return df.withColumn(
            "_shard", F.explode(F.sequence(F.lit(0), self._shards() - 1))
        )

    def _shards(self) -> Column:
        key_hash = F.xxhash64(*self.keys)
        shard_counts = [
            F.when(key_hash.isin(hashes), num_shards)
            for num_shards, hashes in self.hashes_by_shards.items()
        ]
        return F.coalesce(*shard_counts, F.lit(1))
