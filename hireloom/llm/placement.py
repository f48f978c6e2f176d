"""Distribute texts into equal-sized partitions, co-locating texts with similar vocabulary and length.

Any two index shards then share either many terms, which a single matrix product scores, or very few, which is
nearly free. Partitioning only affects search speed, never the results.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.arrays import top_bits
from hireloom.llm.batches import ROW_BYTES, apply_arrow_udf, sum_arrays
from hireloom.llm.bm25 import tokenize_terms

# A prefix is enough to characterise a text's vocabulary.
PREFIX_CHARACTERS = 1024
PROFILE_BITS = 8
MAX_PRINCIPAL_AXES = 12
# Log-scale buckets, two per doubling of a row's size in bytes.
LENGTH_BUCKETS = 64


def partition_by_vocabulary(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition ``rows`` (``doc_id``, non-null ``text``) by vocabulary into partitions of roughly equal byte size."""
    if num_partitions == 1:
        return rows.repartition(1)
    feature_cols = [
        F.substring("text", 1, PREFIX_CHARACTERS),
        F.octet_length("text").cast("bigint") + ROW_BYTES,
    ]
    features = rows.select(*feature_cols).toDF("opening", "size")
    axes = _principal_axes(
        features, min(num_partitions.bit_length() // 2 + 1, MAX_PRINCIPAL_AXES)
    )

    def assign_buckets(prefixes: pa.Array, sizes: pa.Array) -> np.ndarray:
        cluster = (_hashed_term_counts(prefixes) @ axes > 0) @ 2 ** np.arange(
            axes.shape[1]
        )
        # Order long texts first. They tend to score highest, so few later hits have to be ranked.
        return (cluster + 1) * LENGTH_BUCKETS - (2 * np.log2(sizes.to_numpy())).astype(
            np.int64
        )

    def accumulate_bytes(total: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(total, assign_buckets(*batch.columns), batch["size"].to_numpy())

    bucket_bytes = sum_arrays(
        features, accumulate_bytes, [LENGTH_BUCKETS << axes.shape[1]]
    )
    widths = num_partitions * bucket_bytes / max(bucket_bytes.sum(), 1)
    starts = np.cumsum(widths) - widths

    def assign_partitions(
        prefixes: pa.Array, sizes: pa.Array, salts: pa.Array
    ) -> list[np.ndarray]:
        bucket = assign_buckets(prefixes, sizes)
        return [
            np.clip(
                starts[bucket] + widths[bucket] * salts.to_numpy(),
                0,
                num_partitions - 1,
            ).astype(np.int32)
        ]

    # Include the source partition id in the salt to spread duplicate rows.
    salted = rows.withColumn(
        "draw", F.xxhash64("doc_id", "text", F.spark_partition_id()) / 2.0**64 + 0.5
    )
    assigned = salted.withColumn(
        "part",
        apply_arrow_udf(assign_partitions, "part int", *feature_cols, "draw")["part"],
    )
    return assigned.repartitionById(num_partitions, F.col("part")).select(
        "doc_id", "text"
    )


def _principal_axes(features: DataFrame, num_axes: int) -> np.ndarray:
    """Return the principal axes of the term counts as columns, strongest last. An average text projects to 0."""

    def accumulate_moments(total: np.ndarray, batch: pa.RecordBatch) -> None:
        vectors = _hashed_term_counts(batch["opening"])
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        total += vectors.T @ vectors

    moments = sum_arrays(features, accumulate_moments, [2**PROFILE_BITS] * 2)
    sums = moments.sum(axis=0)
    average = sums / max(sums.sum(), 1)
    axes = np.linalg.eigh(moments - np.outer(sums, average))[1][:, -num_axes:]
    return axes - average @ axes


def _hashed_term_counts(texts: pa.Array) -> np.ndarray:
    """Return a small term-count vector for each text, using feature hashing."""
    terms = tokenize_terms(texts)
    flat_indices = terms.text << PROFILE_BITS | top_bits(terms.hashes, PROFILE_BITS)
    return (
        np.bincount(flat_indices, minlength=len(texts) << PROFILE_BITS)
        .reshape(len(texts), -1)
        .astype(np.float64)
    )
