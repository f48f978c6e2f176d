"""Utilities for running NumPy code over a DataFrame in small Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireloom.llm.arrays import to_binary_array, get_bytes_and_offsets

# Intermediate arrays are many times larger than the input text. This batch size keeps them in the CPU cache.
BATCH_BYTES = 256 * 1024
ROW_BYTES = 512
CELLS_PER_CHUNK = 1024

TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 3 * 1024 * 1024

VARIABLE_WIDTH = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())

BatchTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into non-empty batches of about ``size`` bytes. Oversized rows are kept intact."""
    for batch in batches:
        byte_offsets = np.arange(len(batch)) * ROW_BYTES
        for column in batch.columns:
            if column.type in VARIABLE_WIDTH:
                byte_offsets += get_bytes_and_offsets(column)[1][:-1]
        starts = np.flatnonzero(np.diff(byte_offsets // size, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit.

    Each batch has several off-heap copies, which take a few hundred megabytes per task at Spark's
    default size. The setting persists for the session and does not affect results.
    """
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)


def release_memory() -> None:
    """Release this process's freed memory to the operating system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(task: BatchTask) -> BatchTask:
    """Wrap ``task`` to release freed memory to the operating system before and after it runs.

    Spark reuses Python workers across tasks, so each would otherwise stay at its peak memory usage.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from task(batches)
        release_memory()

    return wrapper


def apply_arrow_udf(
    func: Callable[..., Sequence],
    schema: str,
    *inputs: Column | str,
    size: int = BATCH_BYTES,
) -> Column:
    """Compute a struct column with ``func``, which takes one Arrow array per input and returns one array per field."""
    limit_arrow_batch_bytes(SparkSession.active())
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(return_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        chunks = []
        for batch in split_batches(
            [pa.record_batch(list(arrays), names=[""] * len(arrays))], size
        ):
            results = zip(func(*batch.columns), fields, strict=True)
            columns = [pa.array(values, field.type) for values, field in results]
            chunks.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(apply, return_type)(*inputs)


def with_results(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the fields returned by ``apply_arrow_udf`` to ``df`` as columns, replacing any with the same name.

    A downstream filter on these columns does not re-evaluate the UDF.
    """
    passthrough_df = df.drop(*StructType.fromDDL(schema).names)
    return passthrough_df.select(
        "*", F.inline(F.array(apply_arrow_udf(func, schema, *inputs)))
    )


def sum_arrays(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: Sequence[int],
) -> np.ndarray:
    """Aggregate ``df`` into an array of the given ``shape`` by calling ``accumulate(array, batch)`` on each batch.

    Each task builds a partial array. The arrays are split into chunks and summed by chunk on the
    executors, so the driver collects only one copy regardless of the number of tasks.
    """
    limit_arrow_batch_bytes(df.sparkSession)
    num_cells = int(np.prod(shape))
    chunked_shape = (num_cells // CELLS_PER_CHUNK + 1, CELLS_PER_CHUNK)

    def to_record_batch(chunk_ids: Sequence[int], chunks: np.ndarray) -> pa.RecordBatch:
        packed = to_binary_array(
            chunks.ravel(), np.arange(len(chunk_ids) + 1) * CELLS_PER_CHUNK
        )
        return pa.record_batch(
            {"piece": pa.array(chunk_ids, pa.int64()), "cells": packed}
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = np.zeros(chunked_shape)
        for batch in split_batches(batches):
            accumulate(chunks.ravel()[:num_cells].reshape(shape), batch)
        nonzero_ids = np.flatnonzero(chunks.any(axis=1))
        yield to_record_batch(nonzero_ids, chunks[nonzero_ids])

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in split_batches(batches):
            for chunk_id, packed in zip(
                batch["piece"].to_pylist(), batch["cells"].to_pylist()
            ):
                sums[chunk_id] += np.frombuffer(packed)
        yield to_record_batch(list(sums), np.array(list(sums.values())))

    schema = "piece bigint, cells binary"
    total = np.zeros(chunked_shape)
    for chunk_id, packed in (
        df.mapInArrow(aggregate_partition, schema)
        .repartition("piece")
        .mapInArrow(merge_chunks, schema)
        .collect()
    ):
        total[chunk_id] = np.frombuffer(packed)
    return total.ravel()[:num_cells].reshape(shape)
