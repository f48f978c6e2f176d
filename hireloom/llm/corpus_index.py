"""BM25 search over all the shards of a corpus.

Each task holds a subset of the queries and streams through every shard, merging the top-k hits. As a result, only the
queries are shuffled, frequent terms cause no task skew, and a task holds one shard in memory at a time.

Spark keeps several on-heap and off-heap copies of a row while transferring it to Python. To limit memory use, each
query is a separate row and each shard is split into consecutive small rows.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.arrays import to_binary_array, sizes_to_offsets
from hireloom.llm.batches import release_memory, with_memory_release, split_batches
from hireloom.llm.bm25 import Queries, TopKRanking, ShardIndex
from hireloom.session import checkpoint, materialize, scratch_folder

SHARD_PART_SCHEMA = "part binary, last boolean"
PART_BYTES = 128 * 1024
# monotonically_increasing_id() stores the row number in this many low bits and the partition ID above them.
ROW_BITS = 33
# Approximate per-task limits on the bytes of query text and the number of hits held for those queries.
QUERY_BYTES_PER_TASK = 20 * 1024 * 1024
HITS_PER_TASK = 2**22
RESULTS_PER_BATCH = 256


class CorpusIndex:
    """Checkpointed index shards, built by applying ``index_partition`` to each partition of ``rows``.

    ``weights`` holds the size of each document in bytes, indexed by document number.
    """

    def __init__(
        self,
        rows: DataFrame,
        index_partition: Callable[[Iterator[pa.RecordBatch]], Iterable[ShardIndex]],
        weights: np.ndarray,
    ):
        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _serialize_shards(index_partition(batches))

        self._shards = checkpoint(
            rows.mapInArrow(with_memory_release(build_shards), SHARD_PART_SCHEMA)
        )
        self._weights = weights
        self._stored = np.ones(len(weights), bool)

    def neighbours(
        self, query_mask: np.ndarray, candidate_mask: np.ndarray, depth: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document in ``query_mask`` with its top ``depth`` matches in ``candidate_mask``, best first.

        A document in neither mask may be pruned from the index, and must not appear in either mask in a later call.
        """
        id_dtype = np.min_scalar_type(len(candidate_mask))
        read_candidate_shards = _make_filtered_shard_reader(candidate_mask)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            queries, batches = _read_leading_queries(batches)
            release_memory()
            ranking = TopKRanking(queries, depth)
            for shard in read_candidate_shards(batches):
                ranking.search(shard)
            results = ranking.results()
            while chunk := list(islice(results, RESULTS_PER_BATCH)):
                records = [
                    {"number": doc_number, "best": hits.astype(id_dtype).tobytes()}
                    for doc_number, hits in chunk
                ]
                yield pa.RecordBatch.from_pylist(records)

        self._narrow(query_mask | candidate_mask)
        # The left side is streamed. Its empty first row joins to every query in a task; later rows join only to the first.
        shards_df = self._shards.coalesce(1).withColumn(
            "turn", F.monotonically_increasing_id()
        )
        joined_df = shards_df.crossJoin(
            self._queries(query_mask, depth).hint("shuffle_replicate_nl")
        )
        is_first_part = F.col("turn") == 0
        terms = F.when(is_first_part, F.col("terms")).alias("terms")
        joined_df = joined_df.where(is_first_part | F.col("first")).select(
            "place", "number", terms, "part", "last"
        )
        with scratch_folder(joined_df.sparkSession):
            results_df = materialize(
                joined_df.mapInArrow(
                    with_memory_release(search_partition), "number bigint, best binary"
                )
            )
            for doc_number, hits in results_df.toLocalIterator():
                yield doc_number, np.frombuffer(hits, id_dtype)

    def _narrow(self, keep_mask: np.ndarray) -> None:
        """Prune the shards to the documents in ``keep_mask`` if that removes more than half of the indexed bytes."""
        read_pruned_shards = _make_filtered_shard_reader(keep_mask)

        def prune_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _serialize_shards(read_pruned_shards(batches))

        if 2 * self._weights[keep_mask].sum() < self._weights[self._stored].sum():
            self._shards, self._stored = (
                checkpoint(
                    self._one_part_per_core().mapInArrow(
                        prune_shards, SHARD_PART_SCHEMA
                    )
                ),
                keep_mask,
            )

    def _queries(self, query_mask: np.ndarray, depth: int) -> DataFrame:
        """Distribute each shard's queries evenly over one partition per task, flagging each partition's ``first`` row."""
        num_cores = self._shards.sparkSession.sparkContext.defaultParallelism
        read_query_shards = _make_filtered_shard_reader(query_mask)
        min_tasks = max(
            self._weights[query_mask].sum() / QUERY_BYTES_PER_TASK,
            query_mask.sum() * depth / HITS_PER_TASK,
            1,
        )
        num_tasks = num_cores * math.ceil(min_tasks / num_cores)

        def extract_query_terms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in read_query_shards(batches):
                if len(shard.numbers):
                    task_ids = (
                        (shard.numbers.min() + np.arange(len(shard.numbers)))
                        % num_tasks
                    ).astype(np.int32)
                    doc_numbers = shard.numbers.astype(np.int64)
                    terms = to_binary_array(*shard.terms_by_text())
                    yield from split_batches(
                        [
                            pa.record_batch(
                                {
                                    "task": task_ids,
                                    "number": doc_numbers,
                                    "terms": terms,
                                }
                            )
                        ]
                    )

        queries_df = self._one_part_per_core().mapInArrow(
            extract_query_terms, "task int, number bigint, terms binary"
        )
        partitioned_df = queries_df.withColumn(
            "place", F.monotonically_increasing_id()
        ).repartitionById(num_tasks, F.col("task"))
        return partitioned_df.withColumn(
            "first", F.monotonically_increasing_id() % 2**ROW_BITS == 0
        )

    def _one_part_per_core(self) -> DataFrame:
        return self._shards.coalesce(
            self._shards.sparkSession.sparkContext.defaultParallelism
        )


def _read_leading_queries(
    batches: Iterator[pa.RecordBatch],
) -> tuple[Queries, Iterator[pa.RecordBatch]]:
    """Read the queries at the start of ``batches`` and return them with the remaining shard batches.

    Queries are ordered by source shard, which keeps similar vocabularies together.
    """
    rows = []
    for batch in batches:
        rows += batch.select(["place", "number", "terms"]).drop_null().to_pylist()
        if batch["terms"].null_count:
            batches = chain([batch], batches)
            break
    rows.sort(key=lambda row: row["place"])
    doc_numbers = np.array([row["number"] for row in rows])
    offsets = sizes_to_offsets([len(row["terms"]) // 8 for row in rows])
    terms = np.frombuffer(b"".join(row.pop("terms") for row in rows), np.uint64)
    return Queries.of(doc_numbers, terms, offsets), batches


def _make_filtered_shard_reader(
    kept: np.ndarray,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[ShardIndex]]:
    """Return a function that deserializes shards and filters them to the documents in the ``kept`` mask."""
    bitmap = np.packbits(kept, bitorder="little")

    def filter_shard(shard: ShardIndex) -> ShardIndex:
        return shard.only(bitmap[shard.numbers >> 3] >> (shard.numbers & 7) & 1 == 1)

    return lambda batches: map(filter_shard, _deserialize_shards(batches))


def _serialize_shards(shards: Iterable[ShardIndex]) -> Iterator[pa.RecordBatch]:
    """Serialize each non-empty shard into consecutive parts. The first is empty, and the final one is flagged ``last``."""
    for shard in (shard for shard in shards if len(shard.numbers)):
        buffer = io.BytesIO()
        for array in _compact_arrays(shard):
            np.save(buffer, array)
        offsets = np.array([0, *range(0, buffer.tell(), PART_BYTES), buffer.tell()])
        parts = to_binary_array(np.frombuffer(buffer.getvalue(), np.uint8), offsets)
        yield from split_batches(
            [pa.record_batch({"part": parts, "last": offsets[1:] == offsets[-1]})]
        )


def _deserialize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[ShardIndex]:
    buffer = io.BytesIO()
    for batch in batches:
        for part, is_last in zip(batch["part"], batch["last"].to_pylist()):
            buffer.write(part.as_buffer())
            if is_last:
                yield _unpack_shard(buffer.getbuffer()[: buffer.tell()])
                buffer.seek(0)


def _compact_arrays(shard: ShardIndex) -> tuple[np.ndarray, ...]:
    """Return a shard's arrays and its weight scale factor. Weights are quantized to 16 bits only if that is lossless."""
    doc_numbers, vocabulary, lengths, postings, weights = shard.arrays()
    scale = np.spacing(weights.max(initial=1)) * 2**8
    scaled = weights / scale
    quantized = scaled.astype(np.uint16)
    return (
        doc_numbers,
        vocabulary,
        lengths.astype(postings.dtype),
        postings,
        quantized if (quantized == scaled).all() else scaled,
        scale,
    )


def _unpack_shard(value: memoryview) -> ShardIndex:
    reader, arrays = pa.BufferReader(value), []
    while reader.tell() < reader.size():
        arrays.append(np.load(reader))
    doc_numbers, vocabulary, lengths, postings, scaled, scale = arrays
    return ShardIndex.from_arrays(
        doc_numbers, vocabulary, lengths.astype(np.int32), postings, scaled * scale
    )
