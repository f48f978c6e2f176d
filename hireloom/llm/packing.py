"""Pack related documents together into training sequences.

Each context window starts with a seed document and is filled with unused documents retrieved from the whole corpus,
in descending order of BM25 score against the seed. The document that overflows is split, and its remainder seeds the
next window. Windows therefore form chains of bounded size, and only the last window of a chain needs padding.

Neighbours are prefetched in rounds for documents that are likely to become seeds soon. If a seed's neighbour list
is missing or exhausted, its chain waits for the next round, which searches all unused documents. Prefetching
therefore affects the number of rounds and the order in which chains advance, but a seed always gets its best unused
neighbour.
"""

from __future__ import annotations

import copy
import math
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.arrays import to_binary_array, sizes_to_offsets, top_bits
from hireloom.llm.batches import (
    ROW_BYTES,
    with_memory_release,
    split_batches,
    sum_arrays,
)
from hireloom.llm.bm25 import (
    FREQUENCY_BITS,
    CorpusStatistics,
    Postings,
    ShardIndex,
    tokenize_terms,
)
from hireloom.llm.corpus_index import ROW_BITS, CorpusIndex
from hireloom.llm.documents import text_or_empty
from hireloom.llm.placement import partition_by_vocabulary
from hireloom.llm.tokens import TokenEncoder, token_count
from hireloom.session import checkpoint

SHARD_BYTES = 3 * 1024 * 1024
CHAINS_PER_TASK = 32
# Tokenizing takes many times the memory of the input text, so chains are processed in batches of about this size.
CUTTING_BYTES = 1024 * 1024
# Search is faster on larger blocks, so this many shards are indexed together.
SHARDS_PER_BLOCK = 3
# Total neighbours fetched per round, and the minimum and maximum per document.
FETCHED_NEIGHBOURS = 2**25
MIN_DEPTH, MAX_DEPTH = 16, 1024
# Long texts score high for many seeds and are used first, so prefetch for the longest (fraction, minimum count).
LONGEST_SHARE, MIN_LONGEST = 1 / 16, 4096
# Also prefetch for this many top-ranked texts in each neighbour list.
LEADING_PLACES = 8
# A neighbour list needs a refill when its unused fraction drops below this threshold.
LOW_SHARE = 1 / 16
PIECE_SCHEMA = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    encoder: TokenEncoder,
    window: int = 1024,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Pack ``docs`` into sequences and return one row per document piece. Every token is in exactly one piece.

    Each piece has its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its token ``ids`` as little-endian 32-bit integers, and its ``sequence_id`` and ``offset``.
    Sequences have no gaps and at most ``window`` tokens.

    A null or empty text yields only the end token. Duplicate rows are each packed, ties go to the lower
    ``doc_id``, and other columns are ignored. ``shard_bytes`` sets the size of chains and index shards.

    The search is exhaustive, so runtime is quadratic in the number of documents. The texts are shuffled
    twice. Only their sizes are collected to the driver, and neighbour indices are spilled to a temporary file.
    """
    sc = docs.sparkSession.sparkContext
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    id_field = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}"
    corpus_stats, corpus_bytes = _compute_corpus_statistics(rows.select("text"))
    num_shards = max(math.ceil(corpus_bytes / shard_bytes), 1)
    num_cores = sc.defaultParallelism
    num_blocks = min(
        num_shards, num_cores * math.ceil(num_shards / SHARDS_PER_BLOCK / num_cores)
    )
    stored = _stored(rows, encoder, num_blocks)
    serials, token_counts, byte_sizes = _collect_sorted_metadata(stored)
    partition_starts = sizes_to_offsets(np.bincount(serials >> ROW_BITS))
    broadcast_indices = sc.broadcast(np.argsort(serials).astype(np.int32))

    def get_doc_indices(batch: pa.RecordBatch) -> np.ndarray:
        partition, row = np.divmod(batch["serial"].to_numpy(), 2**ROW_BITS)
        return broadcast_indices.value[partition_starts[partition] + row]

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ShardIndex]:
        for block in _coalesce_batches(
            split_batches(batches), (SHARDS_PER_BLOCK + 1) * shard_bytes
        ):
            yield ShardIndex(
                block["text"], corpus_stats, get_doc_indices(block), exact_sums=True
            )

    index = CorpusIndex(stored.coalesce(num_blocks), index_partition, byte_sizes)
    chains = retrieval_chains(index, token_counts, window, byte_sizes / shard_bytes)
    positions = np.zeros(len(token_counts), np.int64)
    for chain, members in enumerate(chains):
        positions[members] = (chain << 32) + np.arange(len(members))
    broadcast_positions = sc.broadcast(positions)

    def assign_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            chain, position = np.divmod(
                broadcast_positions.value[get_doc_indices(batch)], 2**32
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": batch["text"],
                    "chain": chain,
                    "place": position,
                }
            )

    def split_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Copy the encoder so that anything it loads or caches is freed when the task ends.
        task_encoder = copy.deepcopy(encoder)
        for chain, parts in groupby(
            _split_batches_by_chain(batches), lambda batch: batch["chain"][0].as_py()
        ):
            yield from split_batches(
                _split_into_pieces(parts, task_encoder, window, chain << 32)
            )

    assigned = stored.mapInArrow(
        assign_chains, f"{id_field}, text string, chain bigint, place bigint"
    )
    num_tasks = max(
        math.ceil(len(chains) / CHAINS_PER_TASK), min(len(chains), num_cores), 1
    )
    partitioned = assigned.repartitionById(
        num_tasks, (F.col("chain") % num_tasks).cast("int")
    )
    ordered = partitioned.sortWithinPartitions("chain", "place")
    return ordered.mapInArrow(
        with_memory_release(split_chains), f"{id_field}, {PIECE_SCHEMA}"
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return the unpadded token ``ids`` of each ``sequence_id``, with the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", token_ids, "pieces.doc_id", "pieces.offset"
    ).toDF("sequence_id", "ids", "doc_ids", "offsets")


def retrieval_order(
    index: ShardIndex | CorpusIndex, sizes: np.ndarray, window: int
) -> list[int]:
    """Return document indices in packing order for a single chain. ``sizes`` holds each document's token count."""
    return [
        doc
        for chain in retrieval_chains(index, sizes, window, np.zeros(len(sizes)))
        for doc in chain
    ]


def retrieval_chains(
    index: ShardIndex | CorpusIndex, sizes: np.ndarray, window: int, shares: np.ndarray
) -> list[list[int]]:
    """Return each chain's document indices in packing order. A chain ends once their ``shares`` add up to 1."""
    unused = np.ones(len(sizes), bool)
    new_seeds = (doc for doc in range(len(sizes)) if unused[doc])
    by_size = np.argsort(-sizes, kind="stable")
    prefetch_count = max(int(LONGEST_SHARE * len(sizes)), MIN_LONGEST)
    chains, pending, max_pending = [], [], max(math.ceil(shares.sum()), 1)

    def append_document(chain: _Chain, text: int) -> None:
        unused[text] = False
        chain.members.append(text)
        chain.share += shares[text]
        filled = chain.filled + int(sizes[text])
        if not chain.filled or filled >= window:
            chain.seed = text
        chain.filled = filled % window

    def try_complete(chain: _Chain) -> bool:
        """Extend ``chain`` until it is complete. Return False if a seed runs out of neighbours first."""
        while chain.share < 1:
            if chain.filled:
                candidates = neighbours[chain.seed]
                if not len(candidates := candidates[unused[candidates]]):
                    return False
                append_document(chain, int(candidates[0]))
            elif (seed := next(new_seeds, None)) is not None:
                append_document(chain, seed)
            else:
                break
        return True

    with tempfile.TemporaryFile() as file:
        neighbours = _NeighbourLists(file, len(sizes))
        while num_unused := int(unused.sum()):
            longest = by_size[unused[by_size]][:prefetch_count]
            depth = _fetch_neighbours(
                index, neighbours, unused, [chain.seed for chain in pending], longest
            )
            pending = [chain for chain in pending if not try_complete(chain)]
            while len(pending) < max_pending and unused.any():
                chains.append(_Chain())
                if not try_complete(chains[-1]):
                    pending.append(chains[-1])
            # Prefetch more after a slow round: seeds can be hard to predict, e.g. among many duplicates.
            if 2 * (num_unused - unused.sum()) < depth:
                prefetch_count = min(2 * prefetch_count, len(sizes))
    return [chain.members for chain in chains]


@dataclass
class _Chain:
    members: list[int] = field(default_factory=list)
    share: float = 0.0
    seed: int = -1
    filled: int = 0
    """The number of tokens in the current window, which was started by ``seed``."""


class _NeighbourLists:
    """File-backed neighbour lists for up to ``texts`` documents, read one list at a time."""

    def __init__(self, file: BinaryIO, texts: int):
        self._file = file
        self._end = 0
        self._type = np.min_scalar_type(texts)
        self._starts = np.zeros(texts, np.int64)
        self._sizes = np.zeros(texts, np.int32)

    def __getitem__(self, text: int) -> np.ndarray:
        self._file.seek(self._starts[text])
        return np.frombuffer(self._file.read(self._sizes[text]), self._type)

    def __setitem__(self, text: int, best: np.ndarray) -> None:
        self._starts[text] = self._file.seek(self._end)
        self._sizes[text] = size = self._file.write(best.astype(self._type).tobytes())
        self._end += size

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Remove and yield every list in file order, so each can be written back immediately if it hasn't grown."""
        cached_docs, self._end = np.flatnonzero(self._sizes), 0
        for doc in cached_docs[np.argsort(self._starts[cached_docs])]:
            neighbours, self._sizes[doc] = self[doc], 0
            yield doc, neighbours


def _fetch_neighbours(
    index: ShardIndex | CorpusIndex,
    neighbours: _NeighbourLists,
    unused: np.ndarray,
    seeds: list[int],
    longest: np.ndarray,
) -> int:
    """Prune used documents from ``neighbours``, refill likely seeds' depleted lists, and return the search depth.

    Other documents are skipped because most of their neighbours would be used before they became seeds.
    """
    is_likely_seed, is_cached = np.zeros((2, len(unused)), bool)
    is_likely_seed[longest] = is_likely_seed[seeds] = True
    num_unused = int(unused.sum())
    refill_threshold = LOW_SHARE * _depth(len(longest), num_unused)
    for doc, candidates in neighbours.drain():
        if unused[doc] and len(candidates := candidates[unused[candidates]]):
            is_likely_seed[candidates[:LEADING_PLACES]] = True
            if len(candidates) >= refill_threshold:
                neighbours[doc], is_cached[doc] = candidates, True
    query_mask = is_likely_seed & ~is_cached
    depth = _depth(max(int(query_mask.sum()), len(longest)), num_unused)
    for doc, candidates in index.neighbours(query_mask, unused, depth):
        neighbours[doc] = candidates
    return depth


def _depth(num_queries: int, num_unused: int) -> int:
    return min(max(FETCHED_NEIGHBOURS // num_queries, MIN_DEPTH), MAX_DEPTH, num_unused)


def _compute_corpus_statistics(texts: DataFrame) -> tuple[CorpusStatistics, float]:
    """Compute each term's document frequency and the corpus size in bytes, in one pass."""

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        terms = tokenize_terms(batch["text"])
        np.add.at(total, top_bits(Postings.of(terms).term, FREQUENCY_BITS), 1.0)
        total[-3:] += len(batch), len(terms.text), batch.nbytes + ROW_BYTES * len(batch)

    frequencies, (num_docs, num_terms, size) = np.split(
        sum_arrays(texts, accumulate, [2**FREQUENCY_BITS + 3]), [-3]
    )
    return CorpusStatistics.of(frequencies, num_docs, num_terms), size


def _stored(rows: DataFrame, encoder: TokenEncoder, num_partitions: int) -> DataFrame:
    """Partition ``rows`` by vocabulary, add a ``serial`` row id and a ``tokens`` count, and checkpoint the result."""
    numbered = partition_by_vocabulary(rows, num_partitions).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    return checkpoint(numbered.withColumn("tokens", token_count(encoder)))


def _collect_sorted_metadata(stored: DataFrame) -> list[np.ndarray]:
    """Collect serials, token counts and byte sizes in ``doc_id`` order. A row's position is its document index."""
    size = (F.octet_length("text") + ROW_BYTES).alias("size")
    metadata = stored.select(
        "doc_id", F.xxhash64("text").alias("version"), "serial", "tokens", size
    )
    # Duplicate rows are interchangeable, so their relative order doesn't affect the result.
    ordered = metadata.orderBy("doc_id", "version", "serial").drop("doc_id", "version")
    return [column.to_numpy() for column in ordered.toArrow().columns]


def _split_batches_by_chain(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield small batches that never cross a chain boundary."""
    for batch in split_batches(batches):
        starts = np.flatnonzero(np.diff(batch["chain"].to_numpy(), prepend=-1))
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([*starts, len(batch)])
        )


def _coalesce_batches(
    parts: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches into batches of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in parts:
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes + ROW_BYTES * len(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def _split_into_pieces(
    parts: Iterator[pa.RecordBatch],
    encoder: TokenEncoder,
    window: int,
    first_sequence_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and concatenate a chain's documents, then split at every document and window boundary."""
    chain_offset = 0
    for batch in _coalesce_batches(parts, CUTTING_BYTES):
        ids, sizes = encoder.encode(batch["text"])
        offsets = sizes_to_offsets(sizes)
        boundaries = np.union1d(
            offsets, np.arange(-chain_offset % window, offsets[-1], window)
        )
        row_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
        sequence, offset = np.divmod(chain_offset + boundaries[:-1], window)
        chain_offset += len(ids)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": boundaries[:-1] - offsets[row_indices],
                "length": np.diff(boundaries),
                "ids": to_binary_array(ids, boundaries),
                "doc_tokens": sizes[row_indices],
                "sequence_id": first_sequence_id + sequence,
                "offset": offset,
            }
        )
