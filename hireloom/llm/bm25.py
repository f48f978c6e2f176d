"""A BM25 inverted index over one shard of documents, weighted by corpus-wide statistics."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hireloom.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    top_bits,
)
from hireloom.llm.batches import split_batches
from hireloom.llm.words import Words, is_space_or_punctuation

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
FREQUENCY_BITS = 19
# The high bits of a key identify the term; the low bits hold the document's index within the shard.
DOCUMENT_MASK = np.uint64(2**20 - 1)
# A term shared by more than this fraction of query-document pairs is faster to score as a dense row.
DENSE_SHARE = 1 / 256
# Maximum sizes of the dense weight matrix and of a score block. Terms that don't fit are scored from their postings.
DENSE_CELLS, SCORE_CELLS = 2**22, 2**19
QUERIES_PER_PRODUCT = 256
# Sized so that the sparse postings of one scatter-add fit in the CPU cache.
POSTINGS_PER_SCATTER = 2**14
# If more than this fraction of the scores are top-k candidates, ranking them all is faster than filtering first.
DENSE_HIT_SHARE = 1 / 8
MAX_DOC_NUMBER = 2**31 - 1


def tokenize_terms(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), is_space_or_punctuation)


class Postings(NamedTuple):
    """Term frequencies per document, sorted by term."""

    term: np.ndarray
    text: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, terms: Words) -> Postings:
        keys, counts = np.unique(
            terms.hashes & ~DOCUMENT_MASK | terms.text.view(np.uint64),
            return_counts=True,
        )
        return cls(keys & ~DOCUMENT_MASK, (keys & DOCUMENT_MASK).view(np.int64), counts)


@dataclass(frozen=True)
class CorpusStatistics:
    idf: np.ndarray
    """Inverse document frequency, indexed by the top ``FREQUENCY_BITS`` bits of the term hash."""
    mean_terms: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, num_docs: float, total_terms: float
    ) -> CorpusStatistics:
        capped_freqs = np.minimum(doc_freqs, num_docs)
        idf = np.log1p((num_docs - capped_freqs + 0.5) / (capped_freqs + 0.5))
        return cls(idf.astype(np.float32), max(total_terms, 1) / max(num_docs, 1))

    @property
    def resolution(self) -> float:
        """The float32 spacing (ULP) at the maximum possible document score."""
        max_score = (K1 + 1) / (K1 * B) * self.mean_terms * self.idf.max()
        return float(np.spacing(np.float32(max_score)))


class Queries(NamedTuple):
    """Each query document's distinct ``terms`` as indices into a sorted ``vocabulary``, delimited by ``offsets``."""

    numbers: np.ndarray
    vocabulary: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, doc_numbers: np.ndarray, hashes: np.ndarray, offsets: np.ndarray
    ) -> Queries:
        vocabulary, _ = np.unique(hashes, return_counts=True)
        index = HashIndex(vocabulary)
        chunks = np.array_split(hashes, len(hashes) // POSTINGS_PER_SCATTER + 1)
        return cls(
            doc_numbers,
            vocabulary,
            np.concatenate([index.find(chunk) for chunk in chunks]),
            offsets,
        )


class ShardIndex:
    """Inverted index over ``texts``, identified by corpus-wide ``doc_numbers`` that default to their positions.

    With ``exact_sums``, weights are quantised to the corpus resolution. Scores are then independent
    of summation order, so ties don't depend on how documents are sharded.
    """

    def __init__(
        self,
        texts: pa.Array,
        stats: CorpusStatistics,
        doc_numbers: np.ndarray | None = None,
        exact_sums: bool = False,
    ):
        keys = [np.zeros(0, np.uint64)]
        weights = [np.zeros(0, np.float32)]
        doc_offset = 0
        for batch in split_batches([pa.record_batch({"text": texts})]):
            terms = tokenize_terms(batch["text"])
            term, doc_idx, tf = Postings.of(terms)
            length_norm = K1 * (1 - B + B * terms.counts / stats.mean_terms)
            weight = (
                stats.idf[top_bits(term, FREQUENCY_BITS)]
                * tf
                * (K1 + 1)
                / (tf + length_norm[doc_idx])
            )
            if exact_sums:
                weight = np.rint(weight / stats.resolution) * stats.resolution
            keys.append(term | (doc_offset + doc_idx).view(np.uint64))
            weights.append(weight.astype(np.float32))
            doc_offset += len(batch)
        keys = np.concatenate(keys)
        weights = np.concatenate(weights)
        self.numbers = np.arange(len(texts)) if doc_numbers is None else doc_numbers
        self._weights = weights[np.argsort(keys)]
        keys.sort()
        self._texts = (keys & DOCUMENT_MASK).astype(np.min_scalar_type(len(texts)))
        keys &= ~DOCUMENT_MASK
        self._vocabulary, lengths = np.unique(keys, return_counts=True)
        self._lengths = lengths.astype(np.int32)

    @classmethod
    def from_arrays(cls, *arrays: np.ndarray) -> ShardIndex:
        index = cls.__new__(cls)
        (
            index.numbers,
            index._vocabulary,
            index._lengths,
            index._texts,
            index._weights,
        ) = arrays
        return index

    def arrays(self) -> tuple[np.ndarray, ...]:
        return self.numbers, self._vocabulary, self._lengths, self._texts, self._weights

    def only(self, mask: np.ndarray) -> ShardIndex:
        """Return the index filtered to the documents in ``mask``, preserving their numbers and weights."""
        if mask.all():
            return self
        postings = np.flatnonzero(mask[self._texts])
        lengths = np.diff(
            np.searchsorted(postings, sizes_to_offsets(self._lengths))
        ).astype(np.int32)
        doc_idx = (
            (np.cumsum(mask) - 1)
            .astype(self._texts.dtype)
            .take(self._texts.take(postings))
        )
        terms = np.flatnonzero(lengths)
        weights = self._weights.take(postings)
        return self.from_arrays(
            self.numbers[mask],
            self._vocabulary[terms],
            lengths[terms],
            doc_idx,
            weights,
        )

    def terms_by_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's distinct terms in one flat array, along with the document offsets."""
        terms = np.repeat(self._vocabulary, self._lengths)[
            np.argsort(self._texts, kind="stable")
        ]
        return terms, sizes_to_offsets(
            np.bincount(self._texts, minlength=len(self.numbers))
        )

    def as_queries(self) -> Queries:
        return Queries.of(self.numbers, *self.terms_by_text())

    def scores(self, doc_number: int) -> np.ndarray:
        """Return every document's BM25 score, using the distinct terms of document ``doc_number`` as the query."""
        _, scores = next(
            self.score_blocks(self.only(self.numbers == doc_number).as_queries())
        )
        return scores[0]

    def score_blocks(self, queries: Queries) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the start index and the query-by-document BM25 score matrix for each block of queries.

        The score buffer is reused, so each block overwrites the previous one.
        """
        num_docs = len(self.numbers)
        ranks, starts, lengths = self._shared_terms(queries)
        buffer = np.empty(
            (
                min(max(SCORE_CELLS // max(num_docs, 1), 1), QUERIES_PER_PRODUCT),
                num_docs,
            ),
            np.float32,
        )
        dense = np.empty(
            (
                min(DENSE_CELLS // max(num_docs, QUERIES_PER_PRODUCT), len(lengths)),
                num_docs,
            ),
            np.float32,
        )
        num_filled = 0
        for block_start in range(0, len(queries.numbers), len(buffer)):
            offsets = queries.offsets[block_start : block_start + len(buffer) + 1]
            scores = buffer[: len(offsets) - 1]
            terms = ranks.take(queries.terms[offsets[0] : offsets[-1]])
            shared = np.flatnonzero(terms >= 0)
            terms = terms.take(shared)
            query_idx = segment_ids(
                np.diff(np.searchsorted(shared, offsets - offsets[0]))
            )
            pair_counts = (
                np.bincount(terms, minlength=len(dense))[: len(dense)]
                * lengths[: len(dense)]
            )
            # Use dense rows for the most frequent terms, up to the cutoff that saves the most work for this block.
            num_dense = int(
                sizes_to_offsets(
                    pair_counts - math.ceil(DENSE_SHARE * scores.size)
                ).argmax()
            )
            if num_dense > num_filled:
                new_rows = np.arange(num_filled, num_dense)
                dense[num_filled:num_dense], num_filled = 0, num_dense
                self._add_postings(
                    dense.ravel(),
                    new_rows * num_docs,
                    starts[new_rows],
                    lengths[new_rows],
                )
            common = np.flatnonzero(terms < num_dense)
            rare = np.flatnonzero(terms >= num_dense)
            query_matrix = np.zeros((len(scores), num_dense), np.float32)
            query_matrix.ravel()[
                query_idx.take(common) * num_dense + terms.take(common)
            ] = 1
            np.matmul(query_matrix, dense[:num_dense], out=scores)
            terms = terms.take(rare)
            self._add_postings(
                scores.ravel(),
                query_idx.take(rare) * num_docs,
                starts.take(terms),
                lengths.take(terms),
            )
            yield block_start, scores

    def _shared_terms(
        self, queries: Queries
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query term's rank in this shard (-1 if absent), and each rank's posting list start and length.

        Terms are ranked by descending document frequency.
        """
        positions = np.searchsorted(queries.vocabulary, self._vocabulary)
        shared = np.flatnonzero(
            np.append(queries.vocabulary, DOCUMENT_MASK)[positions] == self._vocabulary
        )
        shared = shared[
            np.argsort(self._lengths[shared].astype(self._texts.dtype), kind="stable")[
                ::-1
            ]
        ]
        ranks = np.full(len(queries.vocabulary), -1, np.int32)
        ranks[positions[shared]] = np.arange(len(shared))
        return (
            ranks,
            sizes_to_offsets(self._lengths)[shared],
            self._lengths[shared].astype(np.int64),
        )

    @cached_property
    def _addends(self) -> np.ndarray:
        """Deltas that turn a posting's position into its document index (high 32 bits) and weight (low 32 bits)."""
        addends = self._texts.astype(np.int64) << 32
        addends += self._weights.view(np.int32) - np.arange(
            len(addends), dtype=np.int32
        )
        return addends

    def _add_postings(
        self,
        totals: np.ndarray,
        row_offsets: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> None:
        """Scatter-add posting lists into the flat matrix ``totals``. ``row_offsets`` locates each list's target row."""
        offsets = sizes_to_offsets(lengths)
        chunk_starts = np.unique(
            np.searchsorted(offsets, np.arange(0, offsets[-1], POSTINGS_PER_SCATTER))
        )
        bases = (row_offsets << 32) + starts - offsets[:-1]
        steps = np.arange(POSTINGS_PER_SCATTER + len(self.numbers))
        for start, end in pairwise([*chunk_starts.tolist(), len(lengths)]):
            # Lookups are the bottleneck. Packing (row offset, position) lets one lookup give (output index, weight).
            packed = (bases[start:end] + offsets[start]).repeat(lengths[start:end])
            packed += steps[: len(packed)]
            packed += self._addends.take(packed & (2**32 - 1))
            np.add.at(totals, packed >> 32, packed.astype(np.int32).view(np.float32))

    def neighbours(
        self, is_query: np.ndarray, is_candidate: np.ndarray, depth: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return the top ``depth`` candidates per query document. Both masks are indexed by document number."""
        ranking = TopKRanking(self.only(is_query[self.numbers]).as_queries(), depth)
        ranking.search(self.only(is_candidate[self.numbers]))
        return ranking.results()


class TopKRanking:
    """Tracks the top ``depth`` documents per query across searched shards. Ties go to the lower document number.

    Each hit is packed into one sortable integer: the score in the high bits, then the inverted document number.
    """

    def __init__(self, queries: Queries, depth: int):
        self._queries, self._depth = queries, depth
        self._hits = np.full((len(queries.numbers), depth), -1)

    def search(self, shard: ShardIndex) -> None:
        for block_start, scores in shard.score_blocks(self._queries):
            top_hits = self._hits[block_start : block_start + len(scores)]
            score_bits = scores.view(np.int32)
            thresholds = (top_hits[:, 0] >> 32).astype(np.int32)
            rows = np.flatnonzero(score_bits.max(axis=1, initial=-2) >= thresholds)
            if len(rows):
                top_hits[rows] = self._merged(
                    top_hits[rows], score_bits[rows], thresholds[rows], shard.numbers
                )

    def _merged(
        self,
        top_hits: np.ndarray,
        score_bits: np.ndarray,
        thresholds: np.ndarray,
        doc_numbers: np.ndarray,
    ) -> np.ndarray:
        """Return each query's top hits after merging in the documents whose ``score_bits`` meet its threshold."""
        is_candidate = score_bits >= thresholds[:, None]
        inverted_numbers = MAX_DOC_NUMBER - doc_numbers.astype(np.int64)
        if np.count_nonzero(is_candidate) > DENSE_HIT_SHARE * is_candidate.size:
            merged = np.hstack([score_bits, top_hits])
            merged[:, : -self._depth] <<= 32
            merged[:, : -self._depth] |= inverted_numbers
        else:
            flat_idx = np.flatnonzero(is_candidate)
            query_idx = flat_idx // len(inverted_numbers)
            counts = np.bincount(query_idx, minlength=len(top_hits))
            merged = np.full((len(top_hits), counts.max() + self._depth), -1)
            merged[:, -self._depth :] = top_hits
            hits = score_bits.take(flat_idx).astype(
                np.int64
            ) << 32 | inverted_numbers.take(
                flat_idx - query_idx * len(inverted_numbers)
            )
            merged.ravel()[
                concat_ranges(np.arange(len(top_hits)) * merged.shape[1], counts)
            ] = hits
        # Partitioning puts the lowest-ranked retained hit in the first column of the result.
        merged.partition(-self._depth)
        return merged[:, -self._depth :]

    def results(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's number and the document numbers of its hits, in descending score order."""
        for query_number, hits in zip(self._queries.numbers.tolist(), self._hits):
            yield query_number, (
                MAX_DOC_NUMBER - (np.sort(hits[hits >= 0])[::-1] & MAX_DOC_NUMBER)
            ).astype(np.int32)
