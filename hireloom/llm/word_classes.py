"""Exchange clustering: find word classes that maximize the likelihood of a class bigram model.

Context counts are computed once and stored as one row per word. In each iteration, tasks reassign a subset of
the words to the classes with the highest likelihood gain. Only the small class bigram matrix and the
reassignments are transferred between iterations (Uszkoreit and Brants, "Distributed word clustering for large
scale class-based language modeling in machine translation", 2008).

Word IDs start at 0, in descending order of frequency. A context ID is the ID of the next word, or the ID of
the previous word offset by the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.arrays import to_binary_array, count_keys
from hireloom.llm.batches import split_batches, sum_arrays
from hireloom.session import materialize

CONTEXTS_SCHEMA = "word bigint, contexts binary, counts binary"
MERGED_AT_ONCE = 256
MIN_GROUPS, WORDS_PER_GROUP = 1024, 4096

BigramExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
ClassBigramExtractor = Callable[
    [pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
]


def count_contexts(
    texts: DataFrame, extract_bigrams: BigramExtractor, vocab_size: int
) -> DataFrame:
    """Materialize one row per word with its distinct contexts and their counts across ``texts``.

    Each row has at most ``2 * vocab_size`` entries. Counts are pre-aggregated before the shuffle and
    merged a few hundred partitions at a time, so even the most frequent word cannot overload a task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_keys() -> Iterator[np.ndarray]:
            for batch in split_batches(batches):
                first, second = extract_bigrams(batch["text"])
                yield first << 32 | second

        for bigram_keys, counts in count_keys(iter_keys()):
            reversed_keys = bigram_keys << 32 | (bigram_keys >> 32) + vocab_size
            order = np.argsort(reversed_keys)
            yield _pack_context_rows(bigram_keys, counts.astype(np.uint32))
            yield _pack_context_rows(
                reversed_keys[order], counts[order].astype(np.uint32)
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for (word, origin), partial_rows in groupby(
            _unpack_context_rows(batches), itemgetter(0, 3)
        ):
            totals = np.zeros(2 * vocab_size, np.uint64)
            for _, contexts, counts, _ in partial_rows:
                totals[contexts] += counts
            seen = np.flatnonzero(totals > 0).astype(np.int32)
            counts = totals[seen].astype(np.min_scalar_type(totals.max()))
            rows.append(
                {
                    "word": word,
                    "contexts": seen.tobytes(),
                    "counts": counts.tobytes(),
                    "origin": origin,
                }
            )
            if len(rows) == 64:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    partial_df = texts.mapInArrow(count_partition, CONTEXTS_SCHEMA).withColumn(
        "origin", F.spark_partition_id()
    )
    while True:
        shuffled_df = partial_df.withColumn(
            "origin", F.expr(f"origin div {MERGED_AT_ONCE}")
        ).repartition("word", "origin")
        merged_df = shuffled_df.sortWithinPartitions("word", "origin").mapInArrow(
            merge_counts, f"{CONTEXTS_SCHEMA}, origin bigint"
        )
        partial_df = materialize(merged_df)
        if partial_df.where("origin > 0").isEmpty():
            return partial_df.drop("origin")


def fit_word_classes(
    contexts: DataFrame, vocab_size: int, classes: int, num_iterations: int
) -> np.ndarray:
    """Cluster the vocabulary and return the class ID of each word.

    The most frequent words start in singleton classes, and all others start in the last class.
    Concurrent reassignments are evaluated independently, so an iteration can lower the likelihood.
    If it does, it is discarded and later iterations update fewer words.
    """
    assignments = np.minimum(np.arange(vocab_size), classes - 1)
    bigram_counts = count_class_bigrams(contexts, assignments, classes)
    num_subsets = 2
    for iteration in range(num_iterations):
        proposed = _find_best_classes(
            contexts.where(f"word % {num_subsets} = {iteration % num_subsets}"),
            assignments,
            bigram_counts,
        )
        proposed_counts = count_class_bigrams(contexts, proposed, classes)
        if log_likelihood(proposed_counts) >= log_likelihood(bigram_counts):
            assignments = proposed
            bigram_counts = proposed_counts
        else:
            num_subsets *= 2
    return assignments


def assign_word_classes(
    texts: DataFrame,
    extract_bigrams: ClassBigramExtractor,
    word_ids: range,
    bigram_counts: np.ndarray,
) -> np.ndarray:
    """Return the best class for each of ``word_ids`` with all other words held fixed, or -1 for unseen words.

    ``extract_bigrams`` returns both words of each bigram followed by their current classes, and
    ``bigram_counts`` is the matching class bigram matrix. Contexts are aggregated by class, so memory
    per word is independent of the vocabulary size.
    """
    classes = len(bigram_counts)
    num_groups = max(-(-len(word_ids) // WORDS_PER_GROUP), MIN_GROUPS)
    # Axes: word group, index within the group, current class, context (next class, previous class or self-bigram).
    shape = (num_groups, len(word_ids) // num_groups + 1, classes, 2 * classes + 1)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_keys() -> Iterator[np.ndarray]:
            for batch in split_batches(batches):
                first, second, first_class, second_class = extract_bigrams(
                    batch["text"]
                )
                after = (
                    first,
                    first_class,
                    np.where(first == second, 2 * classes, second_class),
                )
                before = (
                    np.where(first == second, -1, second),
                    second_class,
                    classes + first_class,
                )
                for word, word_class, context in (after, before):
                    in_range = np.flatnonzero(
                        (word >= word_ids.start) & (word < word_ids.stop)
                    )
                    index, group = np.divmod(
                        word[in_range] - word_ids.start, num_groups
                    )
                    yield group << 32 | np.ravel_multi_index(
                        (index, word_class[in_range], context[in_range]), shape[1:]
                    )

        for keys, counts in count_keys(iter_keys()):
            yield _pack_context_rows(
                keys, counts.astype(np.min_scalar_type(counts.max()))
            )

    def select_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, partial_rows in groupby(
            _unpack_context_rows(batches), itemgetter(0)
        ):
            totals, current_classes = np.zeros((shape[1], shape[3])), np.full(
                shape[1], -1
            )
            for _, flat_indices, counts in partial_rows:
                index, word_class, context = np.unravel_index(flat_indices, shape[1:])
                current_classes[index] = word_class
                totals[index, context] += counts
            seen = np.flatnonzero(current_classes >= 0)
            best_classes = [
                log_likelihood_gains(
                    bigram_counts,
                    current_classes[i],
                    *totals[i, :-1].reshape(2, -1),
                    totals[i, -1],
                ).argmax()
                for i in seen
            ]
            yield pa.record_batch(
                {"word": seen * num_groups + group, "target": best_classes}
            )

    grouped_df = (
        texts.mapInArrow(count_partition, CONTEXTS_SCHEMA)
        .repartition("word")
        .sortWithinPartitions("word")
    )
    updates = grouped_df.mapInArrow(
        select_classes, "word bigint, target bigint"
    ).toArrow()
    assignments = np.full(len(word_ids), -1)
    assignments[updates["word"].to_numpy()] = updates["target"].to_numpy()
    return assignments


def log_likelihood(bigram_counts: np.ndarray) -> float:
    """Return the class-dependent part of a class bigram model's log-likelihood."""
    return (
        _x_log_x(bigram_counts).sum()
        - _x_log_x(bigram_counts.sum(axis=0)).sum()
        - _x_log_x(bigram_counts.sum(axis=1)).sum()
    )


def log_likelihood_gains(
    bigram_counts: np.ndarray,
    current_class: int,
    after: np.ndarray,
    before: np.ndarray,
    self_bigrams: float,
) -> np.ndarray:
    """Return the log-likelihood gain of adding a word to each class after removing it from ``current_class``.

    ``after`` and ``before`` hold per-class counts of the other words that follow and precede it.
    ``self_bigrams`` is the number of times the word follows itself.
    """
    remaining = bigram_counts.copy()
    remaining[current_class] -= after
    remaining[:, current_class] -= before
    remaining[current_class, current_class] -= self_bigrams

    def delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
        return _x_log_x(counts + increment) - _x_log_x(counts)

    def marginal_delta(marginals: np.ndarray, occurrences: float) -> np.ndarray:
        return delta(
            marginals - occurrences * (np.arange(len(marginals)) == current_class),
            occurrences,
        )

    following = np.flatnonzero(after)
    preceding = np.flatnonzero(before)
    diagonal = remaining.diagonal()
    return (
        delta(remaining[:, following], after[following]).sum(axis=1)
        + delta(remaining[preceding].T, before[preceding]).sum(axis=1)
        + delta(diagonal + after, before + self_bigrams)
        - delta(diagonal, before)
        - marginal_delta(bigram_counts.sum(axis=1), after.sum() + self_bigrams)
        - marginal_delta(bigram_counts.sum(axis=0), before.sum() + self_bigrams)
    )


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _pack_context_rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Build one row per word from sorted keys with the word in the high 32 bits and the context in the low 32."""
    starts = np.flatnonzero(np.diff(keys >> 32, prepend=-1))
    offsets = np.append(starts, len(keys))
    contexts = to_binary_array(keys.astype(np.int32), offsets)
    return pa.record_batch(
        {
            "word": keys[starts] >> 32,
            "contexts": contexts,
            "counts": to_binary_array(counts, offsets),
        }
    )


def _unpack_context_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows with contexts and counts decoded as arrays. The count dtype varies by row to save space."""
    for batch in split_batches(batches):
        for word, packed_contexts, counts, *extra_fields in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            contexts = np.frombuffer(packed_contexts, np.int32)
            yield word, contexts, np.frombuffer(
                counts, f"u{len(counts) // len(contexts)}"
            ), *extra_fields


def count_class_bigrams(
    rows: DataFrame, assignments: np.ndarray, classes: int
) -> np.ndarray:
    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        for word, contexts, counts in _unpack_context_rows([batch]):
            following = slice(np.searchsorted(contexts, len(assignments)))
            totals[assignments[word]] += np.bincount(
                assignments[contexts[following]], counts[following], classes
            )

    return sum_arrays(rows, accumulate, (classes, classes))


def _find_best_classes(
    rows: DataFrame, assignments: np.ndarray, bigram_counts: np.ndarray
) -> np.ndarray:
    vocab_size = len(assignments)
    classes = len(bigram_counts)
    context_classes = np.concatenate([assignments, assignments + classes])

    def select_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        updates = []
        for word, contexts, counts in _unpack_context_rows(batches):
            current_class = assignments[word]
            self_bigrams = counts[contexts == word].sum()
            context_counts = np.bincount(
                context_classes[contexts], counts, 2 * classes
            ).reshape(2, classes)
            context_counts[:, current_class] -= self_bigrams
            gains = log_likelihood_gains(
                bigram_counts, current_class, *context_counts, self_bigrams
            )
            if gains.max() > gains[current_class]:
                updates.append({"word": word, "target": int(gains.argmax())})
        if updates:
            yield pa.RecordBatch.from_pylist(updates)

    proposed = assignments.copy()
    for word, target in rows.mapInArrow(
        select_classes, "word bigint, target bigint"
    ).collect():
        proposed[word] = target
    return proposed
