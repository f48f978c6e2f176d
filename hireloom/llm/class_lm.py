"""A class-based n-gram language model (Brown et al., "Class-based n-gram models of natural language", 1992).

A token's probability is P(class | preceding classes) * P(token | class). Classes are learned by exchange
clustering: the most frequent words are clustered over several rounds, and each remaining frequent word is
then assigned to its best-fitting class. Rare words have too little context for that, so rare and
out-of-vocabulary words are pooled by suffix and the pools are clustered instead.

Every training token is counted and the vocabulary is never pruned, so it is stored as a DataFrame.
Each task holds a copy of the frequent words, and the rest are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm.arrays import (
    HashIndex,
    to_list_array,
    segment_ids,
    concat_ranges,
    count_keys,
)
from hireloom.llm.batches import split_batches, sum_arrays, with_results
from hireloom.llm.documents import text_or_empty
from hireloom.llm.word_classes import (
    count_class_bigrams,
    count_contexts,
    fit_word_classes,
    assign_word_classes,
)
from hireloom.llm.words import Words
from hireloom.operators.joins import lookup_join
from hireloom.session import materialize

SUFFIX_BYTES = 3
UNIGRAM_SMOOTHING = 0.5


@dataclass(frozen=True)
class ClassModelConfig:
    order: int = 3
    classes: int = 64
    exchange_rounds: int = 8
    clustered_words: int = 16_384
    """Number of words included in every exchange round. Other frequent words are assigned once, after the last."""
    min_count: int = 10
    """Minimum count for a word to be assigned a class individually rather than through its suffix pool."""
    pools: int = 4096
    cached_words: int = 262_144
    """Tasks also cache rare words, up to this many words in total. Reduces join input without affecting scores."""
    smoothing: float = 200.0
    """Weight, in tokens, given to the next lower-order distribution when smoothing each n-gram history."""


class Tokens(NamedTuple):
    """Lowercased tokens for a batch of texts. Each text is followed by an end token whose hash and suffix are 0."""

    hashes: np.ndarray
    endings: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        words = Words(pc.ascii_lower(texts))
        positions = np.arange(len(words.text)) + words.text
        hashes, suffixes = np.zeros((2, len(positions) + len(texts)), np.uint64)
        hashes[positions], suffixes[positions] = words.hashes, words.endings(
            SUFFIX_BYTES
        )
        return cls(hashes, suffixes, words.counts + 1)

    def earlier(self, values: np.ndarray, lag: int) -> np.ndarray:
        """Lag ``values`` by ``lag`` tokens within each text, padding the start with the end token's value."""
        shifted = np.roll(values, lag)
        shifted[
            concat_ranges(
                np.cumsum(self.counts) - self.counts, np.minimum(self.counts, lag)
            )
        ] = values[-1]
        return shifted


@dataclass(frozen=True)
class Lexicon:
    """Frequent words by descending count. Entries are the first ``clustered`` words, followed by the suffix pools."""

    index: HashIndex
    counts: np.ndarray
    clustered: int
    pools: int

    @property
    def size(self) -> int:
        return self.clustered + self.pools

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's rank among the frequent words (-1 if absent) and its lexicon entry."""
        ranks = self.index.find(tokens.hashes)
        return ranks, self.entries(tokens, ranks)

    def entries(self, tokens: Tokens, ranks: np.ndarray) -> np.ndarray:
        pool_idx = ((tokens.endings >> 32) * np.uint64(self.pools) >> 32).view(np.int64)
        return np.where(
            (ranks >= 0) & (ranks < self.clustered), ranks, self.clustered + pool_idx
        )

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokens = Tokens.of(texts)
        _, entries = self.look_up(tokens)
        return tokens.earlier(entries, 1), entries


@dataclass(frozen=True)
class ClassNgrams:
    """All model parameters except the rare word counts. Logarithms are base 10."""

    lexicon: Lexicon
    entry_classes: np.ndarray
    log_transitions: np.ndarray
    """Class transition log probabilities, with one axis per n-gram position and the predicted class last."""
    log_class_mass: np.ndarray
    """Log normaliser per class: its total word count plus the pseudocount reserved for unknown words."""
    log_unknown_mass: np.ndarray

    def score_frequent(self, texts: pa.Array) -> list:
        """Compute the ``_PARTIAL_SCORES`` columns, which cover every score term except the rare token counts."""
        tokens = Tokens.of(texts)
        ranks, entries = self.lexicon.look_up(tokens)
        classes = self.entry_classes[entries]
        text_idx = segment_ids(tokens.counts)
        is_frequent = ranks >= 0
        counts = self.lexicon.counts[ranks[is_frequent]]
        token_scores = self.log_transitions.ravel()[
            _ngram_indices(tokens, classes, self.log_transitions.shape)
        ]
        token_scores -= self.log_class_mass[classes]
        token_scores[is_frequent] += np.log10(counts)

        num_known = np.bincount(text_idx[is_frequent], minlength=len(texts))
        rare = {
            "word": tokens.hashes[~is_frequent].view(np.int64),
            "class": classes[~is_frequent].astype(np.int32),
        }
        return [
            tokens.counts,
            num_known,
            np.bincount(
                text_idx[is_frequent], np.log10(counts + UNIGRAM_SMOOTHING), len(texts)
            ),
            np.bincount(text_idx, token_scores),
            to_list_array(
                pa.StructArray.from_arrays(rare.values(), list(rare)),
                tokens.counts - num_known,
            ),
        ]


_PARTIAL_SCORES = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<struct<word bigint, class int>>"


@dataclass(frozen=True)
class ClassModel:
    ngrams: ClassNgrams
    vocabulary: DataFrame
    """One row per distinct training word, with its hash (``word``) and ``count``."""
    train_tokens: int
    train_types: int


def fit_class_model(
    docs: DataFrame, config: ClassModelConfig = ClassModelConfig()
) -> ClassModel:
    """Fit the model on the full ``text`` of all ``docs``, without deduplicating rows."""
    texts = docs.select(text_or_empty().alias("text"))
    vocabulary = _count_words(texts)
    # Sixteen frequency buckets per doubling limit the histogram to about a thousand rows.
    bucket = F.floor(16 * F.log2("count"))
    histogram = vocabulary.groupBy(bucket.alias("level")).agg(
        F.count("*").alias("types"), F.sum("count").alias("tokens")
    )
    histogram = np.array(sorted(histogram.collect(), reverse=True), np.int64).reshape(
        -1, 3
    )
    overflow_buckets = histogram[
        np.cumsum(histogram[:, 1]) > max(config.cached_words, config.clustered_words), 0
    ]
    in_lexicon = (bucket > int(overflow_buckets.max(initial=-1))) | (
        F.col("count") >= config.min_count
    )
    lexicon = _build_lexicon(vocabulary.where(in_lexicon), config)

    entry_classes = _cluster_words(texts, lexicon, config)
    ngrams = _estimate_class_ngrams(
        texts, lexicon, entry_classes, histogram[histogram[:, 0] == 0, 1].sum(), config
    )
    return ClassModel(
        ngrams,
        vocabulary,
        train_tokens=int(histogram[:, 2].sum()),
        train_types=int(histogram[:, 1].sum()),
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score every row of ``docs``, dropping ``text`` and adding or replacing the following columns.

    - ``n_tokens``: number of words split on ASCII whitespace, plus one end token (so 1 for null or empty text)
    - ``n_known``: number of tokens seen in training, after ASCII lowercasing
    - ``base_score``: log10 probability under a unigram model with add-0.5 smoothing
    - ``score``: log10 probability under the class model, with the corresponding ``perplexity``
    """
    input_df = docs.drop("n_tokens", "n_known", "base_score", "score", "perplexity")
    nested_df = input_df.select(
        F.struct("*").dropFields("text").alias("row"), text_or_empty().alias("text")
    )
    partial_scores = with_results(
        nested_df, model.ngrams.score_frequent, _PARTIAL_SCORES, "text"
    ).drop("text")
    partial_scores = materialize(
        partial_scores.withColumn("serial", F.monotonically_increasing_id())
    )

    rare_tokens = lookup_join(
        partial_scores.select("serial", F.inline("rare")),
        model.vocabulary,
        "word",
        "left",
        spread_by="serial",
    )
    log_unknown_mass = F.get(F.lit(model.ngrams.log_unknown_mass.tolist()), "class")
    rare_scores = rare_tokens.groupBy("serial").agg(
        F.count("count").alias("rare_n_known"),
        _exact_sum(F.log10(F.coalesce("count", F.lit(0)) + UNIGRAM_SMOOTHING)).alias(
            "rare_base_score"
        ),
        _exact_sum(F.coalesce(F.log10("count"), log_unknown_mass)).alias("rare_score"),
    )

    def sum_partials(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))

    log_total = float(
        np.log10(model.train_tokens + UNIGRAM_SMOOTHING * (model.train_types + 1))
    )
    return partial_scores.join(rare_scores, "serial", "left").select(
        "row.*",
        "n_tokens",
        sum_partials("n_known").alias("n_known"),
        (sum_partials("base_score") - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        sum_partials("score").alias("score"),
        F.pow(10.0, -sum_partials("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _exact_sum(log_value: Column) -> Column:
    """Sum in fixed-point arithmetic so that the result is independent of row order."""
    return F.sum((log_value * 2.0**34 + 0.5).cast("bigint")) / 2.0**34


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, counts in count_keys(
            Tokens.of(batch["text"]).hashes for batch in split_batches(batches)
        ):
            yield pa.record_batch({"word": words.view(np.int64), "count": counts})

    partial_counts = texts.mapInArrow(count_partition, "word bigint, count bigint")
    return materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def _build_lexicon(frequent_words: DataFrame, config: ClassModelConfig) -> Lexicon:
    table = frequent_words.toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    words = table["word"].to_numpy().view(np.uint64)
    counts = table["count"].to_numpy()
    return Lexicon(
        HashIndex(words),
        counts,
        int(np.count_nonzero(counts >= config.min_count)),
        config.pools,
    )


def _cluster_words(
    texts: DataFrame, lexicon: Lexicon, config: ClassModelConfig
) -> np.ndarray:
    """Return each lexicon entry's class. During exchange rounds, words outside the core map to their suffix pools."""
    core_lexicon = replace(
        lexicon, clustered=min(lexicon.clustered, config.clustered_words)
    )
    contexts = count_contexts(texts, core_lexicon.bigrams, core_lexicon.size)
    core_classes = fit_word_classes(
        contexts, core_lexicon.size, config.classes, config.exchange_rounds
    )
    if core_lexicon.size == lexicon.size:
        return core_classes

    def label_bigrams(
        batch: pa.Array,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        tokens = Tokens.of(batch)
        ranks, entries = lexicon.look_up(tokens)
        classes = core_classes[core_lexicon.entries(tokens, ranks)]
        return tokens.earlier(entries, 1), entries, tokens.earlier(classes, 1), classes

    bigram_counts = count_class_bigrams(contexts, core_classes, config.classes)
    assigned_classes = assign_word_classes(
        texts,
        label_bigrams,
        range(core_lexicon.clustered, lexicon.clustered),
        bigram_counts,
    )
    return np.insert(core_classes, core_lexicon.clustered, assigned_classes)


def _ngram_indices(
    tokens: Tokens, classes: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    """Return the index of the n-gram ending at each token in the flattened class n-gram table."""
    return sum(
        tokens.earlier(classes, lag) * shape[0] ** lag for lag in range(len(shape))
    )


def _estimate_class_ngrams(
    texts: DataFrame,
    lexicon: Lexicon,
    entry_classes: np.ndarray,
    num_singletons: int,
    config: ClassModelConfig,
) -> ClassNgrams:
    ngram_shape = (config.classes,) * config.order

    def accumulate(total: np.ndarray, batch: pa.RecordBatch) -> None:
        tokens = Tokens.of(batch["text"])
        _, entries = lexicon.look_up(tokens)
        classes = entry_classes[entries]
        np.add.at(
            total, config.classes + _ngram_indices(tokens, classes, ngram_shape), 1.0
        )
        np.add.at(total, classes[entries >= lexicon.clustered], 1.0)

    pooled_counts, counts = np.split(
        sum_arrays(texts, accumulate, [config.classes + config.classes**config.order]),
        [config.classes],
    )
    # Good-Turing estimate: unseen words are about as frequent as singletons, with the class distribution of rare words.
    unknown_mass = (
        num_singletons * pooled_counts / max(pooled_counts.sum(), 1) + UNIGRAM_SMOOTHING
    )
    class_mass = counts.reshape(-1, config.classes).sum(axis=0) + unknown_mass
    transitions = _smooth_counts(counts.reshape(ngram_shape), config.smoothing)
    return ClassNgrams(
        lexicon,
        entry_classes,
        np.log10(transitions),
        np.log10(class_mass),
        np.log10(unknown_mass),
    )


def _smooth_counts(counts: np.ndarray, weight: float) -> np.ndarray:
    """Return P(class | history), recursively interpolated with the next lower-order distribution."""
    lower_order = (
        _smooth_counts(counts.sum(axis=0), weight)
        if counts.ndim > 1
        else 1 / len(counts)
    )
    return (counts + weight * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + weight
    )
