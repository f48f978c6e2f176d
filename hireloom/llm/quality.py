"""Score text quality using count-based heuristics and a likelihood ratio against trusted texts.

Word unigrams and bigrams are hashed into buckets. Two multinomials are fitted over the buckets, one on trusted
texts and one on the whole corpus. A text's score is the mean log-ratio of the two probabilities over its
n-grams (following Xie et al., "Data selection for language models via importance resampling",
2023). Ordinary prose scores near zero, and content underrepresented in trusted texts scores far lower.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm.arrays import GOLDEN_RATIO_64, HashIndex, top_bits
from hireloom.llm.batches import sum_arrays, with_results
from hireloom.llm.documents import text_or_empty
from hireloom.llm.words import Words

SYMBOLS = b"#*$%&|<>"
METRICS_SCHEMA = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, log_ratio double"


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeated_percent: int = 50
    min_log_ratio: float = -0.08
    """In nats per n-gram."""


@dataclass(frozen=True)
class QualityModel:
    bucket_bits: int
    log_ratios: np.ndarray

    def measure(self, texts: pa.Array) -> list[np.ndarray]:
        """Compute the ``METRICS_SCHEMA`` columns for ``texts``."""
        words = Words(texts)
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        text_indices, buckets = _ngram_buckets(words, self.bucket_bits)
        # Separators are single bytes, so every UTF-8 continuation byte belongs to a word.
        continuation_bytes = pc.subtract(
            pc.binary_length(texts), pc.utf8_length(texts)
        ).to_numpy()
        return [
            words.counts,
            np.bincount(words.text, words.lengths, len(texts)).astype(np.int64)
            - continuation_bytes,
            np.array(
                [len(data) - len(data.translate(None, SYMBOLS)) for data in raw_texts]
            ),
            np.array([_count_duplicate_lines(data) for data in raw_texts]),
            _count_repeated_words(words),
            np.bincount(text_indices, self.log_ratios[buckets], len(texts))
            / np.maximum(2 * words.counts - 1, 1),
        ]


def fit_quality_model(
    docs: DataFrame, trusted: Column, bucket_bits: int = 18, smoothing: float = 20
) -> QualityModel:
    """Fit the model in one pass by counting n-grams in all ``docs`` and in those where ``trusted`` is true.

    Each trusted bucket gets a pseudocount of ``smoothing``, and each corpus bucket a proportional
    one, so that rare n-grams favour neither distribution. If there are no trusted words, all ratios
    are 1.
    """

    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        text_indices, buckets = _ngram_buckets(Words(batch["text"]), bucket_bits)
        is_trusted = batch["trusted"].to_numpy(zero_copy_only=False)
        np.add.at(counts.ravel(), 2 * buckets + is_trusted[text_indices], 1.0)

    rows = docs.select(
        text_or_empty().alias("text"),
        F.coalesce(trusted, F.lit(False)).alias("trusted"),
    )
    counts = sum_arrays(rows, accumulate_counts, (2**bucket_bits, 2))
    trusted_counts = counts[:, 1]
    corpus_counts = counts.sum(axis=1)
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return QualityModel(
        bucket_bits,
        np.log((trusted_counts + smoothing) / (expected_counts + smoothing)),
    )


def evaluate_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add these quality columns to ``docs``, overwriting any with the same name. No shuffle is needed.

    - ``n_words`` and ``word_chars``: words split on ASCII whitespace, and the code points in them
    - ``n_symbols``: characters that are in ``SYMBOLS``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text
    - ``log_ratio``: the length-normalised log-likelihood ratio
    - ``base_failed``: too few words, or too many repeated words
    - ``kept``: not ``base_failed``, and a ``log_ratio`` at or above the threshold

    All metrics are zero for a null or empty text. Identical texts always get the same result.
    """
    scored = with_results(docs, model.measure, METRICS_SCHEMA, text_or_empty())
    word_count = F.col("n_words")
    failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * word_count
    )
    return scored.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (F.col("log_ratio") >= rules.min_log_ratio),
        }
    )


def _ngram_buckets(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram."""
    bigrams, starts = words.ngrams(2)
    return np.concatenate([words.text, words.text[starts]]), top_bits(
        np.concatenate([words.hashes, bigrams]), bits
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    trigrams, starts = words.ngrams(3)
    text_trigram_keys = trigrams + words.text[starts].view(np.uint64) * GOLDEN_RATIO_64
    unique_keys, counts = np.unique(text_trigram_keys, return_counts=True)
    repeat_starts = starts[
        HashIndex(unique_keys[counts > 1]).find(text_trigram_keys) >= 0
    ]
    is_repeated = np.zeros(len(words.text), bool)
    is_repeated[
        np.concatenate([repeat_starts, repeat_starts + 1, repeat_starts + 2])
    ] = True
    return np.bincount(words.text[is_repeated], minlength=len(words.counts))
