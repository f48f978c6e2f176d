"""Toxicity classifier with identity-term bias mitigation.

Frequently targeted groups appear mostly in toxic training texts, so a baseline classifier learns to flag the
identity terms themselves. Here each labelled text with identity terms is paired with counterfactuals that name
other groups, and the squared logit difference is added to the loss (counterfactual logit pairing; Garg et
al., "Counterfactual fairness in text classification through robustness", 2019).

The model is a logistic regression on unigrams, stems and bigrams. Each feature has three binary signals: present,
repeated, and frequent relative to text length. Weights are sparse and non-negative, so benign words cannot
offset toxic ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.arrays import HashIndex, to_list_array, mix64, segment_ids, count_keys
from hireloom.llm.batches import split_batches, with_results
from hireloom.llm.documents import join_stored, sample_per_label, text_or_empty
from hireloom.llm.words import Words, is_space_or_punctuation
from hireloom.session import materialize, measure

# Identity terms by category. Terms in the same tuple are grammatically interchangeable.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "heterosexual"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "turkish",
        "german",
        "french",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)
STEM_BYTES = (4, 5, 6, 7)
SIGNALS_PER_FEATURE = 3
FREQUENT_WITHIN_BYTES = 2000
SWAPS_PER_TEXT = 3
DROPOUT_COPIES = 4
# Additive smoothing pseudocount, applied to both classes to limit the influence of rare features.
PRIOR_OCCURRENCES = 8
# Low bits reserved for the text's index within a batch; the high bits identify the feature.
TEXT_BITS = 12

_WORD = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``texts_per_label`` and ``max_features`` bound the matrix collected to the driver."""

    texts_per_label: int = 5000
    max_features: int = 2048
    sparsity: float = 0.2
    pairing: float = 1.0
    """Weight of the counterfactual penalty; 0 disables it."""
    steps: int = 600
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    features: HashIndex
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        text_idx, signal_idx = _extract_signals(texts, self.features)
        return [
            _sigmoid(
                self.bias + np.bincount(text_idx, self.weights[signal_idx], len(texts))
            )
        ]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``docs.text`` and the binary ``labels.toxic`` column, joined on ``doc_id``.

    Null labels and IDs are ignored. Conflicting labels resolve to toxic, and rows are deduplicated
    by ID. If there are no labelled texts, the model always scores 0.
    """
    doc_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample = sample_per_label(doc_labels, config.texts_per_label, ["doc_id"])
    sampled_docs = join_stored(
        docs.select("doc_id", text_or_empty().alias("text")),
        sample,
        ["doc_id"],
        "inner",
        "text",
    )
    deduped_docs = sampled_docs.groupBy("doc_id", "label", "population").agg(
        F.max("text").alias("text")
    )
    examples = materialize(
        deduped_docs.repartition(
            docs.sparkSession.sparkContext.defaultParallelism, "doc_id"
        )
    )

    class_counts = measure(
        examples,
        toxic=F.count_if(F.col("label") == 1),
        clean=F.count_if(F.col("label") == 0),
    )
    hashes, log_ratios = _select_features(
        examples, class_counts["toxic"], class_counts["clean"], config.max_features
    )
    features = HashIndex(hashes)
    if not class_counts["toxic"]:
        return ToxicityModel(features, np.zeros(0), -np.inf)

    def compute_signals(texts: pa.Array) -> list[pa.Array]:
        text_idx, signal_idx = _extract_signals(texts, features)
        return [to_list_array(signal_idx, np.bincount(text_idx, minlength=len(texts)))]

    rows = (
        with_results(examples, compute_signals, "signals array<int>", "text")
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    targets = rows["label"].to_numpy()
    # Weight each example by the inverse sampling rate of its class.
    sample_weights = rows["population"].to_numpy() / np.bincount(targets)[targets]
    penalty_entries = _build_counterfactual_penalty(
        examples, features, config.identity_terms
    )
    design = _CooMatrix.of(rows["signals"], SIGNALS_PER_FEATURE * len(hashes))
    augmented = _augment_with_dropout(
        design, targets, sample_weights / sample_weights.mean()
    )
    weights, bias = _minimise_loss(*augmented, penalty_entries, log_ratios, config)
    return ToxicityModel(features, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxicity probability of ``text`` as ``score``, replacing any existing column of that name.

    Null or empty text gets the same score as text with no matching features.
    """
    return with_results(docs, model.predict, "score double", text_or_empty())


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> list[str]:
    """Return variants of ``text`` with every identity term swapped, or an empty list if it contains none."""
    term_lookup = {
        term: (terms, index)
        for terms in identity_terms
        for index, term in enumerate(terms)
    }

    def swap_terms(shift: int) -> str:
        def replace_term(match: re.Match) -> str:
            terms, index = term_lookup.get(match[0].lower(), ([match[0]], 0))
            return terms[(index + shift) % len(terms)]

        return _WORD.sub(replace_term, text)

    has_identity_term = not term_lookup.keys().isdisjoint(_WORD.findall(text.lower()))
    return (
        [swap_terms(shift + 1) for shift in range(SWAPS_PER_TEXT)]
        if has_identity_term
        else []
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _iter_feature_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and hash of every occurrence, for unigrams, then bigrams, then stems."""
    words = Words(pc.utf8_lower(texts), is_space_or_punctuation)
    hash_mask = np.uint64(2**64 - 2**TEXT_BITS)
    bigrams, starts = words.ngrams(2)
    yield words.text, words.hashes & hash_mask
    yield words.text[starts], bigrams & hash_mask
    for size in STEM_BYTES:
        has_stem = words.lengths >= size
        yield words.text[has_stem], words.beginnings(size)[has_stem] & hash_mask


def _extract_signals(
    texts: pa.Array, features: HashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text and signal indices of all active signals of ``features``, sorted by text index."""
    matches = []
    for text_idx, hashes in _iter_feature_hashes(texts):
        feature_idx = features.find(hashes)
        in_vocab = np.flatnonzero(feature_idx >= 0)
        matches.append(
            text_idx[in_vocab] << 32 | SIGNALS_PER_FEATURE * feature_idx[in_vocab]
        )
    present, counts = np.unique(np.concatenate(matches), return_counts=True)
    is_frequent = (counts > 1) & (
        counts * FREQUENT_WITHIN_BYTES
        >= pc.binary_length(texts).to_numpy()[present >> 32]
    )
    packed_keys = np.sort(
        np.concatenate([present, present[counts > 1] + 1, present[is_frequent] + 2])
    )
    return packed_keys >> 32, packed_keys.astype(np.int32)


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and smoothed log-count ratios of the features most strongly associated with toxicity."""

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_feature_keys() -> Iterator[np.ndarray]:
            """Yield each text's feature hashes with the label and term frequency (capped at 3) in the low bits."""
            for batch in split_batches(batches):
                labels = batch["label"].to_numpy()
                for text_idx, hashes in _iter_feature_hashes(batch["text"]):
                    unique_keys, term_freqs = np.unique(
                        hashes.view(np.int64) | text_idx, return_counts=True
                    )
                    row_idx = unique_keys % 2**TEXT_BITS
                    yield unique_keys - row_idx + 2 * np.minimum(
                        term_freqs, 3
                    ) + labels[row_idx]

        for keys, doc_freqs in count_keys(iter_feature_keys()):
            tags = keys % 8
            yield pa.record_batch(
                {
                    "feature": keys - tags,
                    "times": tags // 2,
                    "label": tags % 2,
                    "texts": doc_freqs,
                }
            )

    schema = "feature bigint, times bigint, label bigint, texts bigint"
    counts = (
        examples.select("text", "label")
        .mapInArrow(count_texts, schema)
        .groupBy("feature")
    )
    prior = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    toxic_freq = F.expr("sum(texts * times * label)")
    clean_freq = F.expr("sum(texts * times * (1 - label))")
    log_ratio = F.log(
        (toxic_freq / prior + PRIOR_OCCURRENCES)
        / (clean_freq / (1 - prior) + PRIOR_OCCURRENCES)
    )
    stats = counts.agg(
        log_ratio.alias("evidence"), F.expr("sum(texts * label)").alias("toxic")
    )
    rank_score = F.pow("evidence", 2) * F.sqrt("toxic")
    selected = (
        stats.where("toxic > 1 AND evidence > 0")
        .orderBy(F.desc(rank_score), "feature")
        .limit(top_k)
        .toArrow()
    )
    return (
        selected["feature"].to_numpy().view(np.uint64),
        selected["evidence"].to_numpy(),
    )


class _CooMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, columns_per_row: pa.ChunkedArray, n_cols: int) -> _CooMatrix:
        row = segment_ids(pc.list_value_length(columns_per_row).to_numpy())
        column = pc.list_flatten(columns_per_row).to_numpy().astype(np.int64)
        return cls(row, column, np.ones(len(row)), (len(columns_per_row), n_cols))

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * vector[self.column], self.shape[0])

    def transposed(self) -> _CooMatrix:
        return _CooMatrix(self.column, self.row, self.value, self.shape[::-1])


def _augment_with_dropout(
    design: _CooMatrix, targets: np.ndarray, sample_weights: np.ndarray
) -> tuple[_CooMatrix, np.ndarray, np.ndarray]:
    """Share each toxic example's weight with 50%-dropout copies, so the model learns to flag a single insult."""
    n_rows, n_cols = design.shape
    toxic_idx = np.flatnonzero(targets[design.row])
    keep_bits = mix64(
        (
            design.row[toxic_idx] << 32
            | design.column[toxic_idx] // SIGNALS_PER_FEATURE
        ).view(np.uint64)
    )
    copies = [
        np.arange(len(design.row)),
        *(
            toxic_idx[keep_bits >> copy_idx & 1 == 1]
            for copy_idx in range(DROPOUT_COPIES)
        ),
    ]
    indices = np.concatenate(copies)
    copy_idx = segment_ids([len(entries) for entries in copies])
    shape = (n_rows * len(copies), n_cols)
    augmented = _CooMatrix(
        design.row[indices] + copy_idx * n_rows,
        design.column[indices],
        design.value[indices],
        shape,
    )
    copy_weights = targets * sample_weights / len(copies)
    sample_weights = np.concatenate(
        [
            np.where(targets, copy_weights, sample_weights),
            np.tile(copy_weights, DROPOUT_COPIES),
        ]
    )
    return augmented, np.tile(targets, len(copies)), sample_weights


def _build_counterfactual_penalty(
    examples: DataFrame, features: HashIndex, terms: Sequence[Sequence[str]]
) -> pa.Table:
    """Return the COO entries of Q, where w'Qw sums the squared logit differences of all counterfactual pairs."""
    pattern = "|".join(re.escape(term) for group in terms for term in group)

    def iter_signal_deltas(original: str) -> Iterator[list[tuple[int, int]]]:
        if variants := generate_counterfactuals(original, terms):
            text_idx, signal_idx = _extract_signals(
                pa.array([original, *variants]), features
            )
            before, *variant_signals = (
                set(signal_idx[text_idx == i].tolist())
                for i in range(len(variants) + 1)
            )
            for after in variant_signals:
                yield [(removed, -1) for removed in before - after] + [
                    (added, 1) for added in after - before
                ]

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            candidates = batch["text"].filter(
                pc.match_substring_regex(batch["text"], pattern, ignore_case=True)
            )
            entries = Counter()
            for delta in (
                delta
                for text in candidates.to_pylist()
                for delta in iter_signal_deltas(text)
            ):
                for (row, row_sign), (column, column_sign) in product(delta, repeat=2):
                    entries[row, column] += row_sign * column_sign
            if entries:
                yield pa.record_batch(
                    [*zip(*entries), list(entries.values())], ["row", "column", "value"]
                )

    entries = examples.select("text").mapInArrow(
        sum_outer_products, "row bigint, column bigint, value bigint"
    )
    summed = (
        entries.groupBy("row", "column").agg(F.sum("value").alias("value")).toArrow()
    )
    return summed.sort_by([("row", "ascending"), ("column", "ascending")])


def _minimise_loss(
    design: _CooMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    penalty_entries: pa.Table,
    log_ratios: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias using projected Adam.

    The objective is the log loss plus the logit pairing penalty plus an L1 penalty that is weaker for
    features with higher ``log_ratios``.
    """
    n_cols = design.shape[1]
    design_t = design.transposed()
    pairing_matrix = _CooMatrix(
        *(column.to_numpy() for column in penalty_entries.columns), (n_cols, n_cols)
    )
    l1_strength = np.repeat(
        config.sparsity * (log_ratios.max(initial=0) / log_ratios) ** 2,
        SIGNALS_PER_FEATURE,
    )
    weights, first_moment, second_moment = np.zeros((3, n_cols + 1))
    weights[-1] = np.log(
        (sample_weights @ targets + 0.5) / (sample_weights @ (1 - targets) + 0.5)
    )
    for step in range(1, config.steps + 1):
        errors = sample_weights * (
            _sigmoid(design.times(weights) + weights[-1]) - targets
        )
        penalty_gradient = (
            l1_strength
            + 2 * config.pairing / SWAPS_PER_TEXT * pairing_matrix.times(weights)
        )
        gradient = np.append(design_t.times(errors) + penalty_gradient, errors.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-8)
        )
        weights -= 0.3 * (1 - step / (config.steps + 1)) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights[:-1], float(weights[-1])
