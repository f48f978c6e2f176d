"""Language identification with a string kernel.

The model uses a blended-spectrum presence kernel: the number of distinct byte n-grams (one to four bytes) that
two passages share, normalised so that a passage scores 1 against itself. A one-vs-rest ridge regression is
fitted per language. With the Nyström approximation, each regression uses kernel values against only a few
hundred landmark passages, so training reduces to summing a small matrix across the cluster.

Presence features are uninformative for long texts, which contain nearly every n-gram. Texts are therefore split
into passages, and the passage scores are averaged, weighted by length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm.arrays import segment_ids, concat_ranges
from hireloom.llm.batches import sum_arrays, with_results
from hireloom.llm.documents import sample_per_label, text_or_empty
from hireloom.llm.words import to_padded_bytes, sliding_int_view

UNDETERMINED = "und"
PASSAGE_BYTES = 1024
PASSAGES_PER_PRODUCT = 32
# Fitting multiplies by all landmarks, which is faster with larger batches.
PASSAGES_PER_FIT = 128
SPECTRUM_BITS = 14
# One odd multiplier per n-gram length, used for feature hashing. The values are xxHash32 primes.
NGRAM_MULTIPLIERS = {1: 2654435761, 2: 2246822519, 3: 3266489917, 4: 668265263}
# Inverse softmax temperature for converting regression outputs (trained on 0/1 targets) to a confidence.
SHARPNESS = 8.0
# Each rejection threshold is this fraction of a low quantile of the outputs on held-out texts.
FLOOR_SHARE, FLOOR_QUANTILE = 0.8, 0.02
EXCERPT_CHARS = (4, 16, 64, 256, 1024)
HELD_OUT_EVERY = 4


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    """Landmark spectra multiplied by their coefficients, so that one matrix product sums all landmark kernels."""
    trial_weights: np.ndarray
    """Weights fitted without the held-out texts, used to estimate scores on unseen data."""

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return the length-weighted mean regression output over passages, for each text and language."""
        outputs = np.zeros((len(texts), len(self.languages)))
        for text_ids, passage_weights, features, norms in _iter_passage_batches(texts):
            np.add.at(
                outputs,
                text_ids,
                (features @ self.weights) * (passage_weights / norms)[:, None],
            )
        return outputs

    def predict(
        self, texts: pa.Array, has_letter_mask: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        outputs = self.outputs(texts)
        is_valid = has_letter_mask.to_numpy(zero_copy_only=False)
        confidence = 1 / np.exp(
            SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True))
        ).sum(axis=1)
        return (
            np.where(
                is_valid, np.array(self.languages)[outputs.argmax(axis=1)], UNDETERMINED
            ),
            confidence * is_valid,
        )


@dataclass(frozen=True)
class LanguageFilter:
    """Accepts texts in the model's languages and rejects all others.

    Confidence is relative to the trained languages only, so the top language's raw output must also meet a threshold.
    Outputs increase with the number of distinct n-grams in a passage, and so do the thresholds.
    """

    model: LanguageModel
    min_score: float
    floors: dict[str, np.ndarray]
    """Threshold curve per language: a row of ascending passage norms and a row with the minimum output at each."""

    def accepts(self, texts: pa.Array) -> list[np.ndarray]:
        outputs = np.zeros((len(texts), len(self.model.languages)))
        mean_norms = np.zeros(len(texts))
        for text_ids, passage_weights, features, norms in _iter_passage_batches(texts):
            np.add.at(
                outputs,
                text_ids,
                (features @ self.model.weights) * (passage_weights / norms)[:, None],
            )
            np.add.at(mean_norms, text_ids, passage_weights * norms)
        predictions = np.array(self.model.languages)[outputs.argmax(axis=1)]
        thresholds = np.full(len(texts), -np.inf)
        for language, curve in self.floors.items():
            thresholds[predictions == language] = np.interp(
                mean_norms[predictions == language], *curve
            )
        confidence = 1 / np.exp(
            SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True))
        ).sum(axis=1)
        return [(confidence >= self.min_score) & (outputs.max(axis=1) >= thresholds)]


def fit_language_model(
    docs: DataFrame, *, landmarks: int = 256, ridge: float = 1e-2
) -> LanguageModel:
    """Fit a model that predicts ``lang``, using the full ``text`` of every row in one distributed pass.

    Rows with no language label or no letters are ignored. The ``landmarks`` are divided evenly
    among the languages, with at least one per language.
    """
    labelled_df = _labelled_rows(docs)
    sample_df = sample_per_label(labelled_df, landmarks, ["doc_id", "text"])
    languages = sorted(
        row.label for row in sample_df.select("label").distinct().collect()
    )
    if not languages:
        return LanguageModel([], *np.zeros((2, 2**SPECTRUM_BITS, 0), np.float32))

    spectra = _landmark_spectra(sample_df, max(landmarks // len(languages), 1))
    active_columns = np.flatnonzero(spectra.any(axis=0))
    num_landmarks = len(spectra)
    basis = spectra[:, active_columns].T

    def accumulate_normal_equations(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        targets = np.eye(len(languages))[
            pc.index_in(batch["label"], pa.array(languages)).to_numpy()
        ]
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        for text_ids, passage_weights, features, norms in _iter_passage_batches(
            batch["text"], PASSAGES_PER_FIT
        ):
            kernels = (features.take(active_columns, axis=1) @ basis) / norms[:, None]
            augmented = np.hstack([kernels, targets[text_ids]])
            for total, split_mask in zip(
                totals, (~held_out[text_ids], held_out[text_ids])
            ):
                total += (
                    kernels[split_mask].T * passage_weights[split_mask]
                ) @ augmented[split_mask]

    # Diagonal jitter keeps the system non-singular when there are duplicate landmarks.
    penalty = spectra @ spectra.T + 1e-4 * np.eye(num_landmarks)

    def solve_ridge(equations: np.ndarray) -> np.ndarray:
        gram, moments = np.hsplit(equations, [num_landmarks])
        return spectra.T @ np.linalg.solve(gram + ridge * penalty, moments).astype(
            np.float32
        )

    train_sums, held_out_sums = sum_arrays(
        labelled_df.drop("doc_id"),
        accumulate_normal_equations,
        (2, num_landmarks, num_landmarks + len(languages)),
    )
    return LanguageModel(
        languages, solve_ridge(train_sums + held_out_sums), solve_ridge(train_sums)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` (0 to 1) to ``docs``, replacing columns with those names.

    Only ``text`` is read. Texts that are null or contain no letters get 'und' and 0, as do all texts if the
    model has no languages. Ties are broken in alphabetical order of language.
    """
    return with_results(
        docs,
        model.predict,
        "lang_pred string, score double",
        text_or_empty(),
        has_letter(),
    )


def drop_unknown_languages(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> DataFrame:
    """Return the ``docs`` that contain a letter and pass the ``LanguageFilter`` of a ``model`` fitted on them.

    A language with too few labelled texts to hold one out has no output threshold.
    """
    language_filter = LanguageFilter(
        model, min_score, _calibrate_thresholds(docs, model)
    )
    df = docs.where(has_letter()).select("text", F.struct("*").alias("row"))
    return (
        with_results(df, language_filter.accepts, "accepted boolean", text_or_empty())
        .where("accepted")
        .select("row.*")
    )


def has_letter() -> Column:
    """Check whether the ``text`` column contains a letter in any script."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _labelled_rows(docs: DataFrame) -> DataFrame:
    """Return the rows usable for training. ``held_out`` is based on a hash of the text, so duplicates share a split."""
    df = docs.select(
        text_or_empty().alias("text"), F.col("lang").alias("label"), "doc_id"
    )
    held_out = F.xxhash64("text") % HELD_OUT_EVERY == 0
    return df.where(F.col("label").isNotNull() & has_letter()).withColumn(
        "held_out", held_out
    )


def _calibrate_thresholds(
    docs: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Compute per-language threshold curves by scoring held-out excerpts of several lengths with ``trial_weights``."""
    calibration_model = replace(model, weights=model.trial_weights)
    excerpts_df = (
        _labelled_rows(docs)
        .where("held_out")
        .withColumn("chars", F.explode(F.lit(list(EXCERPT_CHARS))))
    )
    excerpts_df = excerpts_df.select(
        "label", "chars", F.left("text", "chars").alias("text")
    )

    def score_excerpts(texts: pa.Array) -> list[np.ndarray]:
        mean_norms = np.zeros(len(texts))
        for text_ids, passage_weights, _, norms in _iter_passage_batches(texts):
            np.add.at(mean_norms, text_ids, passage_weights * norms)
        # Clip at the target of 1: any excess is regression error and should not raise the threshold.
        outputs = np.minimum(calibration_model.outputs(texts).max(axis=1), 1)
        # An exact percentile stores a count per distinct value, so rounding bounds its memory use.
        return [mean_norms.round(2), outputs.round(4)]

    scored_df = with_results(
        excerpts_df, score_excerpts, "variety double, output double", "text"
    )
    quantiles_df = scored_df.groupBy("label", "chars").agg(
        F.median("variety"), F.percentile("output", FLOOR_QUANTILE)
    )
    curves = defaultdict(list)
    for language, _, median_norm, output in quantiles_df.collect():
        curves[language].append((median_norm, FLOOR_SHARE * output))
    return {language: np.array(sorted(curve)).T for language, curve in curves.items()}


def _landmark_spectra(sample_df: DataFrame, per_language: int) -> np.ndarray:
    """Return the L2-normalised spectra of the middle passages of each language's first ``per_language`` sampled texts."""

    def extract_middle_ngrams(texts: pa.Array) -> list[list]:
        ngram_indices = []
        for text in texts.to_pylist():
            start = max(len(text) - PASSAGE_BYTES, 0) // 2
            _, _, features, _ = next(
                _iter_passage_batches(pa.array([text[start : start + PASSAGE_BYTES]]))
            )
            ngram_indices.append(np.flatnonzero(features[0]))
        return [ngram_indices]

    landmarks_df = with_results(
        sample_df.where(F.col("rank") <= per_language),
        extract_middle_ngrams,
        "ngrams array<bigint>",
        "text",
    )
    landmarks = sorted(landmarks_df.select("label", "rank", "ngrams").collect())
    spectra = np.zeros((len(landmarks), 2**SPECTRUM_BITS), np.float32)
    for spectrum, landmark in zip(spectra, landmarks):
        spectrum[landmark.ngrams] = len(landmark.ngrams) ** -0.5
    return spectra


def _iter_passage_batches(
    texts: pa.Array, batch_size: int = PASSAGES_PER_PRODUCT
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Split each text into equal-length passages and yield them in batches.

    A batch holds each passage's text index, fraction of that text, binary n-gram feature vector and feature norm.
    """
    data, offsets = to_padded_bytes(pc.utf8_lower(texts))
    fourgrams = sliding_int_view(data, "<u4")
    text_sizes = np.diff(offsets) - 8
    passage_counts = -(-text_sizes // PASSAGE_BYTES)
    text_ids = segment_ids(passage_counts)
    passage_ids = concat_ranges(0, passage_counts)
    starts, ends = (
        text_sizes[text_ids] * boundary // passage_counts[text_ids]
        for boundary in (passage_ids, passage_ids + 1)
    )
    for batch_start in range(0, len(text_ids), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        lengths = ends[batch] - starts[batch]
        batch_fourgrams = fourgrams[
            concat_ranges(offsets[text_ids[batch]] + starts[batch], lengths)
        ]
        features = np.zeros((len(lengths), 2**SPECTRUM_BITS), bool)
        row_offsets = segment_ids(lengths) << SPECTRUM_BITS
        for ngram_size, multiplier in NGRAM_MULTIPLIERS.items():
            ngrams = batch_fourgrams & np.uint32(2 ** (8 * ngram_size) - 1)
            features.ravel()[
                row_offsets + (ngrams * np.uint32(multiplier) >> (32 - SPECTRUM_BITS))
            ] = True
        norms = np.sqrt([np.count_nonzero(row) for row in features])
        yield text_ids[batch], lengths / text_sizes[text_ids[batch]], features.view(
            np.uint8
        ).astype(np.float32), norms
