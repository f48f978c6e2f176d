import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hireloom.llm import queries
from hireloom.llm.quality import QualityModel, fit_quality_model, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)

ZERO_WEIGHT_MODEL = QualityModel(1, np.zeros(2))


def expected_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a\n", "A ", "é#", "\r\n", "\xa0", "😀|"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_match_reference_implementation(texts):
    assert list(zip(*ZERO_WEIGHT_MODEL.measure(pa.array(texts))[:5])) == [
        expected_quality_counts(text) for text in texts
    ]


def test_score_is_mean_log_ratio_of_two_multinomials(spark):
    texts = [generate_text(seed, 80, 12) for seed in range(60)] + [
        generate_text(seed, 80, 3, "junk") for seed in range(10)
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    ngrams = [[*words(text), *pairwise(words(text))] for text in texts]
    target_counts, corpus_counts = (
        Counter(ngram for doc in subset for ngram in doc)
        for subset in (ngrams[:30], ngrams)
    )

    def smoothed_probability(counts, ngram):
        return counts[ngram] / counts.total() + 2 / target_counts.total()

    expected = [
        np.mean(
            [
                math.log(
                    smoothed_probability(target_counts, n)
                    / smoothed_probability(corpus_counts, n)
                )
                for n in doc
            ]
        )
        for doc in ngrams
    ]
    scored_rows = evaluate_quality(
        docs_df,
        fit_quality_model(docs_df, F.col("doc_id") < 30, bucket_bits=20, smoothing=2),
    ).collect()
    assert [row.log_ratio for row in scored_rows] == pytest.approx(expected)
    assert [row.kept for row in scored_rows] == [True] * 60 + [False] * 10


def test_heuristic_filters_at_threshold_boundaries(spark):
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{'x ' * 30}{generate_text(1, 30)}",
        f"{'x ' * 31}{generate_text(1, 30)}",
    ]
    scored_rows = evaluate_quality(
        create_documents_df(spark, list(enumerate(texts))), ZERO_WEIGHT_MODEL
    ).collect()
    assert (
        [row.base_failed for row in scored_rows]
        == [True, False, False, True]
        == [not row.kept for row in scored_rows]
    )


def test_scores_edge_case_rows_without_trusted_documents(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "kept", "n_words", "trusted"
    )
    scored_rows = evaluate_quality(
        docs_df, fit_quality_model(docs_df, F.lit(None))
    ).collect()
    counts = [
        (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        for row in scored_rows
    ]
    assert counts == [expected_quality_counts(row[1]) for row in EDGE_CASE_ROWS]
    assert all(
        row.log_ratio == 0 and row.kept == (row.n_words >= 50) for row in scored_rows
    )
    assert_conflicting_columns_preserved(scored_rows)


def test_query_is_accurate_on_held_out_labels(spark, large_dir, tmp_path):
    labels_df = queries.read_table(spark, large_dir, "labels")
    labels_df.where("doc_id % 2 = 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")
    rows = (
        queries.quality_verdicts(spark, str(tmp_path))
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        > 0.995
    )
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.02
