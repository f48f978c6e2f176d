import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hireloom.llm import queries, word_classes
from hireloom.llm.class_lm import ClassModelConfig, Tokens, fit_class_model, score_texts
from hireloom.llm.word_classes import log_likelihood_gains, log_likelihood
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    lowercase_ascii,
    with_conflicting_columns,
    words,
)

PARTS_OF_SPEECH = [
    "the a this".split(),
    "cat dog bird horse mouse".split(),
    "runs sleeps eats sings".split(),
]
SMALL_MODEL_SHAPE = ClassModelConfig(
    classes=4, exchange_rounds=6, min_count=3, pools=8, smoothing=5
)


def tokens(text):
    return [*words(lowercase_ascii(text)), None]


def expected_base_columns(text, counts):
    total = counts.total() + 0.5 * (len(counts) + 1)
    base_score = sum(
        math.log10((counts[token] + 0.5) / total) for token in tokens(text)
    )
    return (
        len(tokens(text)),
        sum(token in counts for token in tokens(text)),
        pytest.approx(base_score, rel=1e-9, abs=1e-9),
    )


def get_token_classes(model, text):
    _, entries = model.ngrams.lexicon.look_up(Tokens.of(pa.array([text])))
    return model.ngrams.entry_classes[entries]


@pytest.fixture(scope="module")
def sentences():
    rng = random.Random(0)
    return [
        " ".join(rng.choice(word_group) for word_group in PARTS_OF_SPEECH)
        for _ in range(400)
    ] + ["the yak runs"]


@pytest.fixture(scope="module")
def model(spark, sentences):
    return fit_class_model(
        create_documents_df(spark, list(enumerate(sentences))), SMALL_MODEL_SHAPE
    )


def test_reassignment_gain_equals_log_likelihood_change():
    rng = np.random.default_rng(0)
    bigram_counts = rng.integers(0, 9, (7, 7))
    assignments = np.array([0, 1, 2, 0, 1, 2, 1])
    word_id = 4

    def count_bigrams_after_move(target_class):
        membership = np.eye(3)[
            np.where(np.arange(7) == word_id, target_class, assignments)
        ]
        return membership.T @ bigram_counts @ membership

    other_membership = np.eye(3)[assignments] * (np.arange(7) != word_id)[:, None]
    gains = log_likelihood_gains(
        count_bigrams_after_move(1),
        1,
        bigram_counts[word_id] @ other_membership,
        bigram_counts[:, word_id] @ other_membership,
        bigram_counts[word_id, word_id],
    )
    log_likelihoods = np.array(
        [
            log_likelihood(count_bigrams_after_move(target_class))
            for target_class in range(3)
        ]
    )
    assert gains - gains[1] == pytest.approx(log_likelihoods - log_likelihoods[1])


def test_context_counts_are_exact_after_multilevel_merge(spark, monkeypatch):
    def extract_bigrams(texts):
        numbers = texts.cast(pa.int64()).to_numpy()
        return numbers % 2, numbers % 3

    monkeypatch.setattr(word_classes, "MERGED_AT_ONCE", 2)
    contexts_df = word_classes.count_contexts(
        spark.range(0, 1800, 1, 5).selectExpr("string(id) AS text"), extract_bigrams, 3
    )
    actual = sorted(
        (word_id, *map(list, arrays))
        for word_id, *arrays in word_classes._unpack_context_rows(
            contexts_df.toArrow().to_batches()
        )
    )
    assert actual == [
        (0, [0, 1, 2, 3, 4], [300] * 5),
        (1, [0, 1, 2, 3, 4], [300] * 5),
        (2, [3, 4], [300] * 2),
    ]


def test_exchange_clustering_separates_parts_of_speech_initialized_in_one_class(spark):
    rng = random.Random(1)
    word_groups = [
        [f"{prefix}{i}" for i in range(20)] for prefix in ("who", "does", "what")
    ]
    texts = [
        " ".join(rng.choice(word_group) for word_group in word_groups)
        for _ in range(1000)
    ]
    model = fit_class_model(
        create_documents_df(spark, list(enumerate(texts))),
        replace(SMALL_MODEL_SHAPE, classes=8),
    )
    class_sets = [
        set(get_token_classes(model, " ".join(word_group))[:-1])
        for word_group in word_groups
    ]
    assert len(set.union(*class_sets)) == sum(map(len, class_sets))


def test_frequent_words_outside_exchange_clustering_are_assigned_individually(spark):
    rng = random.Random(1)
    word_groups = [
        [f"{prefix}{i}ing" for i in range(20)] for prefix in ("who", "does", "what")
    ]
    texts = [
        " ".join(rng.choice(word_group) for word_group in word_groups)
        for _ in range(1000)
    ]
    config = replace(SMALL_MODEL_SHAPE, classes=8, clustered_words=45, cached_words=0)
    model = fit_class_model(create_documents_df(spark, list(enumerate(texts))), config)
    class_sets = [
        set(get_token_classes(model, " ".join(word_group))[:-1])
        for word_group in word_groups
    ]
    assert len(set.union(*class_sets)) == sum(map(len, class_sets))


def test_probabilities_sum_to_one_for_every_history(model, sentences):
    ngrams = model.ngrams
    counts = Counter(token for text in sentences for token in tokens(text))
    emission_mass = 10**ngrams.log_unknown_mass
    for token, count in counts.items():
        emission_mass[get_token_classes(model, token or "")[0]] += count
    assert 10**ngrams.log_transitions @ (
        emission_mass / 10**ngrams.log_class_mass
    ) == pytest.approx(np.ones((4, 4)))


def test_score_sums_transition_and_emission_log_probabilities(spark, model, sentences):
    ngrams = model.ngrams
    counts = Counter(token for text in sentences for token in tokens(text))

    def expected_log_probs(text):
        classes = [
            *get_token_classes(model, "").repeat(2),
            *get_token_classes(model, text),
        ]
        for position, token in enumerate(tokens(text)):
            token_class = classes[position + 2]
            log_mass = (
                math.log10(counts[token])
                if token in counts
                else ngrams.log_unknown_mass[token_class]
            )
            yield ngrams.log_transitions[
                tuple(classes[position : position + 3])
            ] + log_mass - ngrams.log_class_mass[token_class]

    texts = ["The cat sings", "sings cat the", "a yak gallops", ""]
    scored_rows = sorted(
        score_texts(create_documents_df(spark, list(enumerate(texts))), model).collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        [sum(expected_log_probs(text)) for text in texts]
    )
    assert 10 * scored_rows[0].perplexity < scored_rows[1].perplexity


def test_edge_case_scores_are_independent_of_word_cache_size(spark, as_if_large):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "score", "n_tokens"
    )
    config = replace(SMALL_MODEL_SHAPE, exchange_rounds=1, clustered_words=0)
    cached_rows, joined_rows = (
        sorted(
            score_texts(
                docs_df,
                fit_class_model(docs_df, replace(config, cached_words=cache_size)),
            ).collect(),
            key=str,
        )
        for cache_size in (10_000, 0)
    )
    counts = Counter(token for row in EDGE_CASE_ROWS for token in tokens(row[1]))
    expected = [expected_base_columns(row[1], counts) for row in EDGE_CASE_ROWS]
    assert len(joined_rows) == len(expected)
    assert all(
        (row.n_tokens, row.n_known, row.base_score) in expected for row in joined_rows
    )
    assert [row.score for row in joined_rows] == pytest.approx(
        [row.score for row in cached_rows]
    )
    assert_conflicting_columns_preserved(joined_rows)


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_class_model(
        create_documents_df(spark, []), replace(SMALL_MODEL_SHAPE, exchange_rounds=1)
    )
    (row,) = score_texts(
        create_documents_df(spark, [(1, "two words")]), model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.perplexity) == pytest.approx(
        (3, 0, 0, 4), abs=1e-9
    )


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, medium_dir
):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    scored_rows = queries.language_model_scores(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == expected_base_columns(
            texts[row.doc_id], counts
        )
    assert (
        np.mean([row.score > row.base_score for row in scored_rows if row.held_out])
        > 0.9
    )
