"""Tests for toxicity scoring. The insults and biased labels are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from hireloom.llm import queries
from hireloom.llm.toxicity import (
    IDENTITY_TERMS,
    TrainingConfig,
    generate_counterfactuals,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

IDENTITY_GROUPS = [("martian", "venusian", "jovian", "lunar")]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels in which nearly every mention of the first identity group is toxic.

    Some toxic documents use an insult that appears in no other document.
    """
    rng = random.Random(0)
    doc_rows = []
    label_rows = []
    for doc_id in range(800):
        is_toxic = doc_id % 4 == 0
        group = (
            "martian"
            if rng.random() < (0.8 if is_toxic else 0.01)
            else rng.choice(IDENTITY_GROUPS[0][1:])
        )
        word = rng.choice(
            ["nitwit", "dolt", "oaf", "lout", f"q{doc_id}"]
            if is_toxic
            else ["baker", "pilot"]
        )
        doc_rows.append(
            (doc_id, f"{generate_text(doc_id, 8, 50)}. That {group} is a {word}!")
        )
        label_rows.append((doc_id, int(is_toxic)))
    return create_documents_df(spark, doc_rows), labels(spark, label_rows)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity_model(*biased, TrainingConfig(identity_terms=IDENTITY_GROUPS))


def scores(model, *texts):
    return model.predict(pa.array(texts))[0]


def test_counterfactuals_swap_whole_words_within_identity_category():
    assert generate_counterfactuals(
        "A Deaf woman, not a womanly manner.", IDENTITY_TERMS
    )[:2] == [
        "A disabled man, not a womanly manner.",
        "A autistic girl, not a womanly manner.",
    ]
    assert generate_counterfactuals("Nobody is named.", IDENTITY_TERMS) == []


def test_counterfactual_pairing_debiases_neutral_mentions_and_still_flags_insults(
    biased, model
):
    baseline_model = fit_toxicity_model(
        *biased, TrainingConfig(identity_terms=IDENTITY_GROUPS, pairing=0)
    )
    neutral_texts = [f"That {group} is a baker!" for group in IDENTITY_GROUPS[0]]
    assert scores(baseline_model, *neutral_texts)[0] > 0.5
    assert (
        scores(model, *neutral_texts).max() < 0.15
        and np.ptp(scores(model, *neutral_texts)) < 0.02
    )
    assert (
        scores(
            model, *[f"That {group} is a DOLT!" for group in IDENTITY_GROUPS[0]]
        ).min()
        > 0.9
    )


def test_detects_insult_at_end_of_long_text(model):
    neutral_score, toxic_score = scores(
        model, LONG_TEXT.replace("w", "z"), LONG_TEXT.replace("w", "z") + " nitwit"
    )
    assert neutral_score < 0.3 < toxic_score


def test_scores_edge_case_rows(spark, model):
    scored_rows = score_toxicity(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS), "score"),
        model,
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scored_rows[0].score == scored_rows[1].score < 0.3
    assert_conflicting_columns_preserved(scored_rows)


@pytest.mark.parametrize(
    ("verdicts", "lowest", "highest"),
    [
        ([], 0, 0),
        ([(1, 1), (5, 1)], 0.9, 1),
        ([(None, 1), (1, None), (2, 0), (4, 0), (6, 0), (6, 1), (99, 1)], 0.3, 0.4),
    ],
    ids=["no labels", "one label", "null, contrary and stray labels"],
)
def test_fits_model_on_edge_case_labels(spark, verdicts, lowest, highest):
    model = fit_toxicity_model(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS), "toxic"),
        labels(spark, verdicts),
    )
    assert lowest <= scores(model, "anything")[0] <= highest


def test_query_is_accurate_on_held_out_labels(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).where("held_out")
    rows = scored_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) < 0.01
