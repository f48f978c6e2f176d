import random

import numpy as np
import pyarrow as pa
import pytest

from hireloom.llm import language_id, queries
from hireloom.llm.language_id import (
    drop_unknown_languages,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)

# The syllables of three made-up languages. The first two use the same letters, in another order.
SYLLABLES = {
    "aa": "ka lo mi tu".split(),
    "bb": "ok ul at im".split(),
    "cc": "жа но ри ку".split(),
}


def generate_language_text(language, seed, length=30):
    choose = random.Random(seed)
    return " ".join(
        "".join(choose.choices(SYLLABLES[language], k=choose.randint(1, 3)))
        for _ in range(length)
    )


TRAINING_ROWS = [
    (seed, generate_language_text(language, seed), language)
    for language in SYLLABLES
    for seed in range(8)
]


@pytest.fixture(scope="module")
def model(spark):
    useless = [
        (100, None, "zz"),
        (101, "123", "zz"),
        (None, generate_language_text("aa", 99), None),
    ]
    return fit_language_model(create_documents_df(spark, TRAINING_ROWS + useless))


def test_with_every_text_as_a_landmark_it_is_kernel_ridge_regression(model):
    def spectrum(text):
        data = f" {text}   ".encode()
        return {
            data[start : start + size]
            for start in range(len(data) - 3)
            for size in range(1, 5)
        }

    def kernels(texts):
        known = [spectrum(text) for _, text, _ in TRAINING_ROWS]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in known]
                for a in map(spectrum, texts)
            ]
        )

    targets = np.array(
        [[row[2] == language for language in SYLLABLES] for row in TRAINING_ROWS], float
    )
    coefficients = np.linalg.solve(
        kernels([row[1] for row in TRAINING_ROWS]) + 1e-2 * np.eye(len(TRAINING_ROWS)),
        targets,
    )
    texts = [
        generate_language_text("aa", 50),
        generate_language_text("bb", 51, 3),
        generate_language_text("aa", 52, 10)
        + " "
        + generate_language_text("cc", 53, 10),
    ]
    assert model.outputs(pa.array(texts)) == pytest.approx(
        kernels(texts) @ coefficients, abs=0.03
    )


def test_the_whole_text_decides_and_labels_play_no_part(spark, model):
    rows = [
        (
            1,
            f"{generate_language_text('aa', 60, 3000)} {generate_language_text('bb', 61, 9000)}",
            "aa",
        ),
        (2, generate_language_text("cc", 62, 2).upper(), "aa"),
    ]
    assert [
        row.lang_pred
        for row in identify_languages(create_documents_df(spark, rows), model).collect()
    ] == ["bb", "cc"]


def test_every_labelled_text_teaches_the_model_and_every_held_out_one_the_floors(
    spark, monkeypatch
):
    def counting(name):
        step, counts = getattr(language_id, name), []
        monkeypatch.setattr(
            language_id,
            name,
            lambda rows, *rest: counts.append(rows.count()) or step(rows, *rest),
        )
        return counts

    fitted = counting("sum_arrays")
    measured = counting("with_results")
    docs = create_documents_df(
        spark,
        [(seed, generate_language_text("aa", seed, 8), "aa") for seed in range(1600)],
    )
    drop_unknown_languages(docs, fit_language_model(docs), 0.5)
    held_out = docs.where(f"xxhash64(text) % {language_id.HELD_OUT_EVERY} = 0").count()
    assert (
        fitted == [1600]
        and held_out > 350
        and measured[-2] == held_out * len(language_id.EXCERPT_CHARS)
    )


def test_odd_rows(spark, model):
    found = identify_languages(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS), "score"),
        model,
    ).collect()
    assert [(row.lang_pred, row.score) for row in found[:4]] == [("und", 0)] * 4
    assert len(found) == len(EDGE_CASE_ROWS) and all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in found[4:]
    )
    assert_conflicting_columns_preserved(found)


def test_without_labels_every_text_is_undetermined(spark):
    docs = create_documents_df(spark, [(1, "some text")])
    assert identify_languages(docs, fit_language_model(docs)).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]


def test_the_query_is_accurate_on_held_out_documents(spark, medium_dir):
    predicted = queries.document_languages(spark, medium_dir)
    rows = predicted.join(
        queries.read_table(spark, medium_dir, "documents"), "doc_id"
    ).collect()
    right = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert 0.2 < len(right) / len(rows) < 0.3 and np.mean(right) >= 0.99
