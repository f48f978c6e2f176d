import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.llm import near_dedup, queries
from hireloom.llm.bag_minhash import ShingleBags, minhash_signatures, similarities
from hireloom.llm.near_dedup import find_near_duplicates
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    count_shingles,
    create_documents_df,
    replace_words,
    brute_force_near_duplicate_clusters,
    generate_text,
    weighted_jaccard,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ("a " * 1000, "a " * 700),
        ("a " * 5 + "b " * 3, "a " * 6 + "b " * 11),
        ("a b c", "a " * 37 + "b c"),
        (generate_text(1, 400, vocabulary=40), generate_text(2, 300, vocabulary=40)),
        ("a b", "c d"),
    ],
    ids=["one heavy word", "odd counts", "equal sets", "many words", "disjoint"],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(one, other):
    num_hashes = 20_000
    jaccard = weighted_jaccard(count_shingles(one, 1), count_shingles(other, 1))
    left_signature, right_signature = minhash_signatures(
        ShingleBags.of(pa.array([one, other]), 1), num_hashes
    )
    assert (
        abs(np.mean(left_signature == right_signature) - jaccard)
        <= 4 * (jaccard * (1 - jaccard) / num_hashes) ** 0.5
    )


def test_signature_is_independent_of_other_texts_in_batch():
    text = generate_text(5, 200, vocabulary=3)
    single_signatures, batch_signatures = (
        minhash_signatures(ShingleBags.of(pa.array(texts), 5), 160)
        for texts in ([text], ["", LONG_TEXT, text])
    )
    assert (single_signatures[0] == batch_signatures[2]).all() and np.isfinite(
        batch_signatures
    ).all()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.lists(st.sampled_from("aAb"), max_size=14).map(" ".join)] * 2),
        min_size=1,
        max_size=4,
    )
)
def test_similarities_are_exact(pairs):
    left_bags, right_bags = (
        ShingleBags.of(pa.array(texts), 5) for texts in zip(*pairs)
    )
    assert similarities(left_bags, right_bags).tolist() == [
        weighted_jaccard(count_shingles(left_text), count_shingles(right_text))
        for left_text, right_text in pairs
    ]


def assert_clusters_match_brute_force(result_rows, texts):
    cluster_ids = brute_force_near_duplicate_clusters(texts)
    expected = [
        (doc_id, cluster_id, cluster_ids.count(cluster_id), doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]
    assert (
        sorted(
            (row.doc_id, row.class_id, row.class_size, row.kept) for row in result_rows
        )
        == expected
    )


def test_finds_all_near_threshold_matches_and_prunes_boilerplate_candidates(
    spark, as_if_large, monkeypatch
):
    rng = random.Random(0)
    original = generate_text(10, 104)
    boilerplate = generate_text(11, 70)
    variants = [
        replace_words(original, *rng.sample(range(104), 1 + i % 2), mark=f"v{i}x")
        for i in range(150)
    ]
    transitive_chain = [
        replace_words(generate_text(12, 104), *range(5, 5 + 7 * step, 7))
        for step in range(14)
    ]
    templated_texts = [
        f"{boilerplate} {generate_text(100 + page, 20)}" for page in range(150)
    ]
    threshold_texts = [
        generate_text(13, 44),
        generate_text(13, 54),
        generate_text(14, 44),
        generate_text(14, 55),
    ]
    same_shingles_different_counts = ["p q r s t " * 10, "p q r s t " * 30]
    texts = [
        original,
        *variants,
        *transitive_chain,
        *templated_texts,
        *threshold_texts,
        *same_shingles_different_counts,
        *[transitive_chain[0]] * 60,
    ]

    compared_texts = []
    compare_in_blocks = near_dedup._merges_in_blocks

    def record_compared_texts(candidates_df, nodes_df, config):
        compared_texts.extend(
            row.text
            for row in nodes_df.join(candidates_df, "node", "left_semi").collect()
        )
        return compare_in_blocks(candidates_df, nodes_df, config)

    monkeypatch.setattr(near_dedup, "_merges_in_blocks", record_compared_texts)
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(near_dedup, "UNITS_PER_PRODUCT", 64)
    assert_clusters_match_brute_force(
        find_near_duplicates(
            create_documents_df(spark, list(enumerate(texts)))
        ).collect(),
        texts,
    )
    assert compared_texts and set(compared_texts).isdisjoint(templated_texts)


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, replace_words(LONG_TEXT, 59_999)),
        (21, "12\t+ 34 =  46"),
    ]
    result_rows = find_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows), "kept", "class_id")
    ).collect()
    duplicates = [
        (row.class_id, row.doc_id, row.kept)
        for row in result_rows
        if row.class_size > 1
    ]
    assert sorted(duplicates) == [
        *[(3, 1, False), (3, 2, False), (3, 3, True)],
        *[(6, 6, False), (6, 6, True)],
        *[(20, -(2**63), False), (20, 20, True)],
        *[(21, 4, False), (21, 21, True)],
    ]
    assert len(result_rows) == len(rows) and all(
        row.kept for row in result_rows if row.class_size == 1
    )
    assert_conflicting_columns_preserved(result_rows)


def test_query_matches_brute_force_clusters(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert_clusters_match_brute_force(
        queries.near_duplicates(spark, small_dir).collect(), texts
    )
