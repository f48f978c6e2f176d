from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hireloom.llm import queries
from hireloom.llm.mixing import MixtureConfig, mix_sources, plan_budgets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)

LEAF_GROUPS = [
    ("web", "en", "a", 1000),
    ("web", "en", "b", 10),
    ("web", "de", "a", 1000),
    ("books", "en", "c", 150),
    ("books", None, "c", 20),
    ("spam", "en", "d", 1000),
]
WEIGHTS = {
    "domain": {"web": 3, "spam": 0},
    "lang": {"en": 1, ("web", "en"): 2},
    "source": {},
}


@pytest.mark.parametrize(
    ("size", "epochs", "budgets"),
    [
        (400, 1, [190, 10, 100, 80, 20]),
        (800, 1, [410, 10, 210, 150, 20]),
        (800, 2, [380, 20, 200, 160, 40]),
        (11, 1, [3, 2, 3, 1, 2]),
        (10**15, 1, [1000, 10, 1000, 150, 20]),
    ],
    ids=[
        "siblings cover shortages",
        "a domain runs out",
        "epochs add supply",
        "whole tokens",
        "all runs out",
    ],
)
def test_budgets_match_hand_computed_values(spark, size, epochs, budgets):
    docs_df = spark.createDataFrame(
        LEAF_GROUPS, "domain string, lang string, source string, size bigint"
    )
    budgets_df = plan_budgets(
        docs_df, MixtureConfig(WEIGHTS, tokens=size, max_epochs=epochs), F.col("size")
    )
    assert {row[:3]: row.budget for row in budgets_df.collect()} == {
        leaf[:3]: budget for leaf, budget in zip(LEAF_GROUPS, budgets)
    }


def test_each_leaf_group_samples_in_seeded_epoch_order_until_budget_is_met(
    spark, as_if_large
):
    rows = [
        (n, f"text {n}", "en", "hot" if n % 20 else f"small{n % 3}", 1 + n * 7 % 40)
        for n in range(900)
    ]
    docs_df = create_documents_df(spark, rows)
    size_col = F.col("n_chars")
    config = MixtureConfig(
        {"source": {"hot": 12, "small0": 0.2, "small1": 5}},
        share=0.5,
        max_epochs=3,
        seed=5,
    )
    sort_keys = [
        F.xxhash64(F.xxhash64("doc_id", "text"), F.lit(5), F.lit(epoch))
        for epoch in range(3)
    ]
    rows_by_source, expected = defaultdict(list), []
    for row in docs_df.withColumn("turns", F.array(*sort_keys)).collect():
        rows_by_source[row.source].append(row)
    for leaf in plan_budgets(docs_df, config, size_col).collect():
        candidates = sorted(
            (epoch, row.turns[epoch], row)
            for epoch in range(3)
            for row in rows_by_source[leaf.source]
        )
        cumulative_size = 0
        for epoch, _, row in candidates:
            expected += [(row.doc_id, epoch)] * (cumulative_size < leaf.budget)
            cumulative_size += row.n_chars
    mixed_rows = (
        mix_sources(docs_df.repartition(5), config, size_col)
        .select("doc_id", "epoch")
        .collect()
    )
    assert sorted(mixed_rows) == sorted(expected) and {
        epoch for _, epoch in expected
    } == {0, 1, 2}


def test_edge_case_rows_are_sampled_once_per_epoch(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS), "epoch"
    )
    config = MixtureConfig({"lang": {}, "source": {}}, share=2, max_epochs=2)
    mixed_rows = mix_sources(docs_df, config, F.length("text")).collect()
    # The first two rows are excluded because their leaf groups contain no tokens.
    assert Counter((*row[:5], row.epoch) for row in mixed_rows) == Counter(
        (*row, epoch) for row in EDGE_CASE_ROWS[2:] for epoch in (0, 1)
    )
    assert_conflicting_columns_preserved(mixed_rows)


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"lang": {"en": -1}})


def test_query_matches_target_domain_weights(spark, large_dir):
    tokens_by_domain = dict(
        queries.source_mixture(spark, large_dir)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    percentages = {
        domain: 100 * num_tokens / sum(tokens_by_domain.values())
        for domain, num_tokens in tokens_by_domain.items()
    }
    assert percentages == pytest.approx(queries.TARGET_WEIGHTS["domain"], abs=1)
