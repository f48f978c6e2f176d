from collections import Counter, defaultdict

import duckdb

from hireloom import plain_sql
from hireloom.llm import queries
from hireloom.llm.exact_dedup import drop_duplicates, find_duplicates
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    lowercase_ascii,
    with_conflicting_columns,
)


def expected_dedup_results(rows):
    ids_by_text = defaultdict(list)
    results = Counter()
    for doc_id, text, *_ in rows:
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        results.update(
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        )
    return results


def count_dedup_results(rows):
    return Counter((row.doc_id, row.keep_id, row.group_size, row.kept) for row in rows)


def test_edge_case_rows_match_reference_grouping(spark):
    rows = EDGE_CASE_ROWS + [
        (10, LONG_TEXT.upper()),
        (11, LONG_TEXT[:-1] + "!"),
        (12, "É" * 40 + "A"),
        (13, "É" * 40 + "a"),
        (14, "é" * 40 + "a"),
        (None, ""),
    ]
    result_rows = find_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows), "kept", "keep_id")
    ).collect()
    assert count_dedup_results(result_rows) == expected_dedup_results(rows)
    assert_conflicting_columns_preserved(result_rows)


def test_single_byte_difference_separates_text_from_skewed_group(spark, as_if_large):
    variants = [
        (position, "a" * position + "b" + "a" * (39 - position))
        for position in range(40)
    ]
    rows = variants + [(100 + i, "aA"[i % 2] * 40) for i in range(200)]
    assert count_dedup_results(
        find_duplicates(create_documents_df(spark, rows), first_digit_bytes=2).collect()
    ) == expected_dedup_results(rows)


def test_drop_duplicates_keeps_one_complete_row_per_text(spark):
    rows = [(1, "One", "en"), (2, "oNE", "de"), (2, "two"), (3, "same"), (3, "same")]
    rows += [(None, "x"), (None, "X"), (4, None)]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "kept")
    deduplicated_df = drop_duplicates(docs_df)
    result_rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, lowercase_ascii(row.text), row.lang) for row in result_rows
    ) == Counter(
        [
            (2, "one", "de"),
            (2, "two", None),
            (3, "same", None),
            (None, "x", None),
            (4, "", None),
        ]
    )
    assert_conflicting_columns_preserved(result_rows)


def test_query_matches_plain_sql(spark, medium_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(plain_sql.statement("exact_duplicates"))
    actual_df = queries.exact_duplicates(spark, medium_dir)
    assert actual_df.columns == expected.columns
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())
