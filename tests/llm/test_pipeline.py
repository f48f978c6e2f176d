import pyarrow.parquet as pq
import pytest
from hireloom.llm import queries
from hireloom.session import materialize
from tests.llm.corpus import create_documents_df
from tests.running import run_selected_checks

QUERIES = {
    "exact_duplicates": queries.exact_duplicates,
    "language_model_scores": queries.language_model_scores,
    "page_texts": queries.page_texts,
    "document_languages": queries.document_languages,
    "toxicity_scores": queries.toxicity_scores,
    "packed_pieces": queries.packed_pieces,
    "source_mixture": queries.source_mixture,
    "quality_verdicts": queries.quality_verdicts,
}


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty_texts")
    for table in ("documents", "pages", "labels"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{table}.parquet")[:0],
            data_dir / f"{table}.parquet",
        )
    return run_selected_checks(
        request, lambda name: QUERIES[name](spark, str(data_dir)).collect()
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(name, on_empty_tables):
    assert on_empty_tables[name].result() == []
