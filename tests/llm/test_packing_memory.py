import tracemalloc

import numpy as np
import pyarrow as pa

from hireloom.llm import corpus_index, packing
from hireloom.llm.bm25 import FREQUENCY_BITS, CorpusStatistics, ShardIndex
from hireloom.llm.packing import pack_documents, retrieval_order
from hireloom.llm.tokens import TokenEncoder
from hireloom.session import materialize
from tests.llm.corpus import create_documents_df, generate_text
from tests.running import get_physical_plan, sql_settings


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


class SequentialNeighbourIndex:
    """Stub index that ranks unused documents in ID order, starting at the query and wrapping around."""

    def neighbours(self, query_mask, unused_mask, depth):
        unused_ids = np.flatnonzero(unused_mask).astype(np.int32)
        for query_id in np.flatnonzero(query_mask).tolist():
            yield query_id, np.roll(unused_ids, -np.searchsorted(unused_ids, query_id))[
                :depth
            ].copy()


def test_neighbour_lists_are_not_held_in_memory():
    order, peak = measure_peak_memory(
        lambda: retrieval_order(
            SequentialNeighbourIndex(), np.ones(5000, int), window=1500
        )
    )
    assert order == list(range(5000))
    assert peak < 500 * 5000


def test_shard_indexing_avoids_per_word_memory_overhead():
    texts = pa.array([generate_text(seed, 1000, 50) for seed in range(1500)])
    corpus_stats = CorpusStatistics.of(np.ones(2**FREQUENCY_BITS), 1500, 1500 * 1000)
    index, peak = measure_peak_memory(
        lambda: ShardIndex(texts, corpus_stats, exact_sums=True)
    )
    assert peak < 3 * texts.nbytes
    assert (
        index.scores(1499)[-2:].tolist()
        == ShardIndex(texts[-2:], corpus_stats, exact_sums=True).scores(1).tolist()
    )


def test_search_task_uses_one_python_worker(spark, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(corpus_index, "materialize", record_plan_and_materialize)
    pack_documents(
        create_documents_df(
            spark, [(seed, generate_text(seed, 8, 50)) for seed in range(50)]
        ),
        TokenEncoder(),
        window=128,
    )
    assert (
        max(
            stage.count("MapInArrow")
            for plan in plans
            for stage in plan.split("Exchange")
        )
        == 1
    )


def test_shards_and_queries_are_split_into_size_bounded_rows(spark, monkeypatch):
    texts = [generate_text(seed, 4000, 200_000) for seed in range(120)]
    docs_df = create_documents_df(spark, list(enumerate(texts))).coalesce(1)
    corpus_stats = CorpusStatistics.of(
        np.arange(2**FREQUENCY_BITS) % 50, len(texts), 4000 * len(texts)
    )
    original_map_in_arrow = type(docs_df).mapInArrow
    all_docs_mask = np.ones(len(texts), bool)

    def validate_row_sizes(batches):
        for batch in batches:
            assert all(batch.slice(i, 1).nbytes < 200_000 for i in range(len(batch)))
            yield batch

    def map_with_size_checks(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batches: validate_row_sizes(func(validate_row_sizes(batches))),
            schema,
        )

    def index_partition(batches):
        return (
            ShardIndex(
                batch["text"], corpus_stats, batch["doc_id"].to_numpy(), exact_sums=True
            )
            for batch in batches
        )

    def get_neighbour_lists(index):
        return {
            query_id: neighbour_ids.tolist()
            for query_id, neighbour_ids in index.neighbours(
                all_docs_mask, all_docs_mask, 20
            )
        }

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_with_size_checks)
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = get_neighbour_lists(
            corpus_index.CorpusIndex(docs_df, index_partition, np.ones(len(texts)))
        )
    assert actual == get_neighbour_lists(
        ShardIndex(pa.array(texts), corpus_stats, exact_sums=True)
    )


def test_chunked_chain_encoding_yields_same_pieces_with_less_memory(monkeypatch):
    encoder = TokenEncoder()
    texts = [generate_text(seed, seed % 40, 50) for seed in range(1000)]
    docs_batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})

    def iter_piece_batches():
        return packing._split_into_pieces(
            (docs_batch.slice(start, 10) for start in range(0, len(docs_batch), 10)),
            encoder,
            7,
            2**32,
        )

    (unchunked_batch,) = iter_piece_batches()
    _, unchunked_peak = measure_peak_memory(lambda: sum(map(len, iter_piece_batches())))
    monkeypatch.setattr(packing, "CUTTING_BYTES", 10_000)
    _, chunked_peak = measure_peak_memory(lambda: sum(map(len, iter_piece_batches())))
    assert (
        pa.concat_batches(list(iter_piece_batches())) == unchunked_batch
        and chunked_peak < 0.25 * unchunked_peak
    )


def test_counting_tokens_does_not_materialize_token_ids():
    encoder = TokenEncoder()
    texts = pa.array(
        ["", *(generate_text(seed, 200, 50, "qzxjkv") for seed in range(200))]
    )
    encoder.encode(texts)
    (_, expected), encoding_peak = measure_peak_memory(lambda: encoder.encode(texts))
    (counts,), counting_peak = measure_peak_memory(lambda: encoder.count(texts))
    assert counts.tolist() == expected.tolist() and counting_peak < 0.6 * encoding_peak
