import json
import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hireloom.llm import packing, queries, tokens
from hireloom.llm.arrays import top_bits
from hireloom.llm.bm25 import (
    FREQUENCY_BITS,
    CorpusStatistics,
    Postings,
    ShardIndex,
    tokenize_terms,
)
from hireloom.llm.merge_ranks import MergeRanks
from hireloom.llm.packing import pack_documents, retrieval_order, assemble_sequences
from hireloom.llm.tokens import DEFAULT_TOKENIZER, TokenEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    " ",
    "\x85",
    "a",
    "the",
    "é",
    "ж",
    "日",
    "'s",
    "'",
    "1",
    ".",
    "<|endoftext|>",
]
FRAGMENTS += [",", "!", "×", "÷", "ß", "À", "\r", "\n\n"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}")


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder()


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def build_shard_index(texts):
    terms = tokenize_terms(pa.array(texts))
    doc_frequencies = np.bincount(
        top_bits(Postings.of(terms).term, FREQUENCY_BITS), minlength=2**FREQUENCY_BITS
    )
    return ShardIndex(
        pa.array(texts),
        CorpusStatistics.of(doc_frequencies, len(texts), len(terms.text)),
    )


def get_validated_sequence_lengths(pieces, window):
    """Return each sequence's length, asserting that it has no gaps and fits the context window."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and 0 < piece.length <= window - piece.offset
        )
        lengths[piece.sequence_id] += piece.length
    return lengths


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    ids, counts = encoder.encode(pa.array(texts))
    ids_by_text = [
        text_ids.tolist() for text_ids in np.split(ids, counts.cumsum()[:-1])
    ]
    assert ids_by_text == [encode_with_eos(tokenizer, text) for text in texts]


@pytest.mark.parametrize(
    "limit, value", [("SLOT_BITS", 1), ("MAX_REMEMBERED_BYTES", 100)]
)
def test_cache_collisions_and_evictions_do_not_change_token_ids(
    tokenizer, monkeypatch, limit, value
):
    monkeypatch.setattr(tokens, limit, value)
    encoder = TokenEncoder()
    for seed in range(6):
        text = f"{generate_text(seed, 40, 30)} samebeginning{seed}sameending"
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_with_eos(
            tokenizer, text
        )


def test_merge_ranks_match_tokenizer_for_all_supported_characters(tokenizer):
    ranks = MergeRanks.of(json.loads(tokenizer.to_str()))
    supported_characters = list(filter(ranks.covers, map(chr, range(0xD800))))
    assert (
        len(supported_characters) > 1000
        and not ranks.covers("a<|endoftext|>")
        and not ranks.covers("a" * 10_000)
    )
    for character in supported_characters:
        text = "a_b 1_2 !_? __ _  _'s\n_".replace("_", character)
        assert [*ranks.encode(text), 0] == encode_with_eos(tokenizer, text)


@pytest.mark.parametrize(
    "merges, usable",
    [
        (["a b", "b c", "ab c"], True),
        (["a b", "b c", "a bc"], False),
        (["b c", "a b", "a bc"], False),
    ],
)
def test_merge_ranks_reject_unreachable_tokens_and_out_of_order_ids(
    tokenizer, merges, usable
):
    vocabulary = {
        token: token_id
        for token, token_id in tokenizer.get_vocab().items()
        if len(token) == 1
    }
    model = {
        "type": "BPE",
        "vocab": vocabulary | {"ab": 256, "bc": 257, "abc": 258},
        "merges": merges,
    }
    assert (MergeRanks.of({"model": model, "added_tokens": []}) is not None) is usable


def test_cross_word_normalizer_falls_back_to_full_text_encoding(tokenizer, tmp_path):
    normalizer = {"type": "Replace", "pattern": {"String": "a b"}, "content": "c"}
    path = tmp_path / "tokenizer.json"
    path.write_text(
        json.dumps(json.loads(tokenizer.to_str()) | {"normalizer": normalizer})
    )
    assert TokenEncoder(str(path)).encode(pa.array(["a b d"]))[
        0
    ].tolist() == encode_with_eos(tokenizer, "c d")


def test_index_scores_match_bm25_formula():
    texts = [
        f"{generate_text(seed, seed % 7, 4, 'common')} {generate_text(seed, seed % 23, 300)}"
        for seed in range(80)
    ]
    bags = [Counter(text.split()) for text in texts]
    index = build_shard_index(texts)
    doc_frequencies = Counter(term for bag in bags for term in bag)
    avg_doc_length = np.mean([bag.total() for bag in bags])

    def score_term(term, bag):
        idf = math.log(
            1
            + (len(bags) - doc_frequencies[term] + 0.5) / (doc_frequencies[term] + 0.5)
        )
        return (
            idf
            * bag[term]
            * 2.2
            / (bag[term] + 1.2 * (0.25 + 0.75 * bag.total() / avg_doc_length))
        )

    for query_id in (0, 20, 45):
        expected = [
            sum(score_term(term, bag) for term in bags[query_id]) for bag in bags
        ]
        assert np.delete(index.scores(query_id), query_id) == pytest.approx(
            np.delete(expected, query_id), rel=1e-5
        )


def test_retrieval_order_fills_window_and_uses_overflow_document_as_next_seed():
    texts = ["red green blue", "one", "red cat", "red green", "two", "cat"]
    assert retrieval_order(
        build_shard_index(texts), np.array([4, 4, 4, 4, 4, 8]), window=10
    ) == [0, 3, 2, 5, 1, 4]


def test_adjacent_documents_in_sequence_share_topic(spark, encoder, tokenizer):
    topics = "apple river stone cloud music".split()
    texts = [generate_text(seed, 12, 10, topics[seed % 5]) for seed in range(300)]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    sequences = assemble_sequences(
        pack_documents(docs_df, encoder, window=128, shard_bytes=60_000)
    ).collect()
    assert (
        np.mean([a % 5 == b % 5 for row in sequences for a, b in pairwise(row.doc_ids)])
        > 0.9
    )
    token_ids = np.frombuffer(
        b"".join(row.ids for row in sorted(sequences)), "<u4"
    ).tolist()
    assert sorted(tokenizer.decode(token_ids).split("!")[:-1]) == sorted(texts)


def brute_force_scores(texts):
    """Return the pairwise BM25 score matrix, with one row per query text."""
    bags = [Counter(text.split()) for text in texts]
    term_counts = np.array(
        [[bag[term] for bag in bags] for term in sorted(set().union(*bags))]
    ).T
    doc_frequencies = (term_counts > 0).sum(axis=0)
    doc_lengths = term_counts.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(bags) - doc_frequencies + 0.5) / (doc_frequencies + 0.5))
    return (term_counts > 0) @ (
        idf
        * term_counts
        * 2.2
        / (term_counts + 1.2 * (0.25 + 0.75 * doc_lengths / doc_lengths.mean()))
    ).T


@pytest.mark.parametrize("depth", [8, 1024])
def test_selects_top_scoring_unused_neighbours_across_shards(
    spark, encoder, monkeypatch, depth
):
    monkeypatch.setattr(packing, "MAX_DEPTH", depth, raising=False)
    texts = [
        f"{generate_text(seed, 5, 4, 'common')} {generate_text(seed, 5 + seed % 23, 300)}"
        for seed in range(400)
    ]
    pieces = pack_documents(
        create_documents_df(spark, list(enumerate(texts))),
        encoder,
        window=128,
        shard_bytes=8000,
    ).collect()
    selections_by_chain = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.offset == 0:
            seed_id = piece.doc_id
        if piece.start == 0:
            selections_by_chain[piece.sequence_id >> 32].append((seed_id, piece.doc_id))

    # Chains are interleaved. Replay them, accepting a selection only if no unused document scores higher.
    scores = brute_force_scores(texts)
    unused_mask = np.ones(len(texts), bool)

    def is_best_candidate(seed_id, doc_id):
        return (
            doc_id == unused_mask.argmax()
            if seed_id == doc_id
            else scores[seed_id, doc_id] >= scores[seed_id, unused_mask].max() - 1e-3
        )

    while ready_chains := [
        selections
        for selections in selections_by_chain.values()
        if selections and is_best_candidate(*selections[0])
    ]:
        unused_mask[[selections.pop(0)[1] for selections in ready_chains]] = False
    assert len(selections_by_chain) >= 25 and np.count_nonzero(~unused_mask) == len(
        texts
    )


def test_edge_case_rows_round_trip_and_duplicates_are_spread_across_chains(
    spark, encoder, tokenizer
):
    rows = EDGE_CASE_ROWS + [(7, "one row repeated very often")] * 600
    pieces = pack_documents(
        with_conflicting_columns(create_documents_df(spark, rows), "start"),
        encoder,
        64,
        shard_bytes=40_000,
    ).collect()
    reconstructed = []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens))
        assert len(reconstructed[-1]) - 2 == piece.start
        reconstructed[-1] += tuple(np.frombuffer(piece.ids, "<u4").tolist())
    expected = [
        (row[0], len(ids := encode_with_eos(tokenizer, row[1])), *ids) for row in rows
    ]
    assert Counter(reconstructed) == Counter(
        expected
    ) and get_validated_sequence_lengths(pieces, 64)
    assert (
        max(
            Counter(
                piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 7
            ).values()
        )
        < 150
    )


def test_neighbour_lists_are_never_collected_all_at_once(spark, encoder, monkeypatch):
    docs_df = create_documents_df(
        spark, [(seed, generate_text(seed, 8, 50)) for seed in range(200)]
    )
    original_to_arrow = type(docs_df).toArrow
    collected_bytes = [0]

    def record_collected_bytes(df):
        collected_bytes.append((table := original_to_arrow(df)).nbytes)
        return table

    monkeypatch.setattr(type(docs_df), "toArrow", record_collected_bytes)
    assert {
        piece.doc_id for piece in pack_documents(docs_df, encoder, window=128).collect()
    } == set(range(200))
    assert max(collected_bytes) <= 32 * 200


def test_texts_without_terms_are_packed(spark, encoder):
    pieces = pack_documents(
        create_documents_df(spark, [(1, None), (2, "")]), encoder
    ).collect()
    assert [(piece.doc_id, piece.ids, piece.offset) for piece in pieces] == [
        (1, bytes(4), 0),
        (2, bytes(4), 1),
    ]


def test_query_packs_every_token_once_with_little_padding(spark, small_dir, tokenizer):
    pieces = queries.packed_pieces(spark, small_dir).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    for document in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = np.array(encode_with_eos(tokenizer, document["text"]), "<u4")
        token_offset = 0
        for piece in pieces_by_doc.pop(document["doc_id"]):
            assert (piece.start, piece.doc_tokens) == (token_offset, len(ids))
            token_offset += piece.length
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start : token_offset].tobytes()
            )
        assert token_offset == len(ids)
    lengths = get_validated_sequence_lengths(pieces, 1024)
    assert not pieces_by_doc and lengths.total() > 0.99 * 1024 * len(lengths)
