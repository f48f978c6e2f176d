import numpy as np
import pyarrow as pa
import pytest

from hireloom.llm import corpus_index
from hireloom.llm.bm25 import FREQUENCY_BITS, CorpusStatistics, ShardIndex
from tests.llm.corpus import generate_text

TEXTS = [generate_text(seed, 300, 2000) for seed in range(400)]


def build_shard_index(texts, mean_terms=300, exact_sums=True):
    corpus_stats = CorpusStatistics.of(
        np.arange(2**FREQUENCY_BITS) % 50, len(texts), mean_terms * len(texts)
    )
    return ShardIndex(pa.array(texts), corpus_stats, exact_sums=exact_sums)


def test_serialized_shard_uses_about_four_bytes_per_posting():
    num_postings = sum(len(set(text.split())) for text in TEXTS)
    assert (
        sum(
            batch.nbytes
            for batch in corpus_index._serialize_shards([build_shard_index(TEXTS)])
        )
        < 4.5 * num_postings
    )


@pytest.mark.parametrize(
    "mean_terms, exact_sums", [(300, True), (3, True), (300, False)]
)
def test_shard_serialization_round_trip_is_lossless(mean_terms, exact_sums):
    shards = [
        build_shard_index(texts, mean_terms, exact_sums)
        for texts in (TEXTS[:3], TEXTS, [""], ["same"] * 256)
    ]
    for shard, deserialized in zip(
        shards,
        corpus_index._deserialize_shards(corpus_index._serialize_shards(shards)),
        strict=True,
    ):
        for expected, actual in zip(shard.arrays(), deserialized.arrays(), strict=True):
            np.testing.assert_array_equal(actual, expected, strict=True)
