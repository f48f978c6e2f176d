"""Encode text as token IDs using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from hireloom.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    top_bits,
)
from hireloom.llm.batches import apply_arrow_udf
from hireloom.llm.documents import text_or_empty
from hireloom.llm.merge_ranks import MergeRanks
from hireloom.llm.words import LOW_BYTE_MASKS, sliding_int_view

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODING_BATCH_BYTES = 4 * 1024 * 1024
MAX_REMEMBERED_BYTES = 10 * 1024 * 1024
SLOT_BITS = 22
WORDS_PER_CALL = 256

_ATOMIC_TOKEN = re.compile(r"[\w<>|/\[\]-]+", re.ASCII)


class TokenEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    The tokenizer file is read at construction and serialised with the encoder; by default it is loaded
    from TOKENIZER_DIR. A byte-level tokenizer never merges a word with a following space, line feed,
    comma or full stop. For these tokenizers each task caches encoded words, which produces identical
    IDs several times faster.
    """

    def __init__(self, path: str | None = None, end_id: int = 0):
        self.end_id = end_id
        self._definition = Path(
            path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
        ).read_text("utf-8")
        config = json.loads(self._definition)
        self._by_words = _preserves_word_boundaries(config)
        self._ranks = MergeRanks.of(config) if self._by_words else None
        self._known: _WordCache | None = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and the token count per text. ``texts`` must not contain nulls."""
        ids, counts = (
            self._encode_by_words(texts)
            if self._by_words
            else self._encode_whole(texts)
        )
        return np.insert(ids, np.cumsum(counts), self.end_id), counts + 1

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        *_, counts = (
            self._locate_words(texts) if self._by_words else self._encode_whole(texts)
        )
        return [counts + 1]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by ID. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes

    def _ids_of(self, text: str) -> list[int]:
        if self._ranks and self._ranks.covers(text):
            return self._ranks.encode(text)
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [self._ids_of(text) for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(encoded), "<u4"), np.fromiter(
            map(len, encoded), np.int64
        )

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        starts, sizes, counts = self._locate_words(texts)
        return self._known.ids[concat_ranges(starts, sizes)], counts

    def _locate_words(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's offset and length in the cached token IDs, plus the token count per text."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = _token_boundary_mask(data)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        starts, sizes = (
            values[words.indices.to_numpy()]
            for values in self._id_ranges(words.dictionary)
        )
        return (
            starts,
            sizes,
            np.diff(sizes_to_offsets(sizes)[np.searchsorted(boundaries, text_offsets)]),
        )

    def _id_ranges(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the cache offsets and token counts of distinct ``words``, encoding any cache misses."""
        if self._known is None or self._known.words.nbytes > MAX_REMEMBERED_BYTES:
            self._known = _WordCache()
        cache = self._known
        indices = cache.find(words)
        misses = np.flatnonzero(indices < 0)
        new_words = words.take(misses)
        indices[misses] = cache.add(new_words, *self._encode_words(new_words))
        pa.default_memory_pool().release_unused()
        starts = cache.id_offsets[indices]
        return starts, cache.id_offsets[indices + 1] - starts

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``words`` in concatenated chunks, recovering each word's end offset from token byte lengths."""
        data, offsets = get_bytes_and_offsets(words)
        is_chunk_boundary = ~_token_boundary_mask(data)[offsets]
        is_chunk_boundary[::WORDS_PER_CALL] = True
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[is_chunk_boundary]).cast(pa.string())
        )
        return ids, np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets[1:]
        )


class _WordCache:
    """Direct-mapped cache from words to token IDs, with constant-time lookup.

    Each word hashes to one slot, which holds its most recent entry. Lookups compare the bytes, so a
    collision only causes a word to be re-encoded. Unused slots point to the empty word.
    """

    def __init__(self):
        self.words = pa.array([b""])
        self.ids = np.zeros(0, "<u4")
        self.id_offsets = np.zeros(2, np.int64)
        self._slots = np.zeros(2**SLOT_BITS, np.int32)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1 on a miss."""
        indices = self._slots[_hash_words(words)]
        return np.where(
            pc.equal(self.words.take(indices), words).to_numpy(zero_copy_only=False),
            indices,
            -1,
        )

    def add(
        self, words: pa.Array, ids: np.ndarray, end_offsets: np.ndarray
    ) -> np.ndarray:
        """Add ``words`` to the cache and return their indices."""
        indices = len(self.words) + np.arange(len(words))
        self._slots[_hash_words(words)] = indices
        self.words = pa.concat_arrays([self.words, words])
        self.id_offsets = np.append(self.id_offsets, len(self.ids) + end_offsets)
        self.ids = np.append(self.ids, ids)
        return indices


def token_count(encoder: TokenEncoder) -> Column:
    """Count the tokens in the ``text`` column, including the end token. Null is treated as empty and counts as 1."""
    return apply_arrow_udf(
        encoder.count, "tokens bigint", text_or_empty(), size=ENCODING_BATCH_BYTES
    )["tokens"]


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash the first and last eight bytes of each word to a cache slot."""
    data, offsets = get_bytes_and_offsets(words)
    windows = sliding_int_view(np.pad(data, (0, 8)), "<u8")
    n_bytes = np.minimum(np.diff(offsets), 8)
    prefix, suffix = (
        windows[starts] & LOW_BYTE_MASKS[n_bytes]
        for starts in (offsets[:-1], offsets[1:] - n_bytes)
    )
    return top_bits(mix64(mix64(prefix) + suffix), SLOT_BITS)


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token boundaries over all byte offsets, including the end offset.

    A boundary is a space or line feed after a character from '!' to '~' or U+C0 to U+7FF, or a comma or
    full stop after a letter from A to Z or U+C0 to U+FF.
    """
    prev = data[:-1]
    curr = data[1:]
    mask = np.zeros(len(data) + 1, bool)
    after_visible = prev - 0x21 <= 0x7E - 0x21
    after_visible[1:] |= prev[:-1] - 0xC3 <= 0xDF - 0xC3
    after_letter = (prev | 0x20) - ord("a") < 26
    # Exclude the multiplication and division signs, which fall within the accented letter range.
    after_letter[1:] |= (prev[:-1] == 0xC3) & (prev[1:] != 0x97) & (prev[1:] != 0xB7)
    is_space = (curr == ord(" ")) | (curr == ord("\n"))
    is_punct = (curr == ord(",")) | (curr == ord("."))
    mask[1:-1] = after_visible & is_space | after_letter & is_punct
    return mask


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            config.get(step) for step in ("normalizer", "truncation", "padding")
        )
        and not any(
            config["model"].get(affix)
            for affix in ("end_of_word_suffix", "continuing_subword_prefix")
        )
        and all(
            _ATOMIC_TOKEN.fullmatch(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )
