"""Vectorized tokenization of text batches into 64-bit word hashes, without a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hireloom.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    mix64,
    segment_ids,
    concat_ranges,
)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def to_padded_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``get_bytes_and_offsets``, but pad each text with one leading and eight trailing spaces.

    The padding prevents reads from overrunning into the next text.
    """
    prefix, suffix, separator = (
        pa.scalar(b" " * size, pa.large_binary()) for size in (1, 8, 0)
    )
    return get_bytes_and_offsets(
        pc.binary_join_element_wise(
            prefix, texts.cast(pa.large_binary()), suffix, separator
        )
    )


def sliding_int_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a strided view of the integers starting at each byte offset of ``data``."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 32) | (data - 9 < 5)


def is_space_or_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that encode ASCII non-alphanumerics, Latin-1 symbols or general punctuation."""
    mask = (data < 128) & ((data | 32) - 97 >= 26) & (data - 48 >= 10)
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    mask[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = True
    return mask


class Words:
    """The separator-delimited words of non-null ``texts``, in order.

    ``text`` holds each word's text index, ``lengths`` its length in bytes, and ``counts`` the word count per text.
    """

    def __init__(self, texts: pa.Array, is_separator=is_space):
        data, offsets = to_padded_bytes(texts)
        separator_mask = is_separator(data)
        boundaries = np.flatnonzero(separator_mask[1:] != separator_mask[:-1])
        self._starts = boundaries[::2] + 1
        self._eights = sliding_int_view(data, "<u8")
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.counts = np.diff(np.searchsorted(self._starts, offsets))
        self.text = segment_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed over all its bytes."""
        hashes = (
            mix64(self._read(self._starts, self.lengths))
            + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(self.lengths > 8)
        num_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, num_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
        chunks = self._read(
            self._starts[word_indices] + chunk_offsets,
            self.lengths[word_indices] - chunk_offsets,
        )
        np.add.at(
            hashes, word_indices, mix64(mix64(chunks) + chunk_offsets.view(np.uint64))
        )
        return hashes

    def beginnings(self, size: int) -> np.ndarray:
        """Hash each word's prefix of up to ``size`` bytes. ``size`` must be at most 7."""
        return mix64(
            self._read(self._starts, np.minimum(self.lengths, size))
            | np.uint64(size << 56)
        )

    def endings(self, size: int) -> np.ndarray:
        """Hash each word's suffix of up to ``size`` bytes. ``size`` must be at most 8."""
        suffix_lengths = np.minimum(self.lengths, size)
        return mix64(
            self._read(self._starts + self.lengths - suffix_lengths, suffix_lengths)
        )

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and starting word index of each n-gram of ``size`` words within a single text."""
        count = max(len(self.text) - size + 1, 0)
        ngram_hashes = self.hashes[:count]
        for offset in range(1, size):
            ngram_hashes = (
                ngram_hashes * GOLDEN_RATIO_64 + self.hashes[offset : offset + count]
            )
        start_indices = np.flatnonzero(self.text[:count] == self.text[size - 1 :])
        return mix64(ngram_hashes[start_indices]), start_indices

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
