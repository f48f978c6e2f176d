"""NumPy building blocks for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

MAX_BUFFERED_KEYS = 4_000_000


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Each hash's cell in a table of ``2 ** bits``."""
    return (hashes >> (64 - bits)).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, joined."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings or binaries, and the offsets of its values in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The runs of ``values`` between ``offsets``, each as one binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    """Consecutive runs of ``values``, each as one list."""
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def count_keys(keys: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct keys and their counts, in as many instalments as it takes to keep memory bounded."""
    held, size = [], 0
    for more in keys:
        held.append(more)
        size += len(more)
        if size >= MAX_BUFFERED_KEYS:
            joined, held, size = np.concatenate(held), [], 0
            yield np.unique(joined, return_counts=True)
    if size:
        yield np.unique(np.concatenate(held), return_counts=True)


class HashIndex:
    """Finds 64-bit hashes in a fixed list. Their top bits say where to look, so few need a second probe."""

    def __init__(self, hashes: np.ndarray):
        order = np.argsort(hashes)
        self._bits = len(hashes).bit_length() + 2
        self._first = np.searchsorted(
            top_bits(hashes[order], self._bits), np.arange(2**self._bits)
        ).astype(np.int32)
        self._sorted = np.append(hashes[order], np.uint64(2**64 - 1))
        self._positions = np.append(order, -1).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash in the list, or -1."""
        at = self._first[top_bits(hashes, self._bits)].astype(np.int64)
        early = np.flatnonzero(self._sorted[at] < hashes)
        while len(early):
            at[early] += 1
            early = early[self._sorted[at[early]] < hashes[early]]
        return np.where(self._sorted[at] == hashes, self._positions[at], -1)
