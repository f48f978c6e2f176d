"""MinHash signatures for bags of word shingles. A slot's collision probability is the weighted Jaccard similarity.

Implements BagMinHash (Ertl, "BagMinHash: minwise hashing algorithm for weighted sets", 2018). Conceptually, each
unit of a shingle's count generates points at rate 1, each in a random slot, and each slot keeps the minimum arrival
time. Two bags match in a slot if and only if its earliest point came from a unit that they share.

Units are not simulated individually. A shingle has one Poisson process for each count interval (0, 1], (1, 2],
(2, 4], (4, 8], ... that it reaches, and a point is assigned to a unit by random bisection of its interval. A process
stops once its time exceeds every slot minimum of its bag, usually after one or two points.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hireloom.llm.arrays import GOLDEN_RATIO_64, mix64, segment_ids, concat_ranges
from hireloom.llm.words import Words

# Sort keys store the shingle hash in this many low bits, and the text's index within the batch in the high bits.
SHINGLE_BITS = 52


class ShingleBags(NamedTuple):
    """Distinct shingles and their counts for each text in a batch, sorted by text index."""

    text: np.ndarray
    shingle: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleBags:
        """Shingle the ASCII-lowercased texts. A text that is too short, or even empty, becomes a single shingle."""
        words = Words(pc.ascii_lower(texts))
        shingles, starts = words.ngrams(shingle_words)
        is_short = words.counts < shingle_words
        word_idx = np.flatnonzero(is_short[words.text])
        text_hashes = np.zeros(len(texts), np.uint64)
        np.add.at(
            text_hashes,
            words.text[word_idx],
            mix64(
                words.hashes[word_idx]
                + concat_ranges(1, words.counts[is_short]).view(np.uint64)
            ),
        )

        text_idx = np.concatenate([words.text[starts], np.flatnonzero(is_short)])
        hashes = (
            np.concatenate([shingles, text_hashes[is_short]]) >> (64 - SHINGLE_BITS)
        ).view(np.int64)
        keys, counts = np.unique(text_idx << SHINGLE_BITS | hashes, return_counts=True)
        return cls(keys >> SHINGLE_BITS, keys & (2**SHINGLE_BITS - 1), counts)

    @property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.text, self.count).astype(np.int64)

    def units(self) -> np.ndarray:
        """Return a distinct hash per shingle occurrence, so that set overlap between texts equals multiset overlap."""
        shingles = np.repeat(mix64(self.shingle.view(np.uint64)), self.count)
        return shingles + concat_ranges(0, self.count).view(np.uint64)


def similarities(left: ShingleBags, right: ShingleBags) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity between texts at the same index in ``left`` and ``right``."""
    text_idx = np.concatenate([segment_ids(left.sizes), segment_ids(right.sizes)])
    hashes = (
        mix64(np.concatenate([left.units(), right.units()])) >> (64 - SHINGLE_BITS)
    ).view(np.int64)
    keys = np.sort(text_idx << SHINGLE_BITS | hashes)
    intersection = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> SHINGLE_BITS, minlength=len(left.sizes)
    )
    return intersection / (left.sizes + right.sizes - intersection)


def minhash_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute each text's signature: the minimum arrival time in each of ``num_slots`` slots."""
    num_levels = np.frexp(bags.count - 1)[1] + 1
    shingle_idx = segment_ids(num_levels)
    level = concat_ranges(0, num_levels)
    rate = 1 << np.maximum(level - 1, 0)
    num_units = bags.count[shingle_idx] - np.where(level, rate, 0)
    text_idx, seed = bags.text[shingle_idx], mix64(
        (bags.shingle[shingle_idx] | level << SHINGLE_BITS).view(np.uint64)
    )

    signatures = np.full((bags.text[-1] + 1, num_slots), np.inf)
    elapsed, num_drawn = np.zeros(len(seed)), 0
    while len(seed):
        # Sample more points per iteration as fewer processes remain active.
        counters = np.arange(num_drawn, num_drawn + 1 + num_drawn // 2, dtype=np.uint64)
        random_bits = mix64(seed + (counters * GOLDEN_RATIO_64)[:, None])
        times = (
            elapsed
            - np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32).cumsum(axis=0)
            / rate
        )
        slot = (
            (random_bits & np.uint64(2**32 - 1)) * np.uint64(num_slots) >> 32
        ).view(np.int64)
        elapsed, num_drawn = times[-1].copy(), num_drawn + len(counters)

        # Each extra random bit bisects a point's interval. Reject points that fall above the shingle's count.
        partial = np.flatnonzero(num_units < rate)
        unit = mix64(random_bits[:, partial]).view(np.int64) & (rate[partial] - 1)
        times[:, partial] = np.where(
            unit < num_units[partial], times[:, partial], np.inf
        )
        np.minimum.at(
            signatures.ravel(), (text_idx * num_slots + slot).ravel(), times.ravel()
        )

        active = np.flatnonzero(elapsed < signatures.max(axis=1)[text_idx])
        text_idx, seed, rate, num_units, elapsed = (
            values[active] for values in (text_idx, seed, rate, num_units, elapsed)
        )
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Round to float32 first, as a logarithm's last digit varies across CPUs."""
    slots = (
        signatures.astype(np.float32).view(np.uint32)
        + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return (
        mix64(slots).reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
    )
