"""A tiktoken fast path for byte-level BPE tokenizers, used only when the token ids are guaranteed to match.

``tokenizers`` merges adjacent tokens in merge-list order. ``tiktoken`` merges the pair whose concatenated bytes
have the lowest id, and is several times faster. They are equivalent if ids increase along the merge list and every
token encodes to itself: two adjacent tokens that concatenate to a token must then be that token's merge pair.
"""

from __future__ import annotations

import re
from functools import cached_property
from itertools import pairwise

from tiktoken import Encoding
from tokenizers.models import BPE

# The pre-tokenization regex that a byte-level tokenizer applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that the vocabulary maps to U+0100 onwards. All other bytes map to their own code point.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
# Latin, Greek, Cyrillic and punctuation, whose character classes don't depend on a library's Unicode version.
STABLE_UNICODE_RANGES = r"\u0000-\u04ff\u2000-\u205f"
# Cap the input length, because merging by rank can be quadratic in word length.
MAX_CHARACTERS = 8192


class MergeRanks:
    def __init__(self, ranks: dict[bytes, int], added_tokens: list[str]):
        self._ranks = ranks
        self._uncertain = re.compile(f"[^{STABLE_UNICODE_RANGES}]")
        self._added_tokens = added_tokens

    @classmethod
    def of(cls, definition: dict) -> MergeRanks | None:
        """Build ranks from a byte-level tokenizer's ``definition``, or return None if the token ids could differ."""
        model = definition["model"]
        if model.get("type") != "BPE" or model.get("dropout"):
            return None
        vocabulary = model["vocab"]
        pairs = [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        ]
        merged = [left + right for left, right in pairs]
        bpe = BPE(vocabulary, pairs)
        byte_decoder = dict(enumerate(UNPRINTABLE_BYTES, 0x100))
        alphabet = [
            chr(code)
            for code in (*range(0x100), *byte_decoder)
            if code not in UNPRINTABLE_BYTES
        ]
        is_equivalent = (
            all(token in vocabulary for token in alphabet)
            and all(
                vocabulary[earlier] < vocabulary[later]
                for earlier, later in pairwise(merged)
            )
            and all(len(bpe.tokenize(token)) == 1 for token in merged)
        )
        if not is_equivalent:
            return None
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): vocabulary[token]
            for token in alphabet + merged
        }
        return cls(ranks, [token["content"] for token in definition["added_tokens"]])

    def covers(self, text: str) -> bool:
        """Return whether ``encode`` is guaranteed to match the original tokenizer on this text."""
        return not (
            len(text) > MAX_CHARACTERS
            or self._uncertain.search(text)
            or any(token in text for token in self._added_tokens)
        )

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode_ordinary(text)

    @cached_property
    def _encoding(self) -> Encoding:
        return Encoding(
            "merge ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
