"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that the operators use for their own intermediate columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row key group digit rest serial node component buckets label rank draw path identity tokens shard rare a.b".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, num_words: int, vocabulary: int = 5000, prefix: str = "w"
) -> str:
    rng = random.Random(seed)
    return " ".join(f"{prefix}{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Return ``text`` with the words at ``positions`` replaced."""
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "src0", None),
    (2, "", None, None, 0),
    (3, " \t\n\x0b\x0c\r", "en", "src1", 6),
    (4, "12 + 34 = 46", "de", "src1", 12),
    (5, "Ünïcode\xa0stays İ ß 日本語 \U0001f600 \x00 <|endoftext|>", "de", None, 37),
    (None, "a text without an id " + generate_text(1, 60), "en", "src11", None),
    (None, "another text without an id " + generate_text(2, 60), None, "src11", None),
    (6, "the same row twice " + generate_text(3, 60), "en", "src2", 1),
    (6, "the same row twice " + generate_text(3, 60), "en", "src2", 1),
    (6, "the same id on another text " + generate_text(4, 60), "en", "src2", 1),
    (-(2**63), LONG_TEXT, "en", "src15", len(LONG_TEXT)),
    (2**63 - 1, "x" * 20_000, "en", "src18", 20_000),
]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame, padding missing trailing columns with nulls."""
    return spark.createDataFrame(
        [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    return df.selectExpr(
        "*",
        *[
            f"'mine' AS `{name}`"
            for name in (*CONFLICTING_COLUMN_NAMES, *output_columns)
        ],
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )
    assert len(set(rows[0].__fields__)) == len(rows[0])


def count_shingles(text: str | None, size: int = 5) -> Counter:
    tokens = words(lowercase_ascii(text))
    return Counter(
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection / (left.total() + right.total() - intersection)


def brute_force_near_duplicate_clusters(texts: list[str | None]) -> list[int]:
    """Cluster texts by comparing all pairs, and label each with the highest index in its cluster."""
    shingle_counts, labels = [count_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if (
            labels[i] != labels[j]
            and weighted_jaccard(shingle_counts[i], shingle_counts[j]) >= 0.8
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [high if label == low else label for label in labels]
    return labels
