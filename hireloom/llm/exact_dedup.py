"""Exact deduplication by distributed most-significant-digit radix partitioning.

Texts are first grouped by length. Each pass splits every group by the next bytes of its texts, and a group
is resolved once it has one member or no bytes remain. Texts are compared byte for byte, so hash collisions
cannot cause false matches.

Most texts are known to be unique after the first pass, which shuffles only their prefixes. The digit width
then grows 16x per pass, so 1 MB duplicates take five passes. Groups are only counted, using partial
aggregation, so there is no limit on group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.llm.documents import join_stored, filter_kept_rows, lower_ascii, row_key
from hireloom.operators.frames import union_all
from hireloom.operators.joins import lookup_join
from hireloom.session import materialize

FIRST_DIGIT_BYTES = 64
DIGIT_GROWTH = 16

_RADIX_KEY = ["group", "digit"]


def find_duplicates(
    docs: DataFrame, first_digit_bytes: int = FIRST_DIGIT_BYTES
) -> DataFrame:
    """Return every row of ``docs`` with ``text`` dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. Exactly
    one row per group is kept, even among identical rows: the one with the largest ``doc_id``, with
    nulls ordered lowest. Existing columns with the same names as the output columns are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    digit_bytes = first_digit_bytes
    keyed_df = docs.drop("keep_id", "group_size", "kept").select(
        F.struct("*").dropFields("text").alias("row"),
        "doc_id",
        F.octet_length(text).cast("bigint").alias("group"),
        F.substring(
            _normalise_text(F.substring(text, 1, digit_bytes)), 1, digit_bytes
        ).alias("digit"),
        text.alias("text"),
    )
    shared_digits_df = _find_shared_digits(keyed_df)
    resolved_dfs = [
        _label_unique_rows(
            join_stored(keyed_df, shared_digits_df, _RADIX_KEY, "left_anti", "doc_id")
        )
    ]
    unresolved_df = materialize(
        join_stored(keyed_df, shared_digits_df, _RADIX_KEY, "inner", "doc_id").select(
            "row",
            "doc_id",
            F.monotonically_increasing_id().alias("serial"),
            F.col("subgroup").alias("group"),
            F.substr(_normalise_text(F.col("text")), F.lit(digit_bytes + 1)).alias(
                "rest"
            ),
        )
    )
    while not unresolved_df.isEmpty():
        digit_bytes *= DIGIT_GROWTH
        keyed_df = _split_groups(unresolved_df, digit_bytes)
        resolved_dfs += [
            _label_unique_rows(keyed_df.where(F.col("group").isNull())),
            _label_duplicate_rows(keyed_df.where("ended")),
        ]
        unresolved_df = keyed_df.where(~F.col("ended")).drop(
            "group_size", "keeper", "ended"
        )
    return union_all(resolved_dfs)


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_duplicates`` keeps, with all their original columns."""
    return filter_kept_rows(
        docs, find_duplicates(docs.select("doc_id", "text", row_key().alias("key")))
    )


def _normalise_text(text: Column) -> Column:
    return lower_ascii(text).cast("binary")


def _find_shared_digits(df: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Find the digits shared by multiple rows of a group and assign each a new ``subgroup`` ID."""
    counts_df = df.groupBy(*_RADIX_KEY).agg(
        F.count("*").alias("group_size"), *agg_exprs
    )
    return materialize(
        counts_df.where("group_size > 1").withColumn(
            "subgroup", F.monotonically_increasing_id()
        )
    )


def _split_groups(df: DataFrame, digit_bytes: int) -> DataFrame:
    """Split each group by the next ``digit_bytes`` bytes. Unique rows get null ``group`` and ``ended`` values."""
    digit_bytes = min(digit_bytes, 2**30)
    df = df.withColumns(
        {
            "digit": F.substring("rest", 1, digit_bytes),
            "rest": F.substr("rest", F.lit(digit_bytes + 1)),
        }
    )
    shared_digits_df = _find_shared_digits(
        df, F.max(F.struct("doc_id", "serial")).alias("keeper")
    )
    suffix = F.when(F.col("subgroup").isNotNull(), F.col("rest"))
    joined_df = lookup_join(
        df, shared_digits_df, _RADIX_KEY, "left", spread_by="serial"
    )
    joined_df = joined_df.withColumns(
        {"group": F.col("subgroup"), "rest": suffix, "ended": F.length(suffix) == 0}
    )
    return materialize(joined_df.drop("digit", "subgroup"))


def _label_unique_rows(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "row.*", "doc_id AS keep_id", "1L AS group_size", "true AS kept"
    )


def _label_duplicate_rows(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "row.*",
        "keeper.doc_id AS keep_id",
        "group_size",
        "serial = keeper.serial AS kept",
    )
