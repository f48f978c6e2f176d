"""Column expressions and joins for document tables, which are wide and expensive to shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.operators.joins import lookup_join
from hireloom.operators.ranking import top_k
from hireloom.operators.sizes import broadcast_threshold, estimated_bytes
from hireloom.session import materialize

# Broadcast lookup tables up to this on-disk size to avoid shuffling the document text.
MAX_BROADCAST_SETTING = "spark.hireloom.maxSideTableBytes"
DEFAULT_MAX_BROADCAST_BYTES = 8 * 1024 * 1024


def text_or_empty(column: str = "text") -> Column:
    """Return the text column, converting nulls to empty strings and malformed UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, letters.upper(), letters)
    )


def row_key() -> Column:
    """Return a key that identifies a document even if ``doc_id`` is null or not unique. Only duplicate rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("version"))


def join_stored(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, salt_col: str
) -> DataFrame:
    """Join a wide ``df`` to a materialized ``lookup_df`` that has one row per join key.

    ``lookup_df`` is broadcast if its files are small enough. Otherwise both sides are shuffled, with
    hot keys salted by ``salt_col``.
    """
    if _is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return lookup_join(df, lookup_df, on, how, spread_by=salt_col)


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str, salt_col: str
) -> DataFrame:
    """Like ``join_stored``, for an aggregate of a stored table. The aggregate is materialized unless that table is small."""
    return join_stored(
        df,
        summary_df if _is_broadcastable(summary_df) else materialize(summary_df),
        on,
        how,
        salt_col,
    )


def filter_kept_rows(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``flags_df``, which holds a ``key`` (see ``row_key``) and a ``kept`` flag for each row.

    Only keys with a dropped row are joined. If one of a set of duplicate rows is kept, a single copy is returned.
    """
    key_flags_df = flags_df.groupBy("key").agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    affected_keys_df = materialize(
        key_flags_df.where(~F.col("all_stay")).drop("all_stay")
    )
    keyed_df = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    result_df = join_stored(
        keyed_df, affected_keys_df.select("key"), ["key"], "left_anti", "key"
    )
    duplicate_keys_df = affected_keys_df.where("one_stays").select("key")
    if not duplicate_keys_df.isEmpty():
        duplicates_df = join_stored(
            keyed_df, duplicate_keys_df, ["key"], "left_semi", "key"
        )
        result_df = result_df.union(
            top_k(
                duplicates_df, ["key"], [F.col("row").cast("string")], 1, "rank"
            ).drop("rank")
        )
    return result_df.select("row.*")


def sample_per_label(
    df: DataFrame, sample_size: int, id_cols: Sequence[str]
) -> DataFrame:
    """Sample at most ``sample_size`` rows per non-null ``label``, selected by a hash of ``id_cols``.

    Adds each row's ``rank`` within its label's sample and the label's row count as ``population``. Rows are
    prefiltered before ranking, so that little more than the sample is shuffled.
    """
    labelled_df = df.where(F.col("label").isNotNull())
    label_counts_df = materialize(
        labelled_df.groupBy("label").agg(F.count("*").alias("population"))
    )
    hashed_df = labelled_df.withColumn("draw", F.xxhash64(*id_cols) / 2.0**64 + 0.5)
    hashed_df = join_stored(hashed_df, label_counts_df, ["label"], "inner", "draw")
    candidates_df = hashed_df.where(
        F.col("draw") * F.col("population") <= 1.1 * sample_size + 100
    )
    return materialize(
        top_k(candidates_df, ["label"], ["draw"], sample_size, "rank").drop("draw")
    )


def _is_broadcastable(df: DataFrame) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    return broadcast_threshold(df) >= 0 and estimated_bytes(df) <= max_bytes
