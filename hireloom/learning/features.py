"""Feature hashing of text and categorical values into fixed-size vectors."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 15


def words(text: Column | str) -> Column:
    """Tokenize text in any script into case-folded words. Null input returns an empty array."""
    # Uppercasing first also makes letters such as ß match their uppercase spelling.
    folded = F.lower(F.coalesce(F.upper(text), F.lit("")))
    return F.regexp_extract_all(folded, F.lit(r"[\p{L}\p{M}\p{N}+#]+"), 0)


def token(prefix: str, *values: Column | str) -> Column:
    """Build a categorical feature token. Null values form their own category."""
    return F.concat_ws("|", F.lit(prefix), *values)


def tokens(prefix: str, values: Column | str, *cross_cols: Column | str) -> Column:
    """Build a feature token per array element, optionally crossed with ``cross_cols``; empty for null input."""
    return F.coalesce(
        F.transform(values, lambda value: token(prefix, *cross_cols, value)), F.array()
    )


def hash_features(df: DataFrame, input_col: str = "tokens") -> DataFrame:
    """Add a binary ``features`` vector by hashing the strings in an array column."""
    return HashingTF(
        inputCol=input_col, outputCol="features", numFeatures=FEATURES, binary=True
    ).transform(df)
