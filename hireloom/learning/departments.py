"""Department classification from job titles."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, NGram, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.recruiting import UNKNOWN_DEPARTMENT, clean_department
from hireloom.learning.features import hash_features, words

# Kept small because it is added to every hashed feature and title vectors are sparse.
SMOOTHING = 0.001


def suggest_departments(jobs: DataFrame, test_start: date) -> DataFrame:
    """Predict each job's ``suggested_department`` using naive Bayes on title unigrams and bigrams.

    Trains on jobs with a known department, excluding those posted on or after ``test_start``.
    """
    data_split = (
        F.when(F.col("department") == UNKNOWN_DEPARTMENT, "unlabeled")
        .when(F.col("posted_date") >= test_start, "test")
        .otherwise("train")
    )
    titles = jobs.select(
        "job_id", clean_department(), "posted_date", words("title").alias("words")
    )
    with_bigrams = NGram(n=2, inputCol="words", outputCol="pairs").transform(titles)
    examples = hash_features(
        with_bigrams.withColumns(
            {"data_split": data_split, "tokens": F.concat("words", "pairs")}
        )
    )
    train_df = examples.where(F.col("data_split") == "train")

    indexer = StringIndexer(inputCol="department", outputCol="label").fit(train_df)
    if len(indexer.labels) < 2:
        default_label = indexer.labels[0] if indexer.labels else None
        predictions = examples.withColumn(
            "suggested_department", F.lit(default_label).cast("string")
        )
    else:
        model = NaiveBayes(smoothing=SMOOTHING).fit(indexer.transform(train_df))
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="suggested_department",
            labels=indexer.labels,
        )
        predictions = label_decoder.transform(model.transform(examples))
    return predictions.select(
        "job_id", "department", "data_split", "suggested_department"
    )
