"""Hire probability and time-to-hire models.

Both models train on applications made before a test period and use only features available on the
application date. They forecast volumes and durations and are not intended for hiring decisions.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.analytics.hiring import days_to_hire
from hireloom.analytics.skills import candidate_skills
from hireloom.functions.recruiting import clean_department
from hireloom.learning.features import hash_features, token, tokens, words
from hireloom.operators.joins import lookup_join
from hireloom.operators.sizes import repartition_to_cores
from hireloom.plans.models import build_hire_outcomes
from hireloom.session import materialize, measure
from hireloom.sources.datasets import Datasets

# Ridge (L2) penalties, in rows: a feature needs roughly this many examples to overcome shrinkage.
HIRE_PENALTY = 10.0
DAYS_PENALTY = 3.0
MAX_ITERATIONS = 25
SKILL_COUNT_LEVELS_PER_DOUBLING = 3


@dataclass(frozen=True)
class HoldOut:
    """The application date range held out for testing, from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def split(self, has_label: Column) -> Column:
        """Assign 'train' before the period, 'test' within it, and 'score' to later, undated or unlabeled rows."""
        day = F.when(has_label, F.col("apply_date"))
        return (
            F.when(day < self.start, "train")
            .when(day < self.end, "test")
            .otherwise("score")
            .alias("data_split")
        )


def predict_hire(raw: Datasets, hold_out: HoldOut) -> DataFrame:
    """Predict each application's ``hire_probability`` using logistic regression on job, skill and degree features."""
    degrees = raw.education.groupBy("candidate_id").agg(
        F.collect_set(F.lower(F.trim("degree"))).alias("degrees")
    )
    profiles = candidate_skills(raw.candidates).join(degrees, "candidate_id", "left")
    outcomes = _outcomes_with_job(raw)
    source = raw.applications
    enriched = lookup_join(
        outcomes,
        profiles,
        "candidate_id",
        "left",
        spread_by="application_id",
        derived_from=source,
    )
    skill_bucket = F.floor(
        SKILL_COUNT_LEVELS_PER_DOUBLING
        * F.log2(F.size(F.coalesce("skills", F.array())) + 1)
    )
    feature_tokens = F.concat(
        _job_tokens(),
        tokens("degree", "degrees"),
        tokens("skill", "skills", "department"),
        tokens("skills at least", F.sequence(F.lit(0), skill_bucket)),
    )
    examples, train_df, stats = _prepare_training_data(
        enriched.select(
            "application_id",
            hold_out.split(F.lit(True)),
            "is_hired",
            F.col("is_hired").cast("double").alias("label"),
            feature_tokens.alias("tokens"),
        )
    )
    if stats["lowest"] == stats["highest"]:
        hire_count = (stats["highest"] or 0) * stats["rows"]
        scored = examples
        probability = F.lit((hire_count + 1) / (stats["rows"] + 2))
    else:
        estimator = LogisticRegression(
            regParam=HIRE_PENALTY / stats["rows"],
            standardization=False,
            maxIter=MAX_ITERATIONS,
            rawPredictionCol="",
        )
        scored = estimator.fit(train_df).transform(examples)
        probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "application_id",
        "data_split",
        "is_hired",
        probability.alias("hire_probability"),
    )


def predict_days_to_hire(raw: Datasets, hold_out: HoldOut) -> DataFrame:
    """Estimate each application's ``predicted_days`` if hired, using regression on job department and title.

    Durations are log-transformed to approximate the median and reduce the influence of the long tail.
    """
    examples, train_df, stats = _prepare_training_data(
        _outcomes_with_job(raw).select(
            "application_id",
            hold_out.split(days_to_hire().isNotNull()),
            days_to_hire().alias("actual_days"),
            F.log1p(days_to_hire()).alias("label"),
            _job_tokens().alias("tokens"),
        )
    )
    min_label = stats["lowest"] or 0.0
    max_label = stats["highest"] or 0.0
    if min_label == max_label:
        scored = examples.withColumn("prediction", F.lit(min_label))
    else:
        estimator = LinearRegression(
            regParam=DAYS_PENALTY / stats["rows"],
            standardization=False,
            maxIter=MAX_ITERATIONS,
            solver="l-bfgs",
        )
        scored = estimator.fit(train_df).transform(examples)
    predicted_days = F.expm1(
        F.least(F.greatest("prediction", F.lit(min_label)), F.lit(max_label))
    )
    return scored.select(
        "application_id",
        "data_split",
        "actual_days",
        predicted_days.alias("predicted_days"),
    )


def _outcomes_with_job(raw: Datasets) -> DataFrame:
    jobs = raw.jobs.select(
        "job_id", "department", F.array_distinct(words("title")).alias("title_words")
    )
    outcomes = build_hire_outcomes(
        repartition_to_cores(raw.applications, "application_id"), raw.events
    )
    joined = lookup_join(
        outcomes,
        jobs,
        "job_id",
        "left",
        spread_by="application_id",
        derived_from=raw.applications,
    )
    return joined.withColumn("department", clean_department())


def _job_tokens() -> Column:
    return F.array_append(
        tokens("title", "title_words"), token("department", "department")
    )


def _prepare_training_data(df: DataFrame) -> tuple[DataFrame, DataFrame, dict]:
    """Return all rows with features, the training split, and its row count and label range."""
    examples = hash_features(materialize(df))
    train_df = examples.where(F.col("data_split") == "train")
    return (
        examples,
        train_df,
        measure(
            train_df, rows=F.count("*"), lowest=F.min("label"), highest=F.max("label")
        ),
    )
