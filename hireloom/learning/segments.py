"""Cluster candidates into talent pools by their skills."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.analytics.skills import candidate_skills
from hireloom.learning.features import hash_features
from hireloom.session import materialize, shuffle_partitions


def segment_candidates(
    candidates: DataFrame, num_segments: int = 12, seed: int = 7
) -> DataFrame:
    """Return each candidate's ``skill_count`` and k-means ``segment`` (null if they have no skills).

    Feature hashing includes every skill, however rare. Vectors are L2-normalised so that a few
    profiles with very long skill lists don't form their own clusters.
    """
    profiles = materialize(candidate_skills(candidates)).withColumn(
        "skill_count", F.size("skills")
    )
    has_skills = F.col("skill_count") > 0
    if profiles.where(has_skills).isEmpty():
        return profiles.select(
            "candidate_id", "skill_count", F.lit(None).cast("int").alias("segment")
        )

    vectors = Normalizer(inputCol="features", outputCol="direction").transform(
        hash_features(profiles, "skills")
    )
    # Centroid initialisation depends on row order, so repartition and sort to make it independent of the file layout.
    train_df = vectors.where(has_skills).repartition(
        shuffle_partitions(candidates.sparkSession), "candidate_id"
    )
    # The block solver, which Spark picks for sparse vectors, fails with fewer distinct profiles than clusters.
    kmeans = KMeans(
        featuresCol="direction",
        k=num_segments,
        seed=seed,
        maxIter=15,
        tol=1e-2,
        solver="row",
    )
    model = kmeans.fit(train_df.sortWithinPartitions("candidate_id"))
    segment = F.when(has_skills, F.col("prediction"))
    return model.transform(vectors).select(
        "candidate_id", "skill_count", segment.alias("segment")
    )
