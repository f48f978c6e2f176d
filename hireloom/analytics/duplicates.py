"""Entity resolution for potentially duplicate candidate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.recruiting import email_key, phone_key
from hireloom.operators.graph import connected_components
from hireloom.operators.joins import lookup_join


def contact_values(candidates: DataFrame) -> DataFrame:
    """Return one row per ``candidate_id`` and valid ``contact``. Only emails contain '@', so phones can't collide."""
    contacts = F.array_compact(
        F.array(email_key(F.col("email")), phone_key(F.col("phone")))
    )
    return candidates.select("candidate_id", F.explode(contacts).alias("contact"))


def duplicate_candidate_groups(candidates: DataFrame) -> DataFrame:
    """Group profiles linked directly or transitively by a shared email or phone.

    Each profile is linked only to the lowest ID that shares its contact, so a placeholder used by
    n profiles produces O(n) edges rather than O(n^2).
    """
    contacts = contact_values(candidates)
    shared = (
        contacts.groupBy("contact")
        .agg(F.min("candidate_id").alias("lowest_id"), F.count("*").alias("profiles"))
        .where(F.col("profiles") > 1)
    )
    edges = lookup_join(contacts, shared, "contact", spread_by="candidate_id").where(
        "candidate_id != lowest_id"
    )
    return candidate_groups(candidates, edges.select("candidate_id", "lowest_id"))


def candidate_groups(candidates: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each candidate's ``group_id`` (the lowest ID in its connected component) and ``group_size``."""
    members = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "candidate_id"
    )
    groups = members.groupBy("component").agg(
        F.min("candidate_id").alias("group_id"), F.count("*").alias("group_size")
    )
    group_assignments = lookup_join(
        members, groups, "component", spread_by="candidate_id"
    )
    return candidates.join(group_assignments, "candidate_id", "left").select(
        "candidate_id",
        F.coalesce("group_id", "candidate_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
