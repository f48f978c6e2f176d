"""Entity resolution for candidate profiles using Fellegi-Sunter record linkage.

Each field of a profile pair gets an agreement level (same, close or different), which multiplies the
match odds by the ratio of its likelihood among matches (m) to non-matches (u). Both are estimated
without labels: m from pairs that exclusively share an email or phone, and u from random pairs and
value frequencies. A placeholder address or a common name therefore carries little weight.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.analytics.duplicates import candidate_groups
from hireloom.analytics.skills import candidate_skills
from hireloom.functions.names import folded_name
from hireloom.functions.recruiting import email_key, phone_key
from hireloom.operators.joins import lookup_join
from hireloom.operators.sequences import SlicedWindow, previous
from hireloom.operators.sizes import repartition_to_cores
from hireloom.session import materialize

NAMES = ("first_name", "last_name")
CONTACTS = ("email", "phone")
FIELDS = (*NAMES, *CONTACTS, "education")
LEVELS = ("same", "close", "different")
RANDOM_BLOCK_SIZE = 100
# Blocks up to this size get a full pairwise comparison. Larger blocks are split into sub-blocks.
SELECTIVE_BLOCK_SIZE = 16


def match_identities(
    candidates: DataFrame, education: DataFrame, min_probability: float = 0.95
) -> DataFrame:
    """Resolve each profile to a ``person_id``, with its best ``match_probability`` and the person's merged profile."""
    profiles = materialize(_normalise_profiles(candidates, education))
    population = max(profiles.count(), 2)
    pairs = materialize(
        _compare_pairs(_generate_candidate_pairs(profiles, population), profiles)
    )
    probability = MatchModel.learn(pairs, population).probability()
    matches = pairs.withColumn("probability", probability).where(
        F.col("probability") >= min_probability
    )

    groups = candidate_groups(candidates, matches.select("a", "b"))
    clusters = materialize(groups.toDF("candidate_id", "person_id", "profiles"))
    best_scores = (
        matches.select(
            F.explode(F.array("a", "b")).alias("candidate_id"), "probability"
        )
        .groupBy("candidate_id")
        .agg(F.max("probability").alias("match_probability"))
    )
    scored = clusters.join(best_scores, "candidate_id", "left")
    merged = _merge_profiles(clusters, candidates)
    resolved = lookup_join(
        scored, merged, "person_id", spread_by="candidate_id", derived_from=clusters
    )
    return resolved.select(*scored.columns, *NAMES, *CONTACTS, "skills")


@dataclass
class MatchModel:
    """Agreement level counts per field, for matches (``one_person``) and non-matches (``two_people``)."""

    population: int
    one_person: Counter = field(default_factory=Counter)
    two_people: Counter = field(default_factory=Counter)
    known_matches: int = 0
    contacts_shared_by_strangers: Counter = field(default_factory=Counter)

    @classmethod
    def learn(cls, pairs: DataFrame, population: int) -> MatchModel:
        """Fit the model from agreement pattern counts, collecting at most a few thousand rows to the driver."""
        exclusive = [
            F.when((F.col(name) == "same") & (F.col(f"{name}_holders") == 2), name)
            for name in CONTACTS
        ]
        patterns = pairs.groupBy(
            "is_random", F.array_compact(F.array(*exclusive)).alias("contacts"), *FIELDS
        ).count()
        model = cls(population)
        for pattern in patterns.collect():
            level_counts = {(name, pattern[name]): pattern["count"] for name in FIELDS}
            if pattern["is_random"]:
                model.two_people.update(level_counts)
            elif all(pattern[name] == "different" for name in NAMES):
                model.contacts_shared_by_strangers.update(
                    dict.fromkeys(pattern["contacts"], pattern["count"])
                )
            elif pattern["contacts"]:
                model.one_person.update(level_counts)
                model.known_matches += pattern["count"]
        return model

    def probability(self) -> Column:
        """Return the posterior match probability of a compared pair."""
        prior_odds = 2 * (self.known_matches + 1) / self.population**2
        log_odds = math.log(prior_odds) + sum(
            self._weight(*field_level) for field_level in product(FIELDS, LEVELS)
        )
        return 1 / (1 + F.exp(-log_odds))

    def _weight(self, name: str, level: str) -> Column:
        u_prob = F.lit(_smoothed_level_probability(self.two_people, name, level))
        if level == "same":
            # Smooth the count of other profiles with this value: names recur freely, contacts at the observed rate.
            smoothing = (
                2 * (self.contacts_shared_by_strangers[name] + 1) / self.population
                if name in CONTACTS
                else 1
            )
            u_prob = (F.col(f"{name}_holders") - 2 + smoothing) / self.population
        return F.when(
            F.col(name) == level,
            F.log(_smoothed_level_probability(self.one_person, name, level) / u_prob),
        ).otherwise(0)


def _smoothed_level_probability(counts: Counter, name: str, level: str) -> float:
    """Estimate the probability of a field's agreement level, with additive smoothing of 0.5 to avoid zeros."""
    return (counts[name, level] + 0.5) / sum(counts[name, lvl] + 0.5 for lvl in LEVELS)


def _normalise_profiles(candidates: DataFrame, education: DataFrame) -> DataFrame:
    """Normalize each profile field into a (value, profile count) struct, or an array of them for education."""
    degrees = (
        education.where(
            (F.col("institution") != "") & F.col("graduation_year").isNotNull()
        )
        .select(
            "candidate_id",
            F.lit("education"),
            F.concat_ws(" ", "graduation_year", "institution"),
        )
        .distinct()
        .join(candidates, "candidate_id", "left_semi")
    )
    field_values = materialize(
        repartition_to_cores(candidates, "candidate_id")
        .withColumns({name: folded_name(F.col(name)) for name in NAMES})
        .withColumns(
            {"email": email_key(F.col("email")), "phone": phone_key(F.col("phone"))}
        )
        .unpivot("candidate_id", [*NAMES, *CONTACTS], "field", "value")
        .union(degrees)
    ).where(F.col("value").isNotNull())
    value_counts = field_values.groupBy("field", "value").agg(
        F.count("*").alias("holders")
    )

    def aggregate_field(name: str) -> Column:
        entries = F.collect_list(
            F.when(F.col("field") == name, F.struct("value", "holders"))
        )
        return (entries if name == "education" else F.get(entries, 0)).alias(name)

    with_counts = lookup_join(
        field_values, value_counts, ["field", "value"], spread_by="candidate_id"
    )
    return with_counts.groupBy("candidate_id").agg(*map(aggregate_field, FIELDS))


def _generate_candidate_pairs(profiles: DataFrame, population: int) -> DataFrame:
    """Generate pairs (a, b) by blocking on email, phone and name, plus random pairs for training.

    An oversized block, such as that of a placeholder address, is weak evidence by itself. It is split
    on what a match must also have: names within one edit of each other, or a shared degree. Profiles in
    a sub-block that is still oversized agree on enough fields that pairing adjacent rows links them all.
    """

    def key(prefix: str, *parts: Column | str) -> Column:
        return F.concat(
            F.lit(prefix),
            *[segment for part in parts for segment in (F.lit("|"), part)],
        )

    def null_if_unique(name: str) -> Column:
        return F.when(F.col(f"{name}.holders") > 1, F.col(f"{name}.value"))

    keys = F.array(
        *[key(name, null_if_unique(name)) for name in CONTACTS],
        key("name", *map(null_if_unique, NAMES)),
    )
    sort_key = F.concat_ws(
        " ", *[f"{name}.value" for name in (*NAMES, *CONTACTS)]
    ).alias("order")
    blocks = _with_block_size(
        profiles.select("*", sort_key, F.explode(F.array_compact(keys)).alias("block"))
    )

    first, last = (F.col(f"{name}.value") for name in NAMES)
    fuzzy_name_keys = F.concat(
        F.transform(
            _deletion_variants(first),
            lambda name: key("first", "block", name, F.coalesce(last, F.lit(""))),
        ),
        F.transform(
            _deletion_variants(last),
            lambda name: key("last", "block", name, F.coalesce(first, F.lit(""))),
        ),
    )
    sub_keys = F.concat(
        F.when(F.col("block").startswith("name"), F.array()).otherwise(fuzzy_name_keys),
        F.transform("education.value", lambda degree: key("degree", "block", degree)),
        F.array(key("email", "block", null_if_unique("email"))),
    )
    oversized = blocks.where(F.col("size") > SELECTIVE_BLOCK_SIZE)
    sub_blocks = _with_block_size(
        oversized.select(
            "candidate_id", "order", F.explode(F.array_compact(sub_keys)).alias("block")
        )
    )

    members = sub_blocks.unionByName(blocks.select(*sub_blocks.columns))
    selective = members.where(F.col("size") <= SELECTIVE_BLOCK_SIZE).select(
        "block", "candidate_id"
    )
    pairs = (
        selective.toDF("block", "a")
        .join(selective.toDF("block", "b"), "block")
        .where("a < b")
        .drop("block")
    )
    pairs = pairs.union(
        _pair_adjacent_members(members.where(F.col("size") > SELECTIVE_BLOCK_SIZE))
    )
    bucket = F.pmod(
        F.xxhash64("candidate_id"), F.lit(population // RANDOM_BLOCK_SIZE + 1)
    )
    random_pairs = _pair_adjacent_members(
        profiles.select(
            "candidate_id", bucket.alias("block"), F.md5("candidate_id").alias("order")
        )
    )
    return (
        pairs.withColumn("is_random", F.lit(False))
        .union(random_pairs.withColumn("is_random", F.lit(True)))
        .distinct()
    )


def _deletion_variants(name: Column) -> Column:
    """Return the name and its single-character deletions. Names within one edit share at least one variant."""
    name = F.coalesce(name, F.lit(""))
    positions = F.sequence(F.lit(1), F.length(name) + 1)
    return F.array_distinct(
        F.transform(
            positions, lambda position: F.overlay(name, F.lit(""), position, F.lit(1))
        )
    )


def _with_block_size(members: DataFrame) -> DataFrame:
    """Add each member's block ``size`` and drop singleton blocks."""
    sizes = materialize(
        members.groupBy("block").agg(F.count("*").alias("size")).where("size > 1")
    )
    return materialize(lookup_join(members, sizes, "block", spread_by="candidate_id"))


def _pair_adjacent_members(members: DataFrame) -> DataFrame:
    """Pair each member of a block with the previous member, sorted by ``order``."""
    lagged = SlicedWindow.of(members, ["block"], ["order", "candidate_id"]).add(
        other=previous("candidate_id")
    )
    ids = ("candidate_id", "other")
    return lagged.rows.where(F.col("other").isNotNull()).select(
        F.least(*ids).alias("a"), F.greatest(*ids).alias("b")
    )


def _compare_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each pair's agreement level per field; null where the values can't be compared."""
    shared_degrees = F.array_intersect("one.education", "other.education")

    def compare_field(name: str) -> Column:
        left = F.col(f"one.{name}.value")
        right = F.col(f"other.{name}.value")
        if name == "education":
            return F.when(F.size(shared_degrees) > 0, "same").when(
                F.size(left) * F.size(right) > 0, "different"
            )
        agreement = F.when(left == right, "same")
        if name not in NAMES:
            return agreement.when(left != right, "different")
        same_script = left.rlike("[a-z]") == right.rlike("[a-z]")
        return agreement.when(F.levenshtein(left, right, 1) == 1, "close").when(
            same_script, "different"
        )

    def get_min_frequency(name: str) -> Column:
        if name == "education":
            return F.array_min(shared_degrees["holders"])
        return F.least(f"one.{name}.holders", f"other.{name}.holders")

    pairs = materialize(pairs)
    profile_structs = profiles.select("candidate_id", F.struct(*FIELDS))
    joined = lookup_join(pairs, profile_structs.toDF("a", "one"), "a", spread_by="b")
    joined = lookup_join(
        joined,
        profile_structs.toDF("b", "other"),
        "b",
        spread_by="a",
        derived_from=pairs,
    )
    frequencies = [get_min_frequency(name).alias(f"{name}_holders") for name in FIELDS]
    return joined.select(
        "a",
        "b",
        "is_random",
        *[compare_field(name).alias(name) for name in FIELDS],
        *frequencies,
    )


def _merge_profiles(clusters: DataFrame, candidates: DataFrame) -> DataFrame:
    """Merge each person's profiles, keeping the earliest names, the latest valid contact details and all skills."""
    created = F.struct("created_at", "candidate_id")
    updated = F.struct("updated_at", "candidate_id")
    is_valid = {
        "email": email_key(F.col("email")).isNotNull(),
        "phone": phone_key(F.col("phone")).isNotNull(),
    }
    details = (
        clusters.join(candidates, "candidate_id")
        .groupBy("person_id")
        .agg(
            *[
                F.min_by(F.trim(name), F.when(F.trim(name) != "", created)).alias(name)
                for name in NAMES
            ],
            *[
                F.max_by(F.trim(name), F.when(is_valid[name], updated)).alias(name)
                for name in CONTACTS
            ],
        )
    )
    skills = (
        clusters.join(candidate_skills(candidates), "candidate_id")
        .select("person_id", F.explode_outer("skills").alias("skill"))
        .groupBy("person_id")
        .agg(F.sort_array(F.collect_set("skill")).alias("skills"))
    )
    return details.join(skills, "person_id")
