"""Jaccard similarity searches over sets that avoid all-pairs comparison."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.numbers import or_zero, integer_divide
from hireloom.operators.frames import union_all
from hireloom.operators.joins import lookup_join
from hireloom.operators.ranking import top_k
from hireloom.operators.sequences import SlicedWindow, row_number
from hireloom.operators.skew import HotKeys
from hireloom.session import materialize, measure, shuffle_partitions

# Sets of up to this many items are indexed under all their subsets, 255 at most.
MAX_SMALL_SET_SIZE = 8
# Subsets are searched in these passes, largest first, because early matches prune most later candidates.
SUBSET_PASS_FILTERS = ("shared > 4", "shared = 4", "shared < 4")
# Larger sets are indexed under the prefixes of this many random permutations of their items, with more added as needed.
INITIAL_PERMUTATIONS = 16
# The search continues until it reaches this fraction of the exact top-k similarity sum on a sample of the sets.
TARGET_RECALL = 0.95
RECALL_SAMPLE_SIZE = 128
# An item in more sets than this is frequent, and is excluded from the direct self-join on item.
FREQUENT_ITEM_THRESHOLD = 32


def find_nearest_sets(
    sets: DataFrame, k: int, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """Return up to ``k`` nearest neighbours of each non-empty set (id, items) as (id, other, similarity, rank).

    Among the sets that share a given subset with a query set, the smallest are the most similar,
    unless one has a larger overlap, in which case it is found under the larger subset. The index
    therefore needs only the k + 1 smallest sets per subset, however frequent the subset is, and the
    search is exact among small sets. Large sets probe a MinHash sample of their subsets.

    Recall depends on the data, so it is measured: an exact search runs on a sample of the sets, and
    the probes double until the results reach ``target_recall`` of its summed similarity. If probing
    would cost more than an exact search of all sets, the exact search runs instead. Similarity
    scores are always exact.
    """
    sets = (
        materialize(sets.toDF("name", "items"))
        .where(F.size("items") > 0)
        .withColumn("id", F.xxhash64("name"))
    )
    top_pairs = _rank_top_k_pairs(
        _generate_candidate_pairs(sets, k, range(INITIAL_PERMUTATIONS)), sets, k
    )
    num_permutations = INITIAL_PERMUTATIONS

    inverted_index = _holders(sets)
    is_sampled = F.col("id").isin(
        [row.id for row in sets.select("id").orderBy("id").head(RECALL_SAMPLE_SIZE)]
    )

    def sum_sample_similarity(pairs: DataFrame) -> float:
        return measure(pairs.where(is_sampled), total=or_zero(F.sum("similarity")))[
            "total"
        ]

    target_sum = target_recall * sum_sample_similarity(
        _find_exact_neighbours(inverted_index.where(is_sampled), sets, k)
    )
    while sum_sample_similarity(top_pairs) < target_sum:
        exact_join_rows = measure(
            inverted_index.groupBy("item").count(), meetings=F.sum(F.pow("count", 2))
        )["meetings"]
        num_probes = measure(
            sets, probes=F.sum(F.size(_prefix_lengths(F.size("items"))))
        )["probes"]
        if num_probes * num_permutations * k * (k + 1) >= exact_join_rows:
            top_pairs = _rank_top_k_pairs(
                _find_exact_neighbours(inverted_index, sets, k).select("id", "other"),
                sets,
                k,
            )
            break
        new_candidates = _generate_candidate_pairs(
            sets, k, range(num_permutations, 2 * num_permutations)
        )
        top_pairs = _rank_top_k_pairs(
            new_candidates.union(top_pairs.select("id", "other")).distinct(), sets, k
        )
        num_permutations = 2 * num_permutations
    return top_pairs.select("name", "other_name", "similarity", "rank").toDF(
        "id", "other", "similarity", "rank"
    )


def _rank_top_k_pairs(pairs: DataFrame, sets: DataFrame, k: int) -> DataFrame:
    """Compute the Jaccard similarity of ``pairs`` (id, other) and rank the top ``k`` per set."""
    pairs = lookup_join(
        materialize(pairs),
        sets.toDF("other_name", "other_items", "other"),
        "other",
        spread_by="id",
    )
    shared_count = F.size(F.array_intersect("items", "other_items"))
    similarity = (
        shared_count / (F.size("items") + F.size("other_items") - shared_count)
    ).alias("similarity")
    scored = pairs.join(sets, "id").select(
        "id", "other", "name", "other_name", similarity
    )
    ranked = top_k(
        scored, ["id", "name"], [F.desc("similarity"), "other_name"], k, "rank"
    )
    return materialize(ranked.where("similarity > 0"))


def _holders(sets: DataFrame) -> DataFrame:
    return sets.select(
        F.explode("items").alias("item"), "id", F.size("items").alias("size")
    )


def _find_exact_neighbours(
    query_items: DataFrame, sets: DataFrame, k: int
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours by counting shared items through an inverted index."""
    # Partition by id so that, with few query sets, the joined rows are aggregated locally without a shuffle.
    partitioned_sets = sets.repartition(shuffle_partitions(sets.sparkSession), "id")
    inverted_index = _holders(partitioned_sets).toDF("item", "other", "other_size")
    matches = lookup_join(
        inverted_index, materialize(query_items), "item", spread_by="other"
    ).where("id != other")
    shared_counts = matches.groupBy("id", "size", "other", "other_size").count()
    scored = shared_counts.selectExpr(
        "id", "other", "count / (size + other_size - count) AS similarity"
    )
    return top_k(scored, ["id"], [F.desc("similarity"), "other"], k, "rank")


def _generate_candidate_pairs(
    sets: DataFrame, k: int, permutation_seeds: range
) -> DataFrame:
    """Generate the candidate pairs to score. Ids and items are hashes here; a collision only adds a pair."""
    hashes = F.transform("items", lambda item: F.xxhash64(item))
    hashed_sets = sets.select(
        "id", F.size("items").alias("size"), hashes.alias("hashes")
    )
    hashed_sets = materialize(hashed_sets).withColumn("assured", F.lit(0.0))
    is_small = F.col("size") <= MAX_SMALL_SET_SIZE
    small_sets = hashed_sets.where(is_small)
    sampled_subsets = materialize(
        _sample_subsets(hashed_sets.where(~is_small), permutation_seeds)
    )
    subsets = _enumerate_subsets(small_sets).unionByName(sampled_subsets)
    hot = HotKeys.find(subsets, ["subset"])
    replicas = _replicate_smallest_sets(subsets, hot, k)

    # A small set's lower bounds are tight for its nearest neighbours, so its k-th best bound becomes the
    # pruning threshold ("assured"). A large set's bounds are loose, so its candidates are ranked by votes.
    score = (
        F.when(is_small, F.max("promise")).otherwise(F.sum("promise")).alias("promise")
    )
    order_by = [F.desc("promise"), "other"]
    pass_results = []
    query_sets = small_sets

    def merge_candidates(candidates: DataFrame) -> DataFrame:
        pairs = candidates.groupBy("id", "size", "other").agg(score)
        ranked = pairs.withColumn(
            "place", F.row_number().over(Window.partitionBy("id").orderBy(*order_by))
        )
        return ranked.where(~is_small | (F.col("place") <= k))

    for pass_filter in SUBSET_PASS_FILTERS:
        members = (
            hot.scatter(
                _enumerate_subsets(query_sets).unionByName(sampled_subsets), "id"
            )
            .unionByName(replicas)
            .where(pass_filter)
        )
        matches = _with_smallest_sets(members, hot.join_keys, k).repartition(
            shuffle_partitions(sets.sparkSession), "id"
        )
        candidates = matches.select("id", "size", "shared", F.inline("smallest"))
        bound_or_votes = F.when(
            is_small, _similarity_lower_bound(F.col("other_size"))
        ).otherwise(F.col("shared"))
        pass_results.append(
            materialize(
                merge_candidates(candidates.withColumn("promise", bound_or_votes))
            )
        )
        thresholds = (
            union_all(pass_results)
            .where(F.col("place") == k)
            .groupBy("id")
            .agg(F.max("promise").alias("reached"))
        )
        query_sets = small_sets.join(thresholds, "id", "left").withColumn(
            "assured", or_zero("reached")
        )
    ranked_candidates = merge_candidates(
        union_all(pass_results).drop("place").repartition("id")
    )
    return ranked_candidates.where(
        F.col("place") <= 2 * k * len(permutation_seeds)
    ).select("id", "other")


def _similarity_lower_bound(other_size: Column) -> Column:
    """Return the similarity to a set of ``other_size``, assuming the two share only the current subset."""
    return F.col("shared") / (F.col("size") + other_size - F.col("shared"))


def _replicate_smallest_sets(subsets: DataFrame, hot: HotKeys, k: int) -> DataFrame:
    """Replicate each hot subset's k + 1 smallest sets to its other shards. Replicas are candidates only, never queries."""
    if not hot.hashes_by_shards:
        return subsets.limit(0)
    smallest_sets = top_k(
        subsets.where(hot.is_hot()), ["subset"], ["size", "id"], k + 1, "place"
    ).drop("place")
    replicas = hot.replicate(
        hot.scatter(smallest_sets, "id").withColumnRenamed("_shard", "home")
    )
    return materialize(
        replicas.where("_shard != home")
        .drop("home")
        .withColumn("assured", F.lit(float("inf")))
    )


def _with_smallest_sets(
    members: DataFrame, subset_keys: list[str], k: int
) -> DataFrame:
    """Attach each subset's k + 1 ``smallest`` sets, filtered by the row's ``assured`` threshold. Prune rows where none meet it."""
    size_window = Window.partitionBy(*subset_keys).orderBy("size", "id")
    unbounded_window = size_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    member = F.when(
        F.col("place") <= k + 1,
        F.struct(F.col("id").alias("other"), F.col("size").alias("other_size")),
    )

    def is_eligible(candidate: Column) -> Column:
        return (candidate["other"] != F.col("id")) & (
            _similarity_lower_bound(candidate["other_size"]) >= F.col("assured")
        )

    return (
        members.withColumn("place", F.row_number().over(size_window))
        .where(
            (F.col("place") <= k + 1)
            | (_similarity_lower_bound(F.col("shared")) >= F.col("assured"))
        )
        .withColumn("smallest", F.collect_list(member).over(unbounded_window))
        .where(
            (F.size("smallest") > 1)
            & (
                _similarity_lower_bound(F.get("smallest", 0)["other_size"])
                >= F.col("assured")
            )
        )
        .select(
            "id", "size", "shared", F.filter("smallest", is_eligible).alias("smallest")
        )
    )


def _enumerate_subsets(hashed_sets: DataFrame) -> DataFrame:
    """Explode each set into its non-empty subsets, each identified by the XOR of its item hashes."""
    masks = F.sequence(F.lit(1), F.expr("shiftleft(1, size)") - 1)
    selected_hashes = [
        F.when(F.getbit("mask", F.lit(bit)) == 1, F.get("hashes", bit)).otherwise(0)
        for bit in range(MAX_SMALL_SET_SIZE)
    ]
    subset_hash = reduce(lambda acc, item: acc.bitwiseXOR(item), selected_hashes)
    masked = hashed_sets.withColumn("mask", F.explode(masks))
    return masked.select(
        "id",
        "size",
        "assured",
        subset_hash.alias("subset"),
        F.bit_count("mask").alias("shared"),
    )


def _prefix_lengths(size: Column) -> Column:
    """Return geometrically spaced prefix lengths (1, 2, 3, 4, 6, 8, 11, 16, ...) up to a set's size."""
    steps = F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil(2 * F.log2(size))))
    return F.transform(steps, lambda step: F.round(F.pow(2, step / 2)).cast("int"))


def _sample_subsets(hashed_sets: DataFrame, permutation_seeds: range) -> DataFrame:
    def encode_subset(hashes: Column) -> Column:
        subset_hash = F.aggregate(
            hashes, F.lit(0).cast("bigint"), lambda acc, item: acc.bitwiseXOR(item)
        )
        return F.struct(subset_hash.alias("subset"), F.size(hashes).alias("shared"))

    def permute_items(seed: Column) -> Column:
        keyed_items = F.transform(
            "hashes",
            lambda item: F.struct(
                F.xxhash64(item, seed).alias("key"), item.alias("item")
            ),
        )
        return F.sort_array(keyed_items)["item"]

    def encode_prefixes(permutation: Column) -> Column:
        return F.transform(
            _prefix_lengths(F.col("size")),
            lambda length: encode_subset(F.slice(permutation, 1, length)),
        )

    permutations = F.transform(
        F.sequence(F.lit(permutation_seeds[0]), F.lit(permutation_seeds[-1])),
        permute_items,
    )
    subsets = F.array_append(
        F.flatten(F.transform(permutations, encode_prefixes)),
        encode_subset(F.col("hashes")),
    )
    return hashed_sets.select(
        "id", "size", "assured", F.inline(F.array_distinct(subsets))
    )


@dataclass(frozen=True)
class OverlapThreshold:
    """The minimum number of items two sets must share, computed in exact arithmetic."""

    min_similarity: Fraction
    min_shared: int

    def between(self, size: str, other_size: str) -> Column:
        return self._share_of(
            F.col(size) + F.col(other_size),
            self.min_similarity / (1 + self.min_similarity),
        )

    def with_any(self, size: str) -> Column:
        return self._share_of(F.col(size), self.min_similarity)

    def _share_of(self, size: Column, share: Fraction) -> Column:
        rounded_up = integer_divide(
            size * share.numerator + share.denominator - 1, share.denominator
        )
        return F.greatest(F.lit(self.min_shared), rounded_up)


def find_overlapping_sets(
    members: DataFrame, min_similarity: float, min_shared: int
) -> DataFrame:
    """Given sets as (id, item) rows, return all pairs that meet both thresholds as (a, b, shared, similarity).

    A self-join on rare items generates candidate pairs and counts their overlap. A frequent item,
    such as an agency that applies everywhere, is only looked up for existing candidate pairs.
    There are no false negatives.
    """
    overlap = OverlapThreshold(Fraction(str(min_similarity)), min_shared)
    members = _get_eligible_members(
        materialize(members.toDF("id", "item").distinct()), overlap
    )
    candidates = materialize(_candidate_pairs(members, overlap))
    frequent_members = members.where("is_crowded").select("id", "item")
    frequent_matches = lookup_join(
        frequent_members.toDF("a", "item"), candidates, "a", spread_by="item"
    )
    frequent_matches = frequent_matches.join(
        frequent_members.toDF("b", "item"), ["b", "item"], "left_semi"
    )
    return (
        candidates.unionByName(
            frequent_matches.withColumn("shared", F.lit(1)).drop("item")
        )
        .groupBy("a", "b", "a_size", "b_size")
        .agg(F.sum("shared").alias("shared"))
        .where(F.col("shared") >= overlap.between("a_size", "b_size"))
        .selectExpr(
            "least(a, b)",
            "greatest(a, b)",
            "shared",
            "shared / (a_size + b_size - shared)",
        )
        .toDF("a", "b", "shared", "similarity")
    )


def _get_eligible_members(members: DataFrame, overlap: OverlapThreshold) -> DataFrame:
    """Keep items that occur in multiple sets, and only sets with enough such items to meet the overlap threshold."""
    set_sizes = members.groupBy("id").agg(F.count("*").alias("size"))
    item_rarity = materialize(
        members.groupBy("item")
        .agg((-F.count("*")).alias("rarity"))
        .where("rarity < -1")
    )
    shared_members = lookup_join(members, item_rarity, "item", spread_by="id")
    shared_members = materialize(
        shared_members.withColumn(
            "is_crowded", -F.col("rarity") > FREQUENT_ITEM_THRESHOLD
        )
    )
    counts = shared_members.groupBy("id").agg(
        F.count("*").alias("shareable"), F.count_if("is_crowded").alias("crowded")
    )
    eligible_sets = materialize(
        counts.join(set_sizes, "id").where(
            F.col("shareable") >= overlap.with_any("size")
        )
    )
    return materialize(
        lookup_join(shared_members, eligible_sets, "id", spread_by="item")
    )


def _candidate_pairs(members: DataFrame, overlap: OverlapThreshold) -> DataFrame:
    """Return candidate pairs, smaller set first, with the number of rare items in common as ``shared``."""
    pair_cols = ["a", "b", "a_size", "b_size"]
    is_ordered = F.expr("a_size < b_size OR (a_size = b_size AND a < b)")
    rare_members = members.where("NOT is_crowded").select(
        "item", "id", "size", "crowded"
    )
    rare_item_pairs = (
        rare_members.toDF("item", "a", "a_size", "a_crowded")
        .join(rare_members.toDF("item", "b", "b_size", "b_crowded"), "item")
        .where(is_ordered & (F.col("a_size") >= overlap.between("a_size", "b_size")))
        .groupBy(*pair_cols, F.least("a_crowded", "b_crowded").alias("crowded"))
        .agg(F.count("*").alias("shared"))
        .where(
            F.col("shared") + F.col("crowded") >= overlap.between("a_size", "b_size")
        )
    )
    frequent_item_pairs = (
        _find_frequent_item_pairs(members, overlap)
        .where(is_ordered)
        .withColumn("shared", F.lit(0))
    )
    candidates = rare_item_pairs.select(*pair_cols, "shared").union(
        frequent_item_pairs.select(*pair_cols, "shared")
    )
    return candidates.groupBy(*pair_cols).agg(F.max("shared").alias("shared"))


def _find_frequent_item_pairs(
    members: DataFrame, overlap: OverlapThreshold
) -> DataFrame:
    """Find pairs that could meet the overlap threshold on frequent items alone.

    Uses prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008):
    with each set's items sorted by ascending frequency, a pair's first two shared items must occur
    early enough for the remaining items to reach the threshold. Sets are joined on these item pairs,
    which are far more selective than single items.
    """
    frequent_members = members.where(
        F.col("is_crowded") & (F.col("crowded") >= overlap.with_any("size"))
    )
    # "room" is the suffix length: the number of items from this one through the set's most frequent item.
    ranked = (
        SlicedWindow.of(frequent_members, ["id"], ["rarity", "item"])
        .add(room=row_number())
        .rows
    )
    is_in_prefix = F.col("room") >= overlap.with_any("size") - 1
    prefix_items = materialize(
        ranked.where(is_in_prefix).select("id", "size", "item", "room")
    )
    item_pairs = lookup_join(
        prefix_items,
        prefix_items.drop("size").toDF("id", "second", "second_room"),
        "id",
        spread_by="item",
    )
    is_single_item = F.col("room") == F.col("second_room")
    item_pairs = item_pairs.where(
        (F.col("room") > F.col("second_room"))
        | (is_single_item & (overlap.with_any("size") == 1))
    )
    max_overlap = (
        F.when(is_single_item, 1)
        .otherwise(F.col("second_room") + 1)
        .alias("most_shared")
    )
    item_pairs = materialize(
        item_pairs.select("item", "second", "id", "size", max_overlap)
    )

    smaller_side = item_pairs.where(
        F.col("most_shared") >= overlap.between("size", "size")
    )
    smaller_side = smaller_side.toDF("item", "second", "a", "a_size", "a_most")
    matches = lookup_join(
        item_pairs.toDF("item", "second", "b", "b_size", "b_most"),
        smaller_side,
        ["item", "second"],
        spread_by="b",
    )
    return matches.where(
        F.least("a_most", "b_most") >= overlap.between("a_size", "b_size")
    )
