"""Cluster near-duplicate documents using BagMinHash LSH and exact weighted Jaccard similarity.

Texts whose signatures match on a whole band share an LSH bucket. A bucket may hold millions of texts, so instead
of comparing all pairs, each member is compared with the bucket's centre and joins its group if they meet the
similarity threshold. This resolves nearly every bucket.

In buckets that still contain several groups, a text can only match across groups if most of its shingles occur in
another group. Counting those shingles prunes texts that share only boilerplate. The remaining candidates are compared
exactly by a blocked matrix product that emits only group merges, so no match within a bucket is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.llm.arrays import to_list_array, segment_ids
from hireloom.llm.bag_minhash import (
    ShingleBags,
    band_keys,
    minhash_signatures,
    similarities,
)
from hireloom.llm.batches import split_batches, with_results
from hireloom.llm.documents import (
    join_stored,
    join_summary,
    filter_kept_rows,
    row_key,
    text_or_empty,
)
from hireloom.operators.graph import connected_components
from hireloom.operators.joins import lookup_join
from hireloom.session import materialize

# A comparison block holds about 1 MiB of text, or about 500 short texts.
BLOCK_BYTES = 1024 * 1024
MIN_TEXT_BYTES = 2048
UNITS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings. The defaults miss three in a million pairs at similarity 0.8, and fewer above."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    slots_per_band: int = 5

    def buckets(self, texts: pa.Array) -> list[pa.Array]:
        keys = band_keys(
            minhash_signatures(
                ShingleBags.of(texts, self.shingle_words),
                self.bands * self.slots_per_band,
            ),
            self.bands,
        )
        return [to_list_array(keys.ravel(), np.full(len(texts), self.bands))]

    def units(self, texts: pa.Array) -> list[pa.Array]:
        bags = ShingleBags.of(texts, self.shingle_words)
        return [to_list_array(bags.units().view(np.int64), bags.sizes)]

    def similarity(self, left: pa.Array, right: pa.Array) -> list[np.ndarray]:
        return [
            similarities(
                ShingleBags.of(left, self.shingle_words),
                ShingleBags.of(right, self.shingle_words),
            )
        ]


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return every row of ``docs`` with ``text`` dropped and ``class_id``, ``class_size`` and ``kept`` added.

    Two texts match if the weighted Jaccard similarity of their shingle multisets is at or above the
    threshold. A cluster is a connected component of these matches. Words are split on ASCII
    whitespace, with A to Z lower-cased. Texts shorter than a shingle match if their words are
    identical, so null and blank texts form one cluster.

    ``class_id`` is the largest ``doc_id`` in the cluster. Exactly one row with that id is marked
    ``kept``, even among duplicate rows. Existing columns with the output names are overwritten.
    """
    # Use the text hash as the graph node, so exact duplicates share one node.
    rows = docs.drop("class_id", "class_size", "kept").select(
        F.struct("*").dropFields("text").alias("row"),
        F.xxhash64(text_or_empty()).alias("node"),
        text_or_empty().alias("text"),
    )
    bucketed = with_results(rows, config.buckets, "buckets array<bigint>", "text").drop(
        "text"
    )
    bucketed = materialize(
        bucketed.withColumn("serial", F.monotonically_increasing_id())
    )

    members = _members_of_shared_buckets(bucketed)
    candidates = members.select("node").distinct()
    texts = join_summary(
        rows.select("node", "text", "row.doc_id"),
        candidates,
        ["node"],
        "inner",
        "doc_id",
    )
    texts = materialize(texts.select("node", "text").dropDuplicates(["node"]))

    links = _links_to_centres(members, texts, config)
    merges = _merges_in_blocks(
        _cross_group_candidates(members, links, texts, config), texts, config
    )
    components = materialize(
        connected_components(
            links.selectExpr("node AS a", "centre.node AS b").union(merges)
        )
    )
    labelled = join_stored(
        bucketed.drop("buckets"), components, ["node"], "left", "serial"
    )
    return _with_representatives(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as ``kept``, with all their original columns."""
    return filter_kept_rows(
        docs,
        find_near_duplicates(
            docs.select("doc_id", "text", row_key().alias("key")), config
        ),
    )


def _members_of_shared_buckets(bucketed: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple texts. ``company`` is the total size of a text's shared buckets."""
    nodes = bucketed.select("node", "buckets").dropDuplicates(["node"])
    members = nodes.select(F.explode("buckets").alias("bucket"), "node")
    sizes = materialize(
        members.groupBy("bucket")
        .agg(F.count("*").alias("bucket_size"))
        .where("bucket_size > 1")
    )
    total_size = F.sum("bucket_size").over(Window.partitionBy("node"))
    return materialize(
        join_stored(members, sizes, ["bucket"], "inner", "node").withColumn(
            "company", total_size
        )
    )


def _links_to_centres(
    members: DataFrame, texts: DataFrame, how: SimilarityConfig
) -> DataFrame:
    """Return verified edges from ``node`` to its bucket's ``centre`` (highest ``company``, often the original)."""
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node")).alias("centre")
    )
    pairs = join_summary(members, centres, ["bucket"], "inner", "node").where(
        "node != centre.node"
    )
    pairs = materialize(
        pairs.selectExpr("node", "centre", "centre.node AS other").distinct()
    )
    other_texts = texts.toDF("other", "other_text")
    text_pairs = lookup_join(
        pairs.join(texts, "node"),
        other_texts,
        "other",
        spread_by="node",
        derived_from=pairs,
    )
    scored = with_results(
        text_pairs, how.similarity, "similarity double", "text", "other_text"
    )
    return materialize(
        scored.where(F.col("similarity") >= how.threshold).select("node", "centre")
    )


def _cross_group_candidates(
    members: DataFrame, links: DataFrame, texts: DataFrame, how: SimilarityConfig
) -> DataFrame:
    """Return members of multi-group buckets that share enough shingles with other groups for a possible match."""
    groups = links.groupBy("node").agg(F.max("centre")["node"].alias("group"))
    assignments = join_summary(
        members.where("bucket_size > 2"), groups, ["node"], "left", "bucket"
    )
    assignments = materialize(
        assignments.select("bucket", "node", F.coalesce("group", "node").alias("group"))
    )
    assignments = _filter_cross_group_keys(assignments, "bucket")

    unresolved = join_summary(
        texts, assignments.select("node", "group").distinct(), ["node"], "inner", "node"
    )
    bags = with_results(unresolved, how.units, "units array<bigint>", "text")
    sizes = [
        F.size("units").alias("size"),
        F.greatest(F.octet_length("text"), F.lit(MIN_TEXT_BYTES)).alias("bytes"),
    ]
    shingles = materialize(
        bags.select("node", "group", "units", *sizes).withColumn(
            "units", F.explode("units")
        )
    )
    overlap_counts = (
        _filter_cross_group_keys(shingles, "units")
        .groupBy("node", "size", "bytes")
        .count()
    )
    candidates = overlap_counts.where(
        F.col("count") / F.col("size") >= how.threshold
    ).select("node", "bytes")
    return materialize(assignments.join(candidates, "node"))


def _filter_cross_group_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one group."""
    shared_keys = (
        rows.groupBy(key)
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .where("mixed")
        .select(key)
    )
    return join_summary(rows, shared_keys, [key], "left_semi", "node")


def _merges_in_blocks(
    contenders: DataFrame, texts: DataFrame, how: SimilarityConfig
) -> DataFrame:
    """Compare the candidates outside each bucket's largest group against all its candidates, one block pair at a time."""
    totals = [F.sum("bytes").alias("bytes"), F.bit_xor("node").alias("node")]
    buckets = (
        contenders.groupBy("bucket", "group")
        .agg(*totals)
        .groupBy("bucket")
        .agg(*totals, F.max(F.struct("bytes", "group")).alias("largest"))
        .where("bytes > largest.bytes")
        # Deduplicate buckets, since the same texts often collide in several bands.
        .groupBy("node", "bytes", "largest")
        .agg(F.min("bucket").alias("bucket"))
        .selectExpr(
            "bucket",
            "largest.group AS largest",
            "bytes AS members",
            "bytes - largest.bytes AS outsiders",
        )
    )

    def assign_block(bytes_col: str) -> Column:
        return F.pmod("node", F.ceil(F.col(bytes_col) / BLOCK_BYTES))

    def explode_blocks(bytes_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(bytes_col) / BLOCK_BYTES) - 1)
        )

    candidates = join_summary(contenders, buckets, ["bucket"], "inner", "node")
    ids = ("bucket", "node", "group")
    outside_largest = candidates.where("group != largest")
    members = candidates.select(
        *ids, F.lit(False), explode_blocks("outsiders"), assign_block("members")
    )
    probes = outside_largest.select(
        *ids, F.lit(True), assign_block("outsiders"), explode_blocks("members")
    )
    blocks = (
        members.union(probes)
        .toDF(*ids, "is_outsider", "outsider_block", "member_block")
        .join(texts, "node")
    )
    block_pairs = blocks.groupBy("bucket", "outsider_block", "member_block")
    return block_pairs.applyInArrow(
        lambda block_pair: _find_group_merges(block_pair, how), "a bigint, b bigint"
    )


def _find_group_merges(block_pair: pa.Table, how: SimilarityConfig) -> pa.Table:
    """Return a minimal set of edges (a, b) connecting the groups that match across two blocks, using union-find."""
    sides = block_pair.filter(block_pair["is_outsider"]), block_pair.filter(
        pc.invert(block_pair["is_outsider"])
    )
    groups = np.unique(block_pair["group"])
    root = np.arange(len(groups))
    if all(map(len, sides)):
        matches = np.nonzero(_similarity_matrix(*sides, how) >= how.threshold)
        a, b = (
            np.searchsorted(groups, side["group"])[rows]
            for side, rows in zip(sides, matches)
        )
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            root = root[root]
    is_merged = groups != groups[root]
    return pa.table({"a": groups[is_merged], "b": groups[root][is_merged]})


def _similarity_matrix(
    left: pa.Table, right: pa.Table, how: SimilarityConfig
) -> np.ndarray:
    bags = [
        pa.concat_arrays(
            [how.units(batch["text"])[0] for batch in split_batches(side.to_batches())]
        )
        for side in (left, right)
    ]
    common = pc.unique(bags[0].values.filter(pc.is_in(bags[0].values, bags[1].values)))
    sizes = [bag.value_lengths().to_numpy() for bag in bags]
    columns = [pc.index_in(bag.values, common).fill_null(-1).to_numpy() for bag in bags]

    def build_incidence_matrix(side: int, start: int) -> np.ndarray:
        matrix = np.zeros(
            (len(sizes[side]), min(UNITS_PER_PRODUCT, len(common) - start)), np.float32
        )
        in_chunk = (columns[side] >= start) & (
            columns[side] < start + UNITS_PER_PRODUCT
        )
        matrix[segment_ids(sizes[side])[in_chunk], columns[side][in_chunk] - start] = 1
        return matrix

    intersection = np.zeros((len(left), len(right)))
    for start in range(0, len(common), UNITS_PER_PRODUCT):
        intersection += (
            build_incidence_matrix(0, start) @ build_incidence_matrix(1, start).T
        )
    return intersection / (sizes[0][:, None] + sizes[1] - intersection)


def _with_representatives(rows: DataFrame) -> DataFrame:
    canonical = F.max(F.struct("row.doc_id", "serial")).alias("keeper")
    clusters = materialize(
        rows.groupBy("component")
        .agg(F.count("*").alias("members"), canonical)
        .where("members > 1")
    )
    return join_stored(rows, clusters, ["component"], "left", "serial").selectExpr(
        "row.*",
        "coalesce(keeper.doc_id, row.doc_id) AS class_id",
        "coalesce(members, 1) AS class_size",
        "coalesce(serial = keeper.serial, true) AS kept",
    )
