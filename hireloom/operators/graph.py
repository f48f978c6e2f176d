"""Connected components and linear propagation over edge tables.

Both algorithms are iterative and checkpoint to shared storage, so neither the query plan nor the
recomputation after an executor failure grows with the number of iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators.joins import lookup_join
from hireloom.operators.skew import HotKeys
from hireloom.session import (
    checkpoint,
    materialize,
    measure,
    clone_session,
    shuffle_partitions,
)

# Contraction stops at this edge count, and a single task labels the remaining graph in memory.
MAX_SINGLE_TASK_EDGES = 500_000
STEPS_PER_CHECKPOINT = 8
# Target rows per task: use more cores while tasks meet the minimum; exceed the core count only past the maximum.
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 1_000_000

ITERATION_SETTINGS = {
    # With fixed partitioning, edges are shuffled once and each step shuffles only the propagated values.
    "spark.sql.adaptive.enabled": False,
    # Lets all steps share one compiled class.
    "spark.sql.codegen.useIdInClassName": False,
    # Planning a chain of joins otherwise spends most of its time inferring filters.
    "spark.sql.constraintPropagation.enabled": False,
}


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` of the undirected edges (a, b) with its connected ``component``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. This removes
    a constant fraction of the nodes regardless of topology, so even a long chain needs only a logarithmic
    number of iterations on a shrinking graph (randomised contraction; Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020).
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    while not mappings or edges.count() > max_single_task_edges:
        mappings.append(materialize(_find_min_neighbours(edges, seed=len(mappings))))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    labels_df = _label_with_union_find(edges)
    for mapping_df in reversed(mappings):
        leader_labels_df = materialize(labels_df).withColumnRenamed("node", "leader")
        joined_df = lookup_join(
            mapping_df, leader_labels_df, "leader", "left", spread_by="node"
        )
        labels_df = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels_df


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_column: str) -> Column:
        return F.struct(
            F.xxhash64(node_column, F.lit(seed)).alias("rank"),
            F.col(node_column).alias("node"),
        )

    endpoints_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("lower"),
    )
    return endpoints_df.groupBy("node").agg(F.min("lower")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    mapped_df = lookup_join(edges, mapping_df.toDF("a", "a_leader"), "a", spread_by="b")
    mapped_df = lookup_join(
        mapped_df,
        mapping_df.toDF("b", "b_leader"),
        "b",
        spread_by="a",
        derived_from=edges,
    )
    cross_edges = mapped_df.where(F.col("a_leader") != F.col("b_leader"))
    return (
        cross_edges.select(
            F.least("a_leader", "b_leader"), F.greatest("a_leader", "b_leader")
        )
        .toDF("a", "b")
        .distinct()
    )


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    """Run union-find in a single task. The UDF is self-contained, so executors don't need this package."""

    def label_components(batches):
        import numpy as np
        import pyarrow as pa

        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("a", "b") for batch in batches]
        ).dictionary_encode()
        a, b = np.split(endpoints.indices.to_numpy(), 2)
        root = np.arange(len(endpoints.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
        )

    node_type = edges.schema["a"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        label_components, f"node {node_type}, component {node_type}"
    )


def propagate(
    seeds: DataFrame, edges: DataFrame, tolerance: float = 1e-9, max_steps: int = 2000
) -> DataFrame:
    """Solve value(node) = seed(node) + the sum of weight * value(source) over the node's incoming edges.

    ``seeds`` is (node, seed) and ``edges`` is (source, node, weight), with non-negative weights that
    damp every hop by a fixed factor. Each step propagates one more hop. Once the per-hop contributions
    decay at a constant ratio, the remainder is summed in closed form as a geometric series.
    """
    spark = seeds.sparkSession
    iteration_session = clone_session(spark, ITERATION_SETTINGS)
    seeds, edges = materialize(seeds, iteration_session), materialize(
        edges, iteration_session
    )
    hot = HotKeys.find(edges, ["source"])
    num_tasks = _tasks_per_step(spark, seeds.count() + edges.count())
    iteration_session.conf.set("spark.sql.shuffle.partitions", num_tasks)
    seeds = seeds.coalesce(seeds.count() // MAX_TASK_ROWS + 1)
    with _cached(
        hot.scatter(edges, "node").repartition(*hot.join_keys)
    ) as edges, _cached(seeds):
        state = seeds.selectExpr(
            "node", "seed AS value", "seed AS hop", "0d AS earlier_hop"
        )
        initial_seed_terms, seed_terms = (
            seeds.selectExpr("node", "seed", "0d", earlier_hop)
            for earlier_hop in ("seed", "0d")
        )
        for step in range(1, max_steps + 1):
            state = _one_hop_further(
                state, edges, hot, seed_terms if step > 1 else initial_seed_terms
            )
            if step % STEPS_PER_CHECKPOINT == 0:
                state = checkpoint(state)
                if (tail_factor := _estimate_tail_factor(state, tolerance)) is not None:
                    final_value = (F.col("value") + F.col("hop") * tail_factor).alias(
                        "value"
                    )
                    return materialize(state.select("node", final_value), spark)
    raise ArithmeticError(f"Propagation did not converge in {max_steps} steps.")


def _tasks_per_step(spark: SparkSession, rows: int) -> int:
    """Return the fewest tasks that keep the cores busy, since each task reports metrics for a large plan."""
    parallelism = min(rows // MIN_TASK_ROWS + 1, spark.sparkContext.defaultParallelism)
    return min(max(parallelism, rows // MAX_TASK_ROWS + 1), shuffle_partitions(spark))


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Partitions lost to an executor failure are reread from storage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _one_hop_further(
    state: DataFrame, edges: DataFrame, hot: HotKeys, seed_terms: DataFrame
) -> DataFrame:
    """Run one propagation step. ``state`` holds each node's current value and its last two hop contributions."""
    value_columns = ("value", "hop", "earlier_hop")
    sources_df = hot.replicate(state.withColumnRenamed("node", "source")).hint(
        "shuffle_hash"
    )
    contributions_df = edges.join(sources_df, hot.join_keys).selectExpr(
        "node", *[f"weight * {name} AS {name}" for name in value_columns]
    )
    return (
        contributions_df.union(seed_terms)
        .groupBy("node")
        .sum(*value_columns)
        .toDF("node", *value_columns)
    )


def _estimate_tail_factor(state: DataFrame, tolerance: float) -> float | None:
    """Return the sum of the remaining hops as a multiple of the last, or None if decay isn't yet geometric."""
    totals = measure(
        state, value=F.sum("value"), hop=F.sum("hop"), earlier_hop=F.sum("earlier_hop")
    )
    if not totals["hop"]:
        return 0.0
    ratio = totals["hop"] / totals["earlier_hop"]
    residual = measure(
        state, misfit=F.sum(F.abs(F.col("hop") - ratio * F.col("earlier_hop")))
    )["misfit"]
    return (
        ratio / (1 - ratio)
        if residual < tolerance * totals["value"] * (1 - ratio)
        else None
    )
