"""Probability of an eventual hire from each status, modeling observed transitions as an absorbing Markov chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.analytics.departments import events_with_department
from hireloom.functions.numbers import or_zero
from hireloom.functions.recruiting import FINAL_STATUSES, HIRED
from hireloom.operators.joins import lookup_join
from hireloom.session import materialize

# A department within these limits is solved in one task, with a matrix of at most 128 MB. Larger
# ones are first reduced by distributed state elimination. Both methods are exact, even with cycles.
MAX_DIRECT_STATUSES = 4000
MAX_DIRECT_TRANSITIONS = 500_000

FROM = ["department", "old_status"]
TO = ["department", "new_status"]


def hire_chance_by_status(
    jobs: DataFrame,
    applications: DataFrame,
    events: DataFrame,
    max_direct_statuses: int = MAX_DIRECT_STATUSES,
) -> DataFrame:
    """Compute the outgoing transition count and the probability of reaching Hired per department and status."""
    transition_events = events.where(
        F.col("old_status").isNotNull() & F.col("new_status").isNotNull()
    )
    transitions = materialize(
        events_with_department(transition_events, applications, jobs)
        .groupBy("department", "old_status", "new_status")
        .agg(F.count("*").alias("moves"))
    )
    hire_probs = _solve_hire_chances(
        transitions.where(~F.col("old_status").isin(*FINAL_STATUSES)),
        max_direct_statuses,
    )
    endpoints = F.array(
        F.struct(
            F.col("old_status").alias("status"), F.col("moves").alias("moves_out")
        ),
        F.struct(F.col("new_status").alias("status"), F.lit(0).alias("moves_out")),
    )
    return (
        transitions.select("department", F.inline(endpoints))
        .groupBy("department", "status")
        .agg(F.sum("moves_out").alias("moves_out"))
        .join(hire_probs, ["department", "status"], "left")
        .withColumn("hire_chance", _hire_chance_for("status"))
    )


def _solve_hire_chances(edges: DataFrame, max_direct_statuses: int) -> DataFrame:
    """Eliminate statuses until every department fits the direct solver, then solve and back-substitute."""
    is_large = (F.count_distinct("old_status") > max_direct_statuses) | (
        F.count("*") > MAX_DIRECT_TRANSITIONS
    )
    eliminated_edges = []
    while not (
        large_depts := edges.groupBy("department")
        .agg(is_large.alias("is_large"))
        .where("is_large")
    ).isEmpty():
        # Drop self-loops, which don't affect absorption probabilities.
        edges = edges.where(F.col("old_status") != F.col("new_status"))
        dept_edges = lookup_join(
            edges,
            large_depts,
            "department",
            "left_semi",
            spread_by=["old_status", "new_status"],
        )
        edges, out_edges = _eliminate_statuses(
            edges, materialize(_select_independent_statuses(dept_edges))
        )
        eliminated_edges.append(out_edges)

    hire_probs = _solve_directly(edges)
    for out_edges in reversed(eliminated_edges):
        hire_probs = materialize(hire_probs)
        target_probs = lookup_join(
            out_edges,
            hire_probs.toDF(*TO, "hire_chance"),
            TO,
            "left",
            spread_by="old_status",
        )
        weighted_prob = F.sum(F.col("share") * _hire_chance_for("new_status"))
        hire_probs = hire_probs.union(target_probs.groupBy(*FROM).agg(weighted_prob))
    return hire_probs


def _hire_chance_for(status_col: str) -> Column:
    return F.when(F.col(status_col) == HIRED, 1.0).otherwise(or_zero("hire_chance"))


def _select_independent_statuses(edges: DataFrame) -> DataFrame:
    """Select an independent set of statuses, each with its ``total`` outgoing edge weight.

    A status is selected if its fill-in cost (in-degree times out-degree) is the lowest among its neighbors.
    """
    endpoints = edges.selectExpr(
        "department", "stack(2, old_status, moves, new_status, NULL) AS (status, moves)"
    )
    cost = F.struct(
        F.count("moves") * F.count_if(F.col("moves").isNull()),
        F.xxhash64("status"),
        "status",
    )
    costs = endpoints.groupBy("department", "status").agg(
        cost.alias("cost"), F.sum("moves").alias("total")
    )
    costs = materialize(costs.where(F.col("total").isNotNull()))
    pairs = lookup_join(
        edges, costs.drop("total").toDF(*FROM, "old_cost"), FROM, spread_by="new_status"
    )
    pairs = lookup_join(
        pairs,
        costs.drop("total").toDF(*TO, "new_cost"),
        TO,
        spread_by="old_status",
        derived_from=edges,
    )
    excluded = pairs.select(
        "department", F.greatest("old_cost", "new_cost")["status"].alias("status")
    ).distinct()
    return (
        costs.join(excluded, ["department", "status"], "left_anti")
        .drop("cost")
        .toDF(*FROM, "total")
    )


def _eliminate_statuses(
    edges: DataFrame, statuses: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the edges rerouted around ``statuses``, and those statuses' outgoing edges with probability ``share``."""
    joined = materialize(
        lookup_join(edges, statuses, FROM, "left", spread_by="new_status")
    )
    is_outgoing = F.col("total").isNotNull()
    out_edges = joined.where(is_outgoing).select(
        *FROM, "new_status", (F.col("moves") / F.col("total")).alias("share")
    )
    rerouted = lookup_join(
        joined.where(~is_outgoing),
        out_edges.toDF(*TO, "beyond", "share"),
        TO,
        "left",
        spread_by="old_status",
    )
    weight = F.sum(F.col("moves") * F.coalesce("share", F.lit(1.0))).alias("moves")
    return (
        materialize(
            rerouted.groupBy(
                *FROM, F.coalesce("beyond", "new_status").alias("new_status")
            ).agg(weight)
        ),
        out_edges,
    )


def _solve_directly(edges: DataFrame) -> DataFrame:
    """Solve each department's linear system. The UDF is self-contained, so executors don't need this package."""
    hired = HIRED

    def solve(group_key, transitions):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        statuses = pc.unique(transitions["old_status"])
        source, target = (
            pc.index_in(transitions[name], statuses).fill_null(-1).to_numpy()
            for name in ("old_status", "new_status")
        )
        weights = transitions["moves"].to_numpy()
        transition_probs = weights / np.bincount(source, weights)[source]
        direct_probs = np.bincount(
            source,
            transition_probs * pc.equal(transitions["new_status"], hired).to_numpy(),
        )
        matrix = np.zeros((len(statuses), len(statuses)))
        matrix[source[target >= 0], target[target >= 0]] = transition_probs[target >= 0]

        # A cycle with no exit would make the system singular, so include only statuses that can reach Hired.
        can_reach = frontier = direct_probs > 0
        while frontier.any():
            frontier = matrix[:, frontier].any(axis=1) & ~can_reach
            can_reach = can_reach | frontier
        probs = np.zeros(len(statuses))
        probs[can_reach] = np.linalg.solve(
            np.eye(can_reach.sum()) - matrix[np.ix_(can_reach, can_reach)],
            direct_probs[can_reach],
        )
        departments = pa.repeat(group_key[0], len(statuses))
        return pa.table(
            {
                "department": departments,
                "status": statuses,
                "hire_chance": probs.clip(0, 1),
            }
        )

    return edges.groupBy("department").applyInArrow(
        solve, "department string, status string, hire_chance double"
    )
