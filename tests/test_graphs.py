"""Tests for connected components, job ranks and hire probabilities against reference computations."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import numpy as np
import pytest

from hireloom.analytics import queries
from hireloom.analytics.hire_chance import hire_chance_by_status
from hireloom.functions.recruiting import FINAL_STATUSES
from hireloom.operators import graph
from hireloom.operators.graph import connected_components, propagate
from hireloom.sources.datasets import read_raw
from tests.comparing import assert_rows, open_duckdb, collect_rows
from tests.made_up import frame, write_tables
from tests.running import sql_settings


@pytest.mark.parametrize("last_task_edges", [40, 10_000])
def test_connected_components_of_chains_stars_and_cycles(spark, last_task_edges):
    node_ids = [str(n) for n in random.Random(6).sample(range(1000), 230)]
    chain = node_ids[:150]
    star = node_ids[150:220]
    cycle = node_ids[220:]
    pair = ["", "é"]
    edges = [
        *pairwise(chain),
        *[(star[0], leaf) for leaf in star],
        *pairwise(cycle * 2),
        tuple(pair),
    ]
    components = defaultdict(list)
    for node, component in connected_components(
        frame(spark, "a string, b string", edges), last_task_edges
    ).collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, [chain, star, cycle, pair])
    )


def test_propagate_raises_on_non_convergence(spark):
    seeds_df = frame(spark, "node int, seed double", [(1, 1.0)])
    with pytest.raises(ArithmeticError):
        propagate(
            seeds_df,
            frame(spark, "source int, node int, weight double", [(1, 1, 1.0)]),
            max_steps=8,
        )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_propagate_caps_partitions_at_core_count_for_medium_graph(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    partition_counts = []
    nodes_df = spark.range(20_000 * num_cores)
    edges_df = nodes_df.selectExpr("id AS source", "id AS node", "0.5d AS weight")
    monkeypatch.setattr(
        graph,
        "_one_hop_further",
        lambda _, partitioned_df, *args: partition_counts.append(
            partitioned_df.rdd.getNumPartitions()
        ),
    )
    with sql_settings(
        spark, {"spark.sql.shuffle.partitions": 4 * num_cores}
    ), pytest.raises(ArithmeticError):
        propagate(
            nodes_df.selectExpr("id AS node", "1d AS seed"), edges_df, max_steps=1
        )
    assert partition_counts == [num_cores]


def expected_absorption_probabilities(data_dir):
    transitions = defaultdict(Counter)
    for department, old_status, new_status in open_duckdb(data_dir).sql("""
        SELECT department, old_status, new_status
        FROM raw_workflow_events JOIN raw_applications USING (application_id) JOIN raw_jobs USING (job_id)
        WHERE old_status IS NOT NULL AND new_status IS NOT NULL
    """).fetchall():
        department = (department or "").strip(" ") or "Unknown"
        transitions[department, old_status][department, new_status] += 1
        transitions.setdefault((department, new_status), Counter())
    probabilities = {state: float(state[1] == "Hired") for state in transitions}
    for _ in range(500):
        for state, outgoing in transitions.items():
            if outgoing and state[1] not in FINAL_STATUSES:
                probabilities[state] = (
                    sum(probabilities[target] * n for target, n in outgoing.items())
                    / outgoing.total()
                )
    return [
        (*state, transitions[state].total(), probabilities[state])
        for state in transitions
    ]


def test_hire_probabilities_match_iterative_reference(spark, awkward_dir):
    assert_rows(
        queries.hire_chance_by_status(spark, awkward_dir),
        expected_absorption_probabilities(awkward_dir),
    )


def test_departments_with_many_statuses_are_solved_by_elimination(spark, awkward_dir):
    raw = read_raw(spark, awkward_dir)
    result_df = hire_chance_by_status(
        raw.jobs, raw.applications, raw.events, max_direct_statuses=3
    )
    assert_rows(result_df, expected_absorption_probabilities(awkward_dir))


@pytest.mark.parametrize("max_direct_statuses", [4000, 1, 0])
def test_hire_probabilities_with_closed_and_nearly_closed_cycles(
    spark, tmp_path, max_direct_statuses
):
    transitions = [("A", "B"), ("B", "A")] * 20_000 + [
        ("A", "Hired"),
        ("A", "Rejected"),
        ("A", "X"),
        ("A", "X"),
    ]
    transitions += [("X", "Y"), ("Y", "X"), ("Hired", "Withdrawn")]
    tables = {
        "raw_jobs": [("j", None, "Data", None, None, None, None)],
        "raw_applications": [("a", "j", "c", None, None, None)],
        "raw_workflow_events": [
            (i, "a", *transition, datetime(2025, 1, 1), None)
            for i, transition in enumerate(transitions)
        ],
    }
    raw = read_raw(spark, write_tables(tmp_path, tables))
    probabilities_df = hire_chance_by_status(
        raw.jobs, raw.applications, raw.events, max_direct_statuses
    )
    rows = collect_rows(probabilities_df, "status", "hire_chance")
    zero_probabilities = dict.fromkeys(["X", "Y", "Rejected", "Withdrawn"], 0)
    assert dict(rows) == pytest.approx(
        {"A": 0.25, "B": 0.25, "Hired": 1} | zero_probabilities
    )
