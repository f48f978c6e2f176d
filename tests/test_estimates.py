"""Tests that approximate queries match exact or brute-force results within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from hireloom import plain_sql
from hireloom.estimates import queries
from hireloom.operators import similarity
from hireloom.operators.similarity import find_nearest_sets, find_overlapping_sets
from tests.comparing import assert_rows, open_duckdb
from tests.made_up import frame, read_rows
from tests.running import force_large_table_plans


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir, sql):
    return open_duckdb(data_dir).sql(plain_sql.expand_subqueries(sql)).fetchall()


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, item in pairs:
        groups[key].add(item)
    return groups


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2) if exact else estimate == 0


def test_time_to_status_rank_error_is_within_half_a_percent(spark, folder):
    sql = """
        SELECT department, new_status, list_sort(list(date_diff('microsecond', apply_date, event_timestamp) // 1000000))
        FROM {{complete_events}} JOIN {{placed_applications}} USING (application_id)
        WHERE department IS NOT NULL AND event_timestamp >= apply_date GROUP BY 1, 2
    """
    groups = {
        (department, status): durations
        for department, status, durations in run_reference_sql(folder, sql)
    }
    for department, status, count, *estimates in queries.approx_time_to_status(
        spark, folder
    ).collect():
        durations = groups.pop((department, status))
        assert count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_left(durations, estimate) <= (quantile + 0.005) * count
            assert bisect_right(durations, estimate) >= (quantile - 0.005) * count
    assert not groups


def test_distinct_applicants_are_within_five_percent(spark, folder):
    sql = """
        SELECT department, date_trunc('month', apply_date)::DATE AS month, count(*), count(DISTINCT candidate_id)
        FROM {{placed_applications}} WHERE department IS NOT NULL AND apply_date IS NOT NULL GROUP BY CUBE (1, 2)
    """
    exact_counts = {row[:2]: row[2:] for row in run_reference_sql(folder, sql)}
    for row in queries.approx_distinct_applicants(spark, folder).collect():
        applications, applicants = exact_counts.pop(row[:2])
        assert row.applications == applications and is_close(row.applicants, applicants)
    assert not exact_counts


def test_active_applications_are_within_five_percent(spark, folder):
    events = run_reference_sql(
        folder,
        "SELECT event_timestamp::DATE d, application_id FROM raw_workflow_events WHERE d NOTNULL",
    )
    active_by_day = group_by_key(events)
    counts = Counter(day for day, _ in events)
    rows = queries.approx_active_applications(spark, folder).collect()
    assert (
        len(rows)
        == len({row.activity_date for row in rows})
        == (max(counts) - min(counts)).days + 1
    )
    for day, event_count, *estimates in rows:
        assert event_count == counts[day]
        for window_days, estimate in zip((1, 7, 28), estimates):
            assert is_close(
                estimate,
                len(
                    set().union(
                        *[
                            active_by_day[day - timedelta(lag)]
                            for lag in range(window_days)
                        ]
                    )
                ),
            )


def test_finds_all_dominant_keys_with_exact_counts(spark, folder):
    expected = []
    for name in (
        "raw_workflow_events.application_id",
        "raw_applications.job_id",
        "raw_applications.candidate_id",
    ):
        table, column = name.split(".")
        counts = Counter(row[column] for row in read_rows(folder, table))
        total = counts.total()
        expected += [
            (name, value, count, total)
            for value, count in counts.items()
            if count * 200 >= total
        ]
    assert_rows(queries.approx_dominant_keys(spark, folder), expected)


def compute_similarity_ratio(sets, neighbours, k=5):
    """Validate neighbour scores and ranks, then return their total Jaccard similarity relative to the exact top k."""
    neighbours_by_key = defaultdict(list)
    for key, other_key, jaccard, rank in neighbours:
        assert (
            key != other_key
            and jaccard
            == len(sets[key] & sets[other_key]) / len(sets[key] | sets[other_key])
            > 0
        )
        neighbours_by_key[key].append((-jaccard, other_key, rank))
    for ranked in neighbours_by_key.values():
        assert [rank for *_, rank in sorted(ranked)] == list(
            range(1, len({other_key for _, other_key, _ in ranked}) + 1)
        )
        assert len(ranked) <= k

    items = sorted(set().union(*sets.values()))
    membership = np.array(
        [[item in item_set for item in items] for item_set in sets.values()], np.float32
    )
    intersection_sizes = membership @ membership.T
    sizes = membership.sum(axis=1)
    similarities = intersection_sizes / (
        sizes + sizes[:, None] - intersection_sizes
    ) - np.eye(len(sets))
    return sum(row[2] for row in neighbours) / np.sort(similarities)[:, -k:].sum()


@pytest.mark.parametrize(
    ("sizes", "vocabulary", "share"),
    [((1, 8), 20, 0.999999), ((5, 14), 60, 0.93), ((20, 60), 300, 0.9)],
)
def test_nearest_sets_accuracy_across_set_sizes(spark, sizes, vocabulary, share):
    rng = random.Random(8)
    sets = {
        str(i): set(map(str, rng.sample(range(vocabulary), rng.randint(*sizes))))
        for i in range(600)
    }
    sets |= {f"copy{i}": sets["0"] for i in range(30)}
    result_df = find_nearest_sets(
        frame(
            spark,
            "id string, items array<string>",
            [(k, sorted(s)) for k, s in sets.items()],
        ),
        5,
    )
    assert compute_similarity_ratio(sets, result_df.collect()) >= share


def test_nearest_sets_do_not_materialize_subsets_and_are_unchanged_by_skew_splitting(
    spark, monkeypatch
):
    rng = random.Random(8)
    original_materialize = similarity.materialize
    materialized_dfs = []
    rows = [
        (str(i), sorted(map(str, rng.sample(range(14), rng.randint(1, 8)))))
        for i in range(300)
    ]
    sets_df = frame(
        spark,
        "id string, items array<string>",
        rows + [(f"copy{i}", ["0"]) for i in range(1500)],
    )
    monkeypatch.setattr(
        similarity,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    expected = find_nearest_sets(sets_df, 2).collect()
    assert max(df.count() for df in materialized_dfs) <= 2 * 1800
    with force_large_table_plans(spark):
        assert_rows(find_nearest_sets(sets_df, 2), expected)


def test_nearest_sets_accuracy_on_many_large_low_similarity_sets(spark):
    rng = random.Random(8)
    sets = {
        str(i): set(map(str, rng.sample(range(2000), rng.randint(20, 40))))
        for i in range(4000)
    }
    result_df = find_nearest_sets(
        frame(
            spark,
            "id string, items array<string>",
            [(k, sorted(s)) for k, s in sets.items()],
        ),
        5,
    )
    assert compute_similarity_ratio(sets, result_df.collect()) >= 0.93


def compute_exact_overlaps(members, min_similarity=0.5, min_shared=3):
    pairs = combinations(sorted(group_by_key(members).items()), 2)
    overlaps = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in pairs
    ]
    return [
        row for row in overlaps if row[2] >= min_shared and row[3] >= min_similarity
    ]


def test_finds_all_overlapping_jobs(spark, medium_dir):
    expected = compute_exact_overlaps(
        run_reference_sql(
            medium_dir, "SELECT job_id, candidate_id FROM raw_applications"
        )
    )
    assert expected
    assert_rows(queries.approx_overlapping_jobs(spark, medium_dir), expected)


@pytest.mark.parametrize(
    ("min_similarity", "min_shared"), [(0.5, 3), (0.3, 1), (0.8, 5)]
)
def test_overlapping_sets_match_brute_force(
    spark, min_similarity, min_shared, as_if_large
):
    rng = random.Random(9)
    sets = {
        str(i): [0, 100 + i, *rng.choices(range(25), k=rng.randint(1, 50))]
        for i in range(90)
    }
    members = [(key, item) for key, items in sets.items() for item in items]
    result_df = find_overlapping_sets(
        frame(spark, "id string, item int", members), min_similarity, min_shared
    )
    assert_rows(result_df, compute_exact_overlaps(members, min_similarity, min_shared))


@pytest.mark.parametrize(("agencies", "jobs_per_applicant"), [(3, 1), (3, 2), (5, 2)])
def test_agencies_applying_to_all_jobs_do_not_cause_candidate_pair_explosion(
    spark, monkeypatch, agencies, jobs_per_applicant
):
    num_jobs = 8000
    candidate_pair_dfs = []
    original_candidate_pairs = similarity._candidate_pairs
    members = [
        (job, -agency - 1) for job in range(num_jobs) for agency in range(agencies)
    ]
    members += [
        (
            (job + application_index * (applicant_index + 1)) % num_jobs,
            4 * job + applicant_index,
        )
        for job in range(num_jobs)
        for applicant_index in range(4)
        for application_index in range(jobs_per_applicant)
    ]
    members += [(num_jobs, applicant) for job, applicant in members if job == 0]

    def capture_candidate_pairs(*args):
        candidate_pair_dfs.append(original_candidate_pairs(*args))
        return candidate_pair_dfs[-1]

    monkeypatch.setattr(similarity, "_candidate_pairs", capture_candidate_pairs)
    result_df = find_overlapping_sets(frame(spark, "id int, item int", members), 0.5, 3)
    assert_rows(result_df, [(0, num_jobs, agencies + 4 * jobs_per_applicant, 1.0)])
    assert candidate_pair_dfs[0].count() < 20
