"""Test that models beat simple baselines on held-out data and produce usable output for edge cases."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hireloom import plain_sql
from hireloom.learning import queries
from tests.comparing import assert_rows, open_duckdb
from tests.made_up import generate_edge_case_tables, read_rows, write_tables


def run_reference_sql(data_dir, sql):
    return open_duckdb(data_dir).sql(plain_sql.expand_subqueries(sql)).fetchall()


def test_hire_predictions_meet_auc_threshold_on_test_split(spark, medium_dir):
    test_pdf = (
        queries.predict_hire(spark, medium_dir).where("data_split = 'test'").toPandas()
    )
    positives = test_pdf.is_hired.sum()
    negatives = (~test_pdf.is_hired).sum()
    u_statistic = (
        test_pdf.hire_probability.rank()[test_pdf.is_hired].sum()
        - positives * (positives + 1) / 2
    )
    assert len(test_pdf) >= 1000 and u_statistic / (positives * negatives) >= 0.65


def test_hire_predictions_ignore_names_and_future_outcomes(
    spark, awkward_dir, tmp_path
):
    scores_df = queries.predict_hire(spark, awkward_dir)
    split_expr = "if(apply_date < '2025-06-01', 'train', if(apply_date < '2025-08-01', 'test', 'score'))"
    expected = run_reference_sql(
        awkward_dir,
        f"SELECT application_id, {split_expr}, is_hired FROM "
        + "{{application_lifecycles}}",
    )
    assert_rows(
        scores_df.where(F.col("hire_probability").between(0, 1)).drop(
            "hire_probability"
        ),
        expected,
    )

    tables = generate_edge_case_tables()
    train_ids = {row[0] for row in expected if row[1] == "train"}
    tables["raw_workflow_events"] = [
        row for row in tables["raw_workflow_events"] if row[1] in train_ids
    ]
    tables["raw_candidates"] = [
        (row[0], None, None, None, None, *row[5:]) for row in tables["raw_candidates"]
    ]
    masked_scores_df = queries.predict_hire(spark, write_tables(tmp_path, tables))
    before, after = (
        dict(df.select("application_id", "hire_probability").collect())
        for df in (scores_df, masked_scores_df)
    )
    assert after == pytest.approx(before, abs=1e-6)


def test_days_to_hire_predictions_beat_training_mean_baseline(spark, large_dir):
    hires = (
        queries.predict_days_to_hire(spark, large_dir)
        .where("data_split != 'score'")
        .toPandas()
    )
    test_pdf = hires[hires.data_split == "test"]
    train_mean = hires[hires.data_split == "train"].actual_days.mean()
    assert (test_pdf.predicted_days - test_pdf.actual_days).abs().mean() <= 0.9 * (
        test_pdf.actual_days - train_mean
    ).abs().mean()


def test_days_to_hire_is_predicted_for_every_application(spark, awkward_dir):
    result = queries.predict_days_to_hire(spark, awkward_dir).where(
        F.col("predicted_days").between(0, 1000)
    )
    expected = run_reference_sql(
        awkward_dir, "SELECT application_id, days FROM {{placed_applications}}"
    )
    assert_rows(result.select("application_id", "actual_days"), expected)


@pytest.mark.parametrize(
    ("data", "accuracy"), [("medium_dir", 0.55), ("large_dir", 0.7)]
)
def test_department_suggestions_meet_accuracy_threshold(spark, request, data, accuracy):
    test_df = queries.suggest_missing_departments(
        spark, request.getfixturevalue(data)
    ).where("data_split = 'test'")
    assert (
        np.mean(
            [row.department == row.suggested_department for row in test_df.collect()]
        )
        >= accuracy
    )


def test_department_suggestions_ignore_case_and_handle_blank_titles(spark, tmp_path):
    titles = [
        ("Data Analyst", "Data"),
        ("Data Engineer", "Data"),
        ("Straßenbauer", "Works"),
        ("Chef", "Later"),
    ]
    titles += [("STRASSENBAUER", ""), ("", " "), (None, None)]
    posted_dates = {"Later": date(2025, 7, 1)}
    jobs = [
        (str(i), title, department, posted_dates.get(department), None, None, None)
        for i, (title, department) in enumerate(titles)
    ]
    result = queries.suggest_missing_departments(
        spark, write_tables(tmp_path, {"raw_jobs": jobs})
    ).orderBy("job_id")
    assert [
        row.suggested_department for row in result.collect()
    ] == "Data Data Works Data Works Data Data".split()


def test_candidate_segments_explain_part_of_skill_variance(spark, medium_dir):
    skills_pdf = pd.DataFrame(
        run_reference_sql(medium_dir, "FROM {{candidate_skills}}")
    )
    vectors = pd.crosstab(skills_pdf[0], skills_pdf[1])
    result = (
        queries.segment_candidates(spark, medium_dir)
        .toPandas()
        .set_index("candidate_id")
    )
    assert (result.segment.isna() == (result.skill_count == 0)).all() and set(
        result.segment.dropna()
    ) <= set(range(12))
    assert (result.skill_count[vectors.index] == vectors.sum(axis=1)).all()
    centroids = vectors.groupby(result.segment[vectors.index]).transform("mean")
    assert ((vectors - centroids) ** 2).values.sum() <= 0.9 * (
        (vectors - vectors.mean()) ** 2
    ).values.sum()


def test_forecast_beats_trailing_daily_mean_baseline(spark, large_dir):
    counts = Counter(
        run_reference_sql(
            large_dir, "SELECT department, apply_date FROM {{placed_applications}}"
        )
    )
    model_error = baseline_error = 0
    for department, day, actual, forecast in queries.forecast_applications(
        spark, large_dir
    ).collect():
        assert actual == counts[department, day]
        baseline = (
            sum(
                counts[department, date(2025, 9, 1) - timedelta(lag)]
                for lag in range(1, 29)
            )
            / 28
        )
        model_error = model_error + abs(forecast - actual)
        baseline_error = baseline_error + abs(baseline - actual)
    assert model_error < 0.85 * baseline_error


def test_forecast_covers_four_weeks_for_every_department_with_history(
    spark, awkward_dir
):
    sql = """
        SELECT DISTINCT department, DATE '2025-09-01' + unnest(range(28))::INT
        FROM {{placed_applications}} WHERE department IS NOT NULL AND apply_date < '2025-09-01'
    """
    result = queries.forecast_applications(spark, awkward_dir).where(
        F.col("forecast").between(0, 100)
    )
    assert_rows(
        result.select("department", "forecast_date"),
        run_reference_sql(awkward_dir, sql),
    )


def test_identity_resolution_links_duplicate_profiles_but_not_distinct_people(
    spark, medium_dir, tmp_path
):
    # Synthetic profiles injected into the dataset: four people with name variants, plus unrelated candidates.
    injected_profiles = {
        "one 1": ("Zhanna", "Orlova", "zhanna@example.com", None, '["SQL"]'),
        "one 2": (
            "Жанна",
            "Орлова",
            " ZHANNA@example.com",
            "+999 000 111 2222",
            '["go"]',
        ),
        "one 3": ("ZHÁNNA ", "Orlva", "n/a", "999.000.111.2222", None),
        "two 1": ("Akira", "Moritake", "akira@example.com", "+999 000 333 4444", None),
        "two 2": ("アキラ", "モリタケ", "akira@example.com", None, None),
        "housemate": ("Pia", "Lindqvist", None, "+999 000 333 4444", None),
        "stranger 1": ("Omar", "Haddad", "no.reply@example.com", None, None),
        "stranger 2": ("Ines", "Duarte", "no.reply@example.com", None, None),
        "blank": (None, None, None, None, None),
        "three 1": ("Catrin", "Vossberg", None, "+999 000 555 6666", None),
        "between": ("Erik", "Dahlqvist", None, "+999 000 555 6666", None),
        "three 2": ("Katrin", "Vossberg", None, "+999 000 555 6666", None),
        "four 1": ("Carola", "Wendtner", None, "+999 000 777 8888", None),
        "four 2": ("Karola", "Wendtner", None, "+999 000 777 8888", None),
    }
    table_names = ("raw_candidates", "raw_education")
    tables = {
        name: [tuple(row.values()) for row in read_rows(medium_dir, name)]
        for name in table_names
    }
    timestamps = [datetime(2025, 1, day) for day in range(1, 20)]
    tables["raw_candidates"] += [
        (key, *fields, ts, ts)
        for (key, fields), ts in zip(injected_profiles.items(), timestamps)
    ]
    # The fourth person shares a phone number with many colleagues, so only a later degree links their two profiles.
    colleagues = [
        (f"desk {i}", "E" + "ab" * i, "Xy" * i, None, "+999 000 777 8888")
        for i in range(1, 30)
    ]
    tables["raw_candidates"] += [(*fields, None, None, None) for fields in colleagues]
    degrees = [(-1, "four 1", 1990), (-2, "four 1", 1994), (-3, "four 2", 1994)]
    tables["raw_education"] += [
        (education_id, key, "MSc", "Polar Institute", year, None)
        for education_id, key, year in degrees
    ]
    result = queries.match_candidate_identities(
        spark, write_tables(tmp_path, tables)
    ).collect()
    identities = {row.candidate_id: row for row in result}
    assert len(identities) == len(result) == len(tables["raw_candidates"])
    expected = (
        ["one 1"] * 3
        + ["two 1"] * 2
        + ["housemate", "stranger 1", "stranger 2", "blank"]
    )
    expected += ["three 1", "between", "three 1", "four 1", "four 1"]
    assert [identities[key].person_id for key in injected_profiles] == expected
    assert identities["one 3"][-5:] == (
        "Zhanna",
        "Orlova",
        "ZHANNA@example.com",
        "999.000.111.2222",
        ["go", "sql"],
    )

    sql = "SELECT list(candidate_id) FROM raw_candidates GROUP BY lower(trim(email)) HAVING count(*) = 2"
    assert (
        np.mean(
            [
                identities[a].person_id == identities[b].person_id
                for ((a, b),) in run_reference_sql(medium_dir, sql)
            ]
        )
        > 0.95
    )


def test_injected_anomalous_histories_rank_highest(spark, tmp_path):
    rng = random.Random(10)
    normal = {
        f"a{i}": [
            ("Applied", 0),
            ("Screening", rng.uniform(2, 4)),
            ("Rejected", rng.uniform(7, 9)),
        ]
        for i in range(300)
    }
    anomalous = {
        "skips": [("Applied", 0), ("Hired", 3), ("Rejected", 8)],
        "slow": [("Applied", 0), ("Screening", 200), ("Rejected", 205)],
        "loops": [("Applied", 0)]
        + [(("Screening", "Rejected")[i % 2], 3 + 5 * i) for i in range(400)],
        "silent": [],
        "untimed": [("Applied", 0)] + [("Hired", None)] * 500,
        "mismatched": normal["a0"],
    }
    start, events = datetime(2025, 1, 1), []
    for application_id, history in (normal | anomalous).items():
        for (old_status, _), (new_status, day) in zip(
            [("Offer" if application_id == "mismatched" else None, 0), *history],
            history,
        ):
            events.append(
                (
                    len(events),
                    application_id,
                    old_status,
                    new_status,
                    None if day is None else start + timedelta(day),
                    None,
                )
            )
    tables = {
        "raw_applications": [
            (application_id, "j", "c", start.date(), None, None)
            for application_id in normal | anomalous
        ],
        "raw_workflow_events": events,
    }
    result = (
        queries.score_unusual_histories(spark, write_tables(tmp_path, tables))
        .orderBy("review_rank")
        .collect()
    )
    assert len(result) == 306 and all(math.isfinite(row.score) for row in result)
    assert (result[0].application_id, result[0].event_count) == ("untimed", 501)
    assert {row.application_id: row.reason for row in result[1:6]} == {
        "skips": "rare_move",
        "slow": "odd_timing",
        "loops": "event_count",
        "silent": "event_count",
        "mismatched": "flawed_record",
    }
