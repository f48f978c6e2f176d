"""Tests for the CSV, JSON array and JSON Lines readers, using valid and malformed synthetic files."""

import csv
import io
import json
import random
from datetime import date, datetime

import pytest

from hireloom.operators.constraints import RejectedRecords
from hireloom.schemas import SRC_EVENTS, SRC_EVENT_LINES
from hireloom.sources.datasets import (
    with_skills_metadata,
    read_candidate_files,
    read_delivery,
    read_event_feed,
)
from hireloom.sources.event_lines import validate_event_lines, split_event_lines
from hireloom.sources.files import UnreadableSource, read_csv, read_lines
from hireloom.sources.quarantine import Quarantine
from tests.comparing import assert_rows, collect_rows
from tests.made_up import frame, write_files
from tests.running import sql_settings

EVENT_LINE = '{"application_id": "a1", "old_status": null, "new_status": "Hired", "event_timestamp": "2025/01/02"}'


def test_csv_columns_are_resolved_by_header_per_file(spark, tmp_path):
    files = {
        "2025-01-01 [a].csv": "﻿id,name\n1,Zoë\n\n2,\n",
        "2025-01-02+50%.csv": 'extra,"name",id\r\nx, Ari ,3\r\n',
        "empty.csv": "",
        "header-only.csv": "name,id",
    }
    records_df = read_csv(spark, write_files(tmp_path, files), ["id", "name"])
    first_date = date(2025, 1, 1)
    second_date = date(2025, 1, 2)
    assert_rows(
        records_df,
        [
            (1, first_date, "1", "Zoë"),
            (2, first_date, "2", ""),
            (3, second_date, "3", " Ari "),
        ],
    )


def test_csv_distinguishes_missing_fields_from_empty_strings(spark, tmp_path):
    data_dir = write_files(
        tmp_path, {"a.csv": 'a,b,c,unused\n1,,,\n2,\n"3,x"\n4,b,c,d,surplus\n'}
    )
    expected = [("1", "", ""), ("2", "", None), ("3,x", None, None), ("4", "b", "c")]
    assert (
        collect_rows(read_csv(spark, data_dir, ["a", "b", "c"]), "a", "b", "c")
        == expected
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("inner_breaks", [[], ["\r"], ["\n", "\r", "\r\n"]])
def test_csv_round_trips_arbitrary_text(spark, tmp_path, line_end, inner_breaks):
    rng = random.Random(5)
    tokens = [
        '"',
        ",",
        "\\",
        " ",
        "\t",
        "\0",
        "#",
        "'",
        "é",
        "\u2028",
        "\U0001f600",
        "\uffff",
        "null",
        "x",
    ]
    tokens += inner_breaks
    records = [
        [str(i), *("".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in "ab")]
        for i in range(1500)
    ]
    content = ""
    for record in [["no", "a", "b"], *records]:
        csv.writer(buffer := io.StringIO()).writerow(record)
        content += buffer.getvalue().removesuffix("\r\n") + line_end
    result = read_csv(
        spark, write_files(tmp_path, {"a.csv": content}), ["no", "a", "b"]
    )
    assert_rows(result.select("no", "a", "b"), records)


def test_csv_missing_required_column_raises_descriptive_error(spark, tmp_path):
    data_dir = write_files(
        tmp_path, {"good.csv": "id,name\n1,x\n", "bad.csv": "id,Name\n2,y\n"}
    )
    with pytest.raises(
        UnreadableSource, match="bad.csv lacks the required column.*name"
    ):
        read_csv(spark, data_dir, ["id", "name"])


def test_records_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    files = {
        f"{part}.csv": "n\n" + "".join(f"{part * 500 + n + 1}\n" for n in range(500))
        for part in range(3)
    }
    data_dir = write_files(tmp_path, files)
    with sql_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        records_df = read_csv(spark, data_dir, ["n"])
        lines_df = read_lines(spark, data_dir)
    assert records_df.rdd.getNumPartitions() > 3
    assert_rows(
        records_df.select("record_no", "n"), [(n, str(n)) for n in range(1, 1501)]
    )
    assert_rows(
        lines_df.select("record_no", "line_text"),
        enumerate("".join(files.values()).splitlines(), 1),
    )


def test_candidate_files_preserve_skills_of_any_json_type(spark, tmp_path):
    skills_values = [["a", None, 7, "a"], "a,b", {"main": "é"}, 1.5, True, None, []]
    profiles = [
        {"candidate_id": str(i), "skills": skills, "extra": {"email": 1}}
        for i, skills in enumerate(skills_values)
    ]
    minimal_json = '[{"candidate_id": null, "phone": 555}]'
    files = {
        "a.json": json.dumps(profiles, indent=2),
        "b.json": minimal_json,
        "c.json": "[]",
    }
    result = (
        with_skills_metadata(read_candidate_files(spark, write_files(tmp_path, files)))
        .orderBy("record_no")
        .collect()
    )
    assert [json.loads(row.skills) for row in result] == [*skills_values, None]
    assert [
        row.skills_type for row in result
    ] == "array string object number boolean null array null".split()
    assert [row.skill_count for row in result] == [
        4,
        None,
        None,
        None,
        None,
        None,
        0,
        None,
    ]
    assert [(row.candidate_id, row.email, row.phone) for row in result[-2:]] == [
        ("6", None, None),
        (None, None, "555"),
    ]


def test_candidate_file_splits_across_tasks_with_json_delimiters_in_strings(
    spark, tmp_path, as_if_large
):
    rng = random.Random(6)
    names = [
        "".join(rng.choices('{}[]",\\é\n', k=rng.randint(0, 6))) for _ in range(300)
    ]
    profiles = [
        {"first_name": name, "skills": {name: [{}, {"a": name}]}} for name in names
    ]
    data_dir = write_files(
        tmp_path,
        {"a.json": "\N{BYTE ORDER MARK}" + json.dumps(profiles, indent=1) + "\n"},
    )
    with sql_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 5000,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        result = read_candidate_files(spark, data_dir).orderBy("record_no").collect()
    assert [
        {"first_name": row.first_name, "skills": json.loads(row.skills)}
        for row in result
    ] == profiles
    assert result[-1].record_no == len(profiles)


@pytest.mark.parametrize(
    "content",
    [
        '[{"candidate_id": "c1"}, {"candid',
        '[{"candidate_id": "c1"}] x',
        "[1]",
        "plain",
        "[{}]}",
        "[{}{}]",
        "[{}",
        "{}",
    ],
)
def test_malformed_candidate_file_raises_descriptive_error(spark, tmp_path, content):
    with pytest.raises(UnreadableSource, match="broken.json"):
        read_candidate_files(
            spark, write_files(tmp_path, {"fine.json": "[]", "broken.json": content})
        )


def test_candidate_files_preserve_numeric_literals(spark, tmp_path):
    skills_values = [
        '["sql",1e999]',
        "1" * 45,
        '{"x":1.50,"x":-0}',
        '"[1.50]"',
        '["","\\"1\\":2,"]',
    ]
    content = (
        "["
        + ",".join(
            f'{{"phone": 1.10, "skills" : {skills} }}' for skills in skills_values
        )
        + "]"
    )
    result = read_candidate_files(spark, write_files(tmp_path, {"a.json": content}))
    assert_rows(
        result.select("phone", "skills"), [("1.10", skills) for skills in skills_values]
    )


def test_event_lines_preserve_numeric_literals(spark):
    values = [
        "1.50",
        "1e3",
        "1E400",
        "-0.0",
        "12345678901234567890.5",
        "12345678901234567891.5",
        '[1.0,{"2":"3.0"}]',
    ]
    lines_df = frame(
        spark,
        "line_text string",
        [(EVENT_LINE.replace('"a1"', value),) for value in values],
    )
    assert_rows(split_event_lines(lines_df).select("application_id"), zip(values))


def parse_line_with_python(line):
    try:
        event = json.loads(line)
    except ValueError:
        event = None
    if not isinstance(event, dict):
        return "malformed", None, None, None, None
    if set(SRC_EVENTS.fields) - set(event) or event["application_id"] is None:
        return "missing_field", None, None, None, None
    values = [event[field] for field in SRC_EVENTS.fields]
    return "ok", *[
        v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))
        for v in values
    ]


def test_parsing_fuzzed_event_lines_matches_python_json_parser(spark):
    rng = random.Random(7)
    seed_lines = [
        EVENT_LINE,
        '{"new_status":"x","application_id":17,"old_status":[1,{"a":true}],'
        '"event_timestamp":null,"new_status":"\\u00e9"}',
        '{"actor":{"new_status":"Queued"},"application_id":"a1","old_status":"","event_timestamp":false}',
    ]
    lines = {
        *seed_lines,
        "",
        " ",
        "null",
        "[]",
        EVENT_LINE + EVENT_LINE,
        f"{EVENT_LINE},{EVENT_LINE}",
        EVENT_LINE + "]",
        EVENT_LINE.replace('"', "'"),
    }
    for _ in range(2000):
        line = rng.choice(seed_lines)
        offset = rng.randrange(len(line) + 1)
        lines.add(
            line[:offset]
            + rng.choice(["", *'{}[],:" \t\\1x'])
            + line[offset + rng.choice([0, 1, 200]) :]
        )
    result = split_event_lines(
        frame(spark, "line_text string", [(line,) for line in lines])
    )
    assert_rows(result, [(line, *parse_line_with_python(line)) for line in lines])


def test_invalid_feed_lines_are_quarantined_once_with_raw_text(spark, tmp_path):
    feed_df = read_event_feed(
        spark,
        write_files(
            tmp_path, {"event_lines/a.jsonl": f"{EVENT_LINE}\ncut off\n{{}}\n"}
        ),
    )
    quarantine_dir = str(tmp_path / "quarantine")
    with pytest.raises(RejectedRecords, match="2 bad line"):
        validate_event_lines(feed_df, quarantine_dir, strict=True)
    assert not (tmp_path / "quarantine").exists()

    for _ in range(2):
        parsed_df = validate_event_lines(feed_df, quarantine_dir)
    assert collect_rows(parsed_df)[0] == (
        1,
        "ok",
        "a1",
        None,
        "Hired",
        datetime(2025, 1, 2),
    )
    rejected_df = Quarantine(spark, quarantine_dir, SRC_EVENT_LINES).read()
    assert collect_rows(rejected_df, "line_text", "reason") == [
        ("cut off", "malformed"),
        ("{}", "missing_field"),
    ]


def test_missing_source_raises_only_if_required(spark, tmp_path):
    delivery = read_delivery(
        spark, write_files(tmp_path, {"education.csv": ""}), required=["jobs"]
    )
    assert (
        delivery.candidates.isEmpty()
        and delivery.education.select("year_text").isEmpty()
    )
    with pytest.raises(FileNotFoundError, match="jobs.csv"):
        delivery["jobs"]
