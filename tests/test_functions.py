"""Tests for column expressions on numbers, skills, contact details and names. All values are synthetic."""

import json
from decimal import Decimal

from pyspark.sql import functions as F

from hireloom.functions.json_text import as_json_text, json_type, json_value
from hireloom.functions.names import folded_name
from hireloom.functions.numbers import parse_int, rounded_mean
from hireloom.functions.recruiting import (
    clean_department,
    email_key,
    phone_key,
    skill_set,
)
from tests.comparing import assert_rows
from tests.made_up import frame


def assert_maps(spark, transform, expected, column="text"):
    input_df = frame(spark, f"{column} string", [(text,) for text in expected])
    assert_rows(input_df.select(column, transform(F.col(column))), expected.items())


def test_parse_int_accepts_only_plain_32_bit_integers(spark):
    valid_cases = {
        "2019": 2019,
        " +2019  ": 2019,
        "-2147483648": -(2**31),
        "0000000000007": 7,
    }
    assert_maps(
        spark,
        parse_int,
        valid_cases
        | dict.fromkeys(["", "2019.0", "2147483648", "\t1", "1\n", "٣", "1e3", None]),
    )


def test_rounded_mean_rounds_half_up_without_double_rounding(spark):
    cases = [
        (1, 201, "0.00"),
        (1, 200, "0.01"),
        (201, 200, "1.01"),
        (2, 3, "0.67"),
        (9 * 10**18, 10**12, "9000000.00"),
    ]
    totals_df = frame(
        spark, "total bigint, n bigint", [case[:2] for case in cases] + [(None, 0)]
    )
    result_df = totals_df.select("total", "n", rounded_mean(F.col("total"), F.col("n")))
    assert_rows(
        result_df,
        [(total, n, Decimal(mean)) for total, n, mean in cases] + [(None, 0, None)],
    )


def test_clean_department_trims_only_spaces(spark):
    expected = {
        " Data ": "Data",
        "data\t": "data\t",
        "\xa0": "\xa0",
        "  ": "Unknown",
        "": "Unknown",
        None: "Unknown",
    }
    assert_maps(spark, lambda _: clean_department(), expected, column="department")


def test_skill_set_parses_arrays_and_comma_separated_strings(spark):
    valid_cases = {
        '["SQL", " sql ", "a, b", "", null, 7, "7", ["x"], {"y": 1}, true]': [
            "7",
            "a, b",
            "sql",
        ],
        ' ["caf\\u00c9", "\\"can do\\""] ': ['"can do"', "café"],
        '["Go","SQL"," go ",""]': ["go", "sql"],
        '["a\\",\\"b"]': ['a","b'],
        '[",","a"]': [",", "a"],
        '["sql","go",{"x":1,"x":2},1e999]': ["go", "sql"],
        json.dumps(["long"] * 50_000): ["long"],
        '"Go, SQL,,go"': ["go", "sql"],
    }
    empty_or_invalid_inputs = [
        '{"main": "sql"}',
        "[]",
        "null",
        "7",
        "sql",
        '["sql"] x',
        '["sql"',
        "['sql']",
        "",
        None,
    ]
    assert_maps(
        spark, skill_set, valid_cases | dict.fromkeys(empty_or_invalid_inputs, [])
    )


def test_json_value_requires_exactly_one_value(spark):
    valid_cases = {
        " [1] ": "array",
        "{}": "object",
        '"x"': "string",
        "-1.5": "number",
        "false": "boolean",
        "null": "null",
    }
    malformed_inputs = [
        "1 2",
        "1,2",
        "1]",
        '1,{"end":"0"}]',
        "",
        "nul",
        "01",
        "{1:2}",
        "[1.]",
        "+1",
        None,
    ]

    def get_type_if_valid(text_col):
        return F.when(
            json_value(text_col).isNotNull(),
            json_type(as_json_text(json_value(text_col))),
        )

    assert_maps(spark, get_type_if_valid, valid_cases | dict.fromkeys(malformed_inputs))


def test_contact_keys_are_null_for_placeholders(spark):
    assert_maps(
        spark,
        email_key,
        {" A@Example.com ": "a@example.com", "n/a": None, "": None, None: None},
    )
    assert_maps(
        spark,
        phone_key,
        {"+9 (99) 555-0": "9995550", "999555": None, "٣٣٣٣٣٣٣": None, None: None},
    )


def test_normalizes_names_across_case_accents_and_scripts(spark):
    expected = {
        " O'Høvën ": "ohoven",
        "Straße": "strasse",
        "Жанна": "zhanna",
        "Νίκος": "nikos",
        "明": "明",
        "-": None,
    }
    assert_maps(spark, folded_name, expected | {"Zoë": "zoe", None: None})
