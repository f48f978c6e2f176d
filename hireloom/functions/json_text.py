"""Strict parsing of JSON string columns.

Spark's JSON functions stop after the first value and ignore trailing content. To validate that the
input is exactly one value, it is parsed inside an array whose last element is a sentinel hashed
from the input: the sentinel is parsed as the second element only if the input is one complete value.

They also coerce numbers to double, and return strings indistinguishable from other serialized values.
So before parsing, each number is quoted and each string is tagged, using random tags to avoid
collisions with the data. After parsing, the tags identify the original type and are stripped.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_OPEN, _CLOSE = (f"~{secrets.token_hex(5)}" for _ in range(2))
_STRING_TAG = _OPEN + _CLOSE

_CHARACTERS = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# Starting at the end of the previous match: field names and punctuation, then a string or number value.
_NEXT_SCALAR = rf'\G((?:[^"0-9-]++|"{_CHARACTERS}"\s*+:)*+)(?:"({_CHARACTERS})"|({_NUMBER}))(?=\s*+(?:[,\]}}]|\z))'


def _marker(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parse_strict(
    text: Column,
    schema: str,
    sentinel_format: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Tag and parse the text as the SQL type ``schema``; null unless it is exactly one such value."""
    tagged = F.regexp_replace(text, _NEXT_SCALAR, f'$1"{_OPEN}$3{_CLOSE}$2"')
    prefix, suffix = sentinel_format.split("%s")
    wrapped = F.concat(
        F.lit("["), tagged, F.lit(f",{prefix}"), _marker(text), F.lit(f"{suffix}]")
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(get_sentinel(F.get(parsed, 1)) == _marker(text), F.get(parsed, 0))

    return evaluate_once(
        F.from_json(wrapped, f"array<{schema}>", STRICT_JSON), unwrap_if_valid
    )


def json_value(text: Column) -> Column:
    """Parse the text as a tagged value; null unless it is exactly one JSON value. JSON null returns 'null'."""
    whitespace = " \t\r\n"
    value = _parse_strict(text, "string", '"%s"', lambda last: last)
    return F.when(F.trim(text, F.lit(whitespace)) == "null", "null").otherwise(value)


def json_elements(text: Column) -> Column:
    """Parse the text as an array of tagged elements; null unless it is exactly one JSON array."""
    return _parse_strict(text, "array<string>", '["%s"]', lambda last: F.get(last, 0))


def json_fields(text: Column) -> Column:
    """Parse the text as top-level (key, tagged value) pairs; null unless it is exactly one JSON object.

    Input order and duplicate keys are preserved. JSON null becomes SQL null.
    """
    return F.map_entries(
        _parse_strict(
            text, "map<string,string>", '{"end":"%s"}', lambda last: last["end"]
        )
    )


def json_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse the text as a struct of tagged ``fields``; null unless it is exactly one JSON object."""
    fields_ddl = ", ".join(f"`{name}` string" for name in (*fields, "_end"))
    return _parse_strict(
        text, f"struct<{fields_ddl}>", '{"_end":"%s"}', lambda last: last["_end"]
    )


def is_string(value: Column) -> Column:
    """Check whether a tagged value is a JSON string."""
    return value.startswith(_STRING_TAG)


def as_plain_text(value: Column) -> Column:
    """Strip tags, returning strings unescaped and other values as JSON with their original number formatting."""
    untagged = F.regexp_replace(
        value, f'{_STRING_TAG}|"?{_OPEN}([0-9eE.+-]++){_CLOSE}"?', "$1"
    )
    return F.when(
        is_string(value), F.substr(value, F.lit(len(_STRING_TAG) + 1))
    ).otherwise(untagged)


def as_json_text(value: Column) -> Column:
    """Serialize a tagged value as JSON."""
    untagged = as_plain_text(value)
    return F.when(is_string(value), F.to_json(untagged.cast("variant"))).otherwise(
        F.coalesce(untagged, F.lit("null"))
    )


def last_field(fields: Column, key: str) -> Column:
    """Return the last (key, value) pair from ``json_fields`` that matches ``key``, or null if there is none."""
    return F.try_element_at(
        F.filter(fields, lambda field: field["key"] == key), F.lit(-1)
    )


def json_type(text: Column) -> Column:
    """Return 'array', 'object', 'string', 'boolean', 'null' or 'number'. The input must be valid, trimmed JSON."""
    first_char = F.left(text, F.lit(1))
    return (
        F.when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .when(first_char.isNotNull(), "number")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once per row however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
