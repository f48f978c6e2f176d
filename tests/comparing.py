"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "array<struct<degree:string,institution:string,year:int>>": (
        'STRUCT(degree VARCHAR, institution VARCHAR, "year" INTEGER)[]'
    ),
}


def open_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each recruiting table in ``data_dir``."""
    connection = duckdb.connect()
    for path in [
        *Path(data_dir).glob("raw_*.parquet"),
        *Path(data_dir).glob("src_*.parquet"),
    ]:
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def plain(value):
    """Recursively convert rows, lists and structs to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, in a deterministic order."""
    return sort_rows(df.select(*columns) if columns else df)


def sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        map(plain, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that the rows match in any order, with a tolerance of 1e-9 for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as DuckDB's result for ``sql``."""
    with open_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        columns = [
            (name, DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
        ]
        expected_columns = list(zip(expected.columns, map(str, expected.types)))
        assert (
            columns == expected_columns
        ), f"got {columns}, expected {expected_columns}"
        assert_rows(df, expected.fetchall())


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
