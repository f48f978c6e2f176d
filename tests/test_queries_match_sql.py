"""Test that each query with a reference SQL statement returns the same columns, types and rows as that SQL."""

import pytest

from hireloom import plain_sql
from hireloom.catalog import QUERIES
from tests.comparing import assert_matches_sql
from tests.running import force_large_table_plans, run_selected_checks

QUERIES_WITH_SQL = [name for name in QUERIES if plain_sql.has_statement(name)]


def compare_queries_with_sql(request, spark, data_dir):
    return run_selected_checks(
        request,
        lambda name: assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, plain_sql.statement(name)
        ),
    )


@pytest.fixture(scope="module")
def on_realistic(request, spark, small_dir):
    return compare_queries_with_sql(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    with force_large_table_plans(spark):
        return compare_queries_with_sql(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return compare_queries_with_sql(request, spark, empty_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, name, empty_dir
):
    assert QUERIES[name](spark, empty_dir).collect() == []
