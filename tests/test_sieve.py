"""Test that non-matching rows are filtered out before a shuffle, even when the key set is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from hireloom.operators import merge
from hireloom.schemas import TableSpec
from hireloom.session import materialize
from hireloom.sources.table import Table
from tests.comparing import assert_rows
from tests.running import get_physical_plan, sql_settings

SPEC = TableSpec("numbers", {"key": "string", "number": "bigint"}, key=("key",))


@pytest.fixture(autouse=True)
def tiny_broadcasts(spark):
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 16}):
        yield


def numbers(spark, start, end, shift=0):
    df = spark.range(start, end).select(F.col("id").cast("string"), F.col("id") + shift)
    return materialize(df.toDF(*SPEC.columns))


@pytest.fixture
def patched(spark, tmp_path):
    table = Table(spark, str(tmp_path), SPEC)
    table.replace(numbers(spark, 0, 5000))
    table.patch(numbers(spark, 4800, 5100, shift=1))
    table.patch(numbers(spark, 4900, 5100, shift=2))
    return table, {(str(i), i + (i >= 4800) + (i >= 4900)) for i in range(5100)}


def test_key_filtered_read_returns_latest_rows_with_few_false_positives(spark, patched):
    table, latest_rows = patched
    actual_rows = [
        tuple(row) for row in table.read_for(numbers(spark, 4750, 5050)).collect()
    ]
    assert (
        {row for row in latest_rows if 4750 <= int(row[0]) < 5050}
        <= set(actual_rows)
        <= latest_rows
    )
    assert len(actual_rows) == len(set(actual_rows)) < 1200


@pytest.mark.parametrize("stored_type", ["bigint", "int"])
def test_unseen_excludes_all_existing_keys(spark, stored_type):
    target_df = numbers(spark, 0, 5000).withColumn(
        "key", F.col("key").cast(stored_type)
    )
    source_df = numbers(spark, 4800, 5100).withColumn(
        "key", F.col("key").cast("bigint")
    )
    assert_rows(
        merge.unseen(target_df, source_df, ["key"], "number"),
        [(i, i) for i in range(5000, 5100)],
    )


def test_initial_load_groups_only_potential_duplicates(spark, monkeypatch):
    original_first_per_key = merge.first_per_key
    row_counts = []
    monkeypatch.setattr(
        merge,
        "first_per_key",
        lambda df, *args: row_counts.append(df.count())
        or original_first_per_key(df, *args),
    )
    source_df = numbers(spark, 0, 5000).union(numbers(spark, 0, 200, shift=-9000))
    expected = [(str(i), i - 9000 * (i < 200)) for i in range(5000)]
    assert_rows(
        merge.unseen(source_df.limit(0), source_df, ["key"], "number"), expected
    )
    assert row_counts[-1] < 1300


def test_patched_table_read_returns_all_rows_while_most_bypass_shuffle(patched):
    table, latest_rows = patched
    assert_rows(table.read(), latest_rows)
    assert "LeftAnti, BuildRight" in get_physical_plan(table.read())
