"""Test that skew-aware joins and windows match native Spark results while distributing hot keys across tasks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hireloom.operators.joins import lookup_join, prefilter_by_keys
from hireloom.operators.ranking import exact_median, with_rank_by_count, top_k
from hireloom.operators.sequences import (
    SlicedWindow,
    first,
    lead,
    length,
    row_number,
    previous,
)
from hireloom.operators.skew import HotKeys
from tests.comparing import assert_rows
from tests.made_up import frame
from tests.running import get_physical_plan, sql_settings

# Split skewed groups as finely as a session with this many shuffle partitions would.
MANY_PARTITIONS = {"spark.sql.shuffle.partitions": 1024}


@pytest.fixture(scope="module")
def rows(spark):
    """Return skewed data: about a third of the keys are 'hot', a sixth are null, and `time` has many ties."""
    rng = random.Random(4)
    keys = ["hot", "hot", None, "few", "few", "few"]
    times = [None, 1, 2, 2, 3]
    values = [None, *range(40)]
    data = [
        (rng.choice(keys), rng.choice(times), i, rng.choice(values)) for i in range(900)
    ]
    data = [
        (f"k{rng.randrange(200)}" if key == "few" else key, *rest)
        for key, *rest in data
    ]
    return frame(spark, "key string, time int, id int, value int", data)


def get_max_group_size(df, *columns):
    return df.groupBy(*columns).count().agg(F.max("count")).first()[0]


def test_sliced_window_matches_native_window(spark, rows, as_if_large):
    with sql_settings(spark, MANY_PARTITIONS):
        sliced_window = SlicedWindow.of(rows, ["key"], ["time", "id"])
    assert get_max_group_size(sliced_window.frame, "key", "_slice") <= 10

    window = Window.partitionBy("key").orderBy("time", "id")
    window_functions = [
        F.lag("value"),
        F.lead("value"),
        F.first("value"),
        F.row_number(),
    ]
    expected = rows.select(
        "*",
        *[f.over(window) for f in window_functions],
        F.count("*").over(Window.partitionBy("key")),
    )
    result = sliced_window.add(
        a=previous("value"),
        b=lead("value"),
        c=first("value"),
        d=row_number(),
        e=length(),
    )
    assert_rows(result.rows, expected)


def test_physical_plan_stays_small_with_thousands_of_slices(spark, as_if_large):
    df = spark.range(60_000).withColumn("key", F.lit("hot"))
    with sql_settings(spark, MANY_PARTITIONS):
        sliced_window = SlicedWindow.of(df, ["key"], ["id"])
    assert sliced_window.frame.select("_slice").distinct().count() > 5000
    numbered_df = sliced_window.add(no=row_number()).rows
    assert len(get_physical_plan(numbered_df)) < 30_000
    assert numbered_df.where("no = id + 1").count() == 60_000


def test_sliced_window_skips_slices_emptied_by_filter(rows, as_if_large):
    predicate = F.col("value") < 2
    result = (
        SlicedWindow.of(rows, ["key"], ["time", "id"])
        .where(predicate)
        .add(before=previous("id"), no=row_number())
        .rows
    )
    window = Window.partitionBy("key").orderBy("time", "id")
    assert_rows(
        result,
        rows.where(predicate).select(
            "*", F.lag("id").over(window), F.row_number().over(window)
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_native_join(spark, rows, how, as_if_large):
    lookup_df = frame(
        spark,
        "key string, label int",
        [("hot", 0), (None, 1), *[(f"k{n}", n) for n in range(0, 300, 2)]],
    )
    assert_rows(
        lookup_join(rows, lookup_df, "key", how, spread_by="id"),
        rows.join(lookup_df, "key", how),
    )


def test_salting_splits_hot_keys_into_small_groups(spark, rows, as_if_large):
    with sql_settings(spark, MANY_PARTITIONS):
        hot_keys = HotKeys.find(rows, ["key"])
    assert (
        get_max_group_size(hot_keys.scatter(rows, "id"), *hot_keys.join_keys)
        < 25
        < 250
        < get_max_group_size(rows, "key")
    )


def test_hot_key_detection_is_cached_per_table_and_key(spark, tmp_path, as_if_large):
    spark.range(500).selectExpr("id", "least(id, 100) AS key").write.parquet(
        path := str(tmp_path / "rows")
    )
    hot_keys = HotKeys.find(spark.read.parquet(path), ["key"])
    assert (
        hot_keys.hashes_by_shards
        and HotKeys.find(spark.read.parquet(path), ["key"]) is hot_keys
    )
    assert not HotKeys.find(
        spark.read.parquet(path).where("id < 100"), ["key"]
    ).hashes_by_shards


def test_join_with_small_table_does_not_shuffle_large_table(spark):
    large_df = spark.range(100_000).withColumn("double", F.col("id") * 2)
    small_df = spark.range(-2, 3)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1000}):
        assert "Exchange hashpartitioning" not in get_physical_plan(
            prefilter_by_keys(large_df, small_df, ["id"])
        )
        joined_df = lookup_join(small_df, large_df, "id", "left", spread_by="id")
        assert_rows(joined_df, [(-2, None), (-1, None), (0, 0), (1, 2), (2, 4)])


def test_prefilter_is_skipped_when_keys_exceed_broadcast_threshold(spark):
    large_df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 40)
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 5000}):
        assert prefilter_by_keys(large_df, keys_df, ["id"]) is large_df


def test_top_k_applies_group_limit_before_shuffle(rows):
    assert "3, Partial" in get_physical_plan(top_k(rows, ["key"], ["id"], 3, "rank"))


def test_rank_by_count_matches_native_rank(rows, as_if_large):
    non_null_df = rows.dropna()
    native_rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("value")))
    assert_rows(
        with_rank_by_count(non_null_df, ["key"], "value", "rank", spread_by="id"),
        non_null_df.select("*", native_rank),
    )


@pytest.mark.parametrize("bucket_width", [1, 7, 100])
def test_exact_median_returns_lower_median(rows, bucket_width):
    keyed_df = rows.where(F.col("key").isNotNull())
    groups = (
        keyed_df.groupBy("key").agg(F.sort_array(F.collect_list("value"))).collect()
    )
    expected = [
        (key, values[(len(values) - 1) // 2]) for key, values in groups if values
    ]
    assert_rows(
        exact_median(keyed_df, ["key"], "value", bucket_width, spread_by="id"), expected
    )
