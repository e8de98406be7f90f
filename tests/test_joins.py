"""Test null-safe joins with both the broadcast and salted strategies."""

import random

from pyspark.sql import functions as F

from loanloom.operators.joins import (
    SkewProfile,
    Lookup,
    join_group_statistics,
    suffix_overlapping_columns,
)
from loanloom.settings import BROADCAST_BYTES
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.made_up import make_df


def test_joins_match_nested_loops_with_hot_keys_on_both_sides(spark, either_scale):
    rng = random.Random(1)
    keys = [None, *range(300)]
    left = list(enumerate([*rng.choices(keys, k=600), *[7] * 300, *[8] * 3]))
    right = list(enumerate([*rng.choices(keys, k=200), *[8] * 150, *[7] * 2]))
    rng.shuffle(left)
    rng.shuffle(right)
    left_df = make_df(spark, left, "row int, key int").repartition(5)
    lookup = Lookup(make_df(spark, right, "entry int, key int").repartition(4), ["key"])

    matched = [
        (row, key, entry)
        for row, key in left
        for entry, right_key in right
        if key == right_key
    ]
    unmatched = [
        (row, key)
        for row, key in left
        if all(key != right_key for _, right_key in right)
    ]
    assert_rows_equal(lookup.matching(left_df), matched)
    assert_rows_equal(lookup.unmatched(left_df), unmatched)
    assert_rows_equal(
        lookup.attach(left_df), matched + [(*row, None) for row in unmatched]
    )


def test_duplicate_rows_of_hot_key_are_spread_across_partitions(spark, as_on_a_cluster):
    skewed_key = F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(40_000, numPartitions=32).select(skewed_key)
    lookup_df = spark.range(40_000).select(
        F.col("id").alias("key"), F.lit("x").alias("found")
    )
    partition_sizes_df = (
        Lookup(lookup_df, ["key"])
        .attach(df)
        .groupBy(F.spark_partition_id(), "found")
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) < 15_000


def test_hot_key_matches_across_int_and_long_join_keys(spark, either_scale):
    df = spark.range(200).select("id", F.lit(7).alias("key"))
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    assert_rows_equal(
        Lookup(lookup_df, ["key"]).attach(df), [(n, 7, 14) for n in range(200)]
    )


def test_join_planning_reuses_statistics_without_running_jobs(spark, as_on_a_cluster):
    df = spark.range(200).select("id", (F.col("id") % 2).alias("key"))
    lookup = Lookup(spark.range(1).toDF("key"), ["key"])
    skew_profile = SkewProfile(df)
    lookup.attach(df, skew_profile)
    spark.sparkContext.addJobTag("planning")
    try:
        joined_df = lookup.attach(df.where("id < 3"), skew_profile)
    finally:
        spark.sparkContext.removeJobTag("planning")
    assert_rows_equal(joined_df, [(0, 0), (1, 1), (2, 0)])
    assert not list(
        spark.sparkContext._jsc.sc().statusTracker().getJobIdsForTag("planning")
    )


def test_uniform_keys_are_joined_without_salting(spark, as_on_a_cluster):
    lookup_df = spark.range(5000).withColumn("found", F.lit(1))
    joined_df = Lookup(lookup_df, ["id"]).attach(spark.range(6000))
    assert "salt" not in get_physical_plan(joined_df)
    assert_rows_equal(joined_df.groupBy("found").count(), [(1, 5000), (None, 1000)])


def test_broadcast_decision_uses_actual_string_size(spark, as_on_a_cluster):
    spark.conf.set(BROADCAST_BYTES.name, "100000")

    def get_join_plan(text_length):
        lookup_df = spark.range(100).withColumn(
            "name", F.repeat(F.lit("x"), text_length)
        )
        return get_physical_plan(Lookup(lookup_df, ["id"]).attach(spark.range(1000)))

    assert "SortMergeJoin" not in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(10_000)


def test_overlapping_columns_get_suffixes(spark):
    left_df = make_df(spark, [], "key int, note string, a int")
    right_df = make_df(spark, [], "key int, NOTE string, b int")
    left_df, right_df = suffix_overlapping_columns(left_df, right_df, ["key"])
    assert (left_df.columns, right_df.columns) == (
        ["key", "note_x", "a"],
        ["key", "NOTE_y", "b"],
    )


def test_missing_global_statistics_are_null(spark):
    joined_df = join_group_statistics(
        spark.range(1), make_df(spark, [], "mean double"), keys=()
    )
    assert_rows_equal(joined_df, [(0, None)])
