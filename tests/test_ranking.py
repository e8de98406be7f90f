"""Test top-k selection, running sums and row numbering."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from loanloom.operators.ranking import (
    OrderedGroups,
    add_global_row_number,
    top_k_overall,
    top_k_per_group,
)
from loanloom.operators.reshape import (
    crosstab,
    add_stack_offsets,
    add_group_percentages,
)
from loanloom.settings import GROUP_ROWS_PER_TASK
from tests.comparing import assert_rows_equal
from tests.made_up import make_df


def test_top_k_returns_exactly_k_rows_on_ties(spark):
    df = make_df(spark, [(1, name, 5) for name in "BAC"], "g int, name string, n long")
    per_group_df = top_k_per_group(df, ["g"], [F.desc("n"), "name"], 2, "rank")
    assert_rows_equal(per_group_df.select("name", "rank"), [("A", 1), ("B", 2)])
    assert_rows_equal(top_k_overall(df, "name", "n", 2, "rank"), [("A", 1), ("B", 2)])


def test_running_sums_carry_across_partitions(spark, either_scale):
    rng = random.Random(2)
    groups = rng.choices(
        ["huge", None, *map(str, range(40))], [30, 10, *[1] * 40], k=1500
    )
    rows = [
        (group, position, rng.randint(-5, 50)) for position, group in enumerate(groups)
    ]
    expected = []
    for group in set(groups):
        group_rows = [row for row in reversed(rows) if row[0] == group]
        sums = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_sum, sums[-1]) for row, running_sum in zip(group_rows, sums)
        ]

    df = make_df(spark, rows, "g string, place int, x int")
    ordered_groups = OrderedGroups.of(df, ["g"], [F.desc("place")])
    assert_rows_equal(ordered_groups.running_sums(x=F.col("x")), expected)


def test_rows_are_numbered_in_order_without_gaps(spark, either_scale):
    rng = random.Random(3)
    values = [*rng.choices([None, *range(200)], k=600), *[77] * 600]
    df = make_df(spark, values, "x int").repartition(6)
    numbered_rows = add_global_row_number(
        df, [F.desc_nulls_last("x")], "position"
    ).collect()
    sorted_values = sorted(values, key=lambda x: (x is None, -(x or 0)))
    assert [tuple(row) for row in numbered_rows] == list(enumerate(sorted_values, 1))


def test_skewed_sort_key_is_spread_across_partitions(spark, configure):
    configure({GROUP_ROWS_PER_TASK.name: 1000})
    df = spark.range(8000, numPartitions=16).select((F.col("id") * 0).alias("x"))
    partition_sizes_df = (
        add_global_row_number(df, ["x"], "position")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in partition_sizes_df.collect()) <= 2000


def test_missing_cells_are_null_and_do_not_affect_stack_offsets(spark):
    df = make_df(spark, [("A", 1, 4), ("A", 3, 6)], "name string, year int, n long")
    wide_df = crosstab(df, ["name"], "year", "n", {1: "one", 2: "two", 3: "three"})
    assert_rows_equal(wide_df, [("A", 4, None, 6)])
    stacked_df = add_stack_offsets(df, ["name"], "year", "n", [1, 2, 3])
    assert_rows_equal(stacked_df, [("A", 1, 4, 0), ("A", 2, None, 4), ("A", 3, 6, 4)])


def test_percentages_are_null_when_group_total_is_zero(spark):
    df = make_df(spark, [(1, 5), (1, 3), (2, 4), (2, -4)], "g int, n long")
    expected = [(1, 5, 62.5), (1, 3, 37.5), (2, 4, None), (2, -4, None)]
    assert_rows_equal(add_group_percentages(df, ["g"], percent="n"), expected)
