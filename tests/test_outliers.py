"""Test outlier rules at their boundaries, and iterative trimming against a NumPy reference."""

import numpy as np
import pytest

from loanloom.operators import outliers
from loanloom.operators.trimming import trim_outliers_iteratively
from loanloom.settings import GROUP_ROWS_PER_TASK
from tests.comparing import assert_rows_equal
from tests.made_up import make_df


@pytest.mark.parametrize(
    ("values", "flagged"),
    [
        ([-2, 1, 2, 3, 6], [-2, 6]),
        ([5, 5, 5, None], [5, 5, 5]),
        ([1, 2, 3], []),
        ([None], []),
    ],
)
def test_values_on_iqr_fences_are_flagged(spark, values, flagged):
    outliers_df = outliers.iqr_outliers(make_df(spark, values, "x long"), "x")
    assert_rows_equal(outliers_df.select("x"), [(x,) for x in flagged])


@pytest.mark.parametrize(
    ("values", "repaired"),
    [
        ([1, 2, 3, 4, 100, None], [1, 2, 3, 4, 3, None]),
        ([1, 2, 3, 4, 6], [1, 2, 3, 4, 6]),
        ([5, 5, 5, 9], [5, 5, 5, 9]),
        ([None], [None]),
    ],
)
def test_only_values_strictly_beyond_three_mads_are_replaced(spark, values, repaired):
    result_df = outliers.replace_mad_outliers(
        make_df(spark, values, "x long"), "x", "repaired"
    )
    assert_rows_equal(
        result_df,
        [(x, expected, x != expected) for x, expected in zip(values, repaired)],
    )


@pytest.mark.parametrize(
    ("values", "found"),
    [
        ([0, 0, 0, 0, 10, None], [(10, 2.0)]),
        ([0, 0, 0, 0, -10], [(-10, -2.0)]),
        ([3, 3], []),
    ],
)
def test_zscores_use_population_stddev(spark, values, found):
    assert_rows_equal(
        outliers.zscore_outliers(make_df(spark, values, "x long"), "x"), found
    )


def test_zscores_are_computed_per_group(spark, either_scale):
    rows = [(None, x) for x in (0, 0, 0, 0, 10)] + [
        ("b", x) for x in (10, 10, 10, 10, 0)
    ]
    outliers_df = outliers.zscore_outliers(
        make_df(spark, rows, "g string, x long"), "x", ["g"]
    )
    assert_rows_equal(outliers_df, [(None, 10, 2.0), ("b", 0, -2.0)])


def test_rejects_column_name_that_collides_with_statistic(spark):
    with pytest.raises(ValueError, match="mean"):
        outliers.zscore_outliers(make_df(spark, [(1, 2.0)], "x long, mean double"), "x")


def reference_trimmed_stats(values):
    inliers, passes = np.array(values), 0
    while (is_outlier := np.abs(inliers - inliers.mean()) > 1.96 * inliers.std()).any():
        inliers, passes = inliers[~is_outlier], passes + 1
    counts = (passes, len(inliers), len(values) - len(inliers))
    return (*counts, inliers.min(), inliers.max(), inliers.mean(), inliers.std())


@pytest.mark.parametrize("values_per_task", [1_000, 30, 0])
def test_trimming_matches_reference_for_any_task_size(
    spark, configure, values_per_task
):
    configure({GROUP_ROWS_PER_TASK.name: values_per_task})
    rng = np.random.default_rng(5)
    groups = {
        "hidden": [*rng.integers(100, 128, 200).tolist(), 150, 160, 900, 1000, 99_999],
        "even": list(range(50)),
        "constant": [4, 4, 4],
        None: [0, 0, 0, 0, -10],
    }
    rows = [(group, x) for group, values in groups.items() for x in (*values, None)]
    result_df = trim_outliers_iteratively(
        make_df(spark, rows, "g string, x long"), "x", ["g"]
    )
    assert_rows_equal(
        result_df,
        [(group, *reference_trimmed_stats(values)) for group, values in groups.items()],
    )


@pytest.mark.parametrize("values_per_task", [1_000, 1])
def test_trimming_keeps_values_exactly_at_threshold(spark, configure, values_per_task):
    configure({GROUP_ROWS_PER_TASK.name: values_per_task})
    rows = [(base, base + x) for base in (0, 2**62) for x in [100] * 2401 + [107] * 625]
    result_df = trim_outliers_iteratively(
        make_df(spark, rows, "g long, x long"), "x", ["g"]
    )
    assert_rows_equal(
        result_df.select("passes", "kept_count", "std"),
        [(0, 3026, 7 * 49 * 25 / 3026)] * 2,
    )


def test_trimming_rejects_threshold_that_could_empty_a_group(spark):
    with pytest.raises(ValueError, match="threshold"):
        trim_outliers_iteratively(
            make_df(spark, [(1, 1)], "g int, x long"), "x", ["g"], threshold=0.5
        )
