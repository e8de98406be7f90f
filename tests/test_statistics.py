"""Tests for quantiles and column summaries, using NumPy as the numeric reference."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from loanloom.operators.describe import (
    describe_numeric,
    describe_text,
    text_value_counts,
)
from loanloom.operators.distribution import Distribution, stddev, mean, quartiles
from tests.comparing import assert_rows_equal
from tests.made_up import make_df

samples_strategy = st.lists(
    st.integers(-5, 5).map(float) | st.floats(-1e4, 1e4), min_size=1, max_size=60
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(groups=st.lists(samples_strategy, min_size=3, max_size=20))
def test_group_statistics_match_numpy(spark, either_scale, groups):
    rows = [(group, x) for group, values in enumerate(groups) for x in (*values, None)]
    distribution = Distribution.of(make_df(spark, rows, "g int, x double"), "x", ["g"])
    summary_df = distribution.summarize(
        **quartiles(), mean=mean(), std=stddev(sample=False)
    )
    expected = [
        (group, *np.percentile(values, [25, 50, 75]), np.mean(values), np.std(values))
        for group, values in enumerate(groups)
    ]
    assert_rows_equal(summary_df, expected)


def test_describe_numeric_ignores_non_numeric_and_non_finite_values(spark):
    rows = [(float(x), f" {x}", None) for x in range(1, 5)]
    rows += [(float("nan"), "NaN", None), (float("-inf"), "1d", 7), (None, None, None)]
    df = make_df(spark, rows, "typed double, text string, lone int").withColumn(
        "none", F.lit("?")
    )
    expected_stats = (4, 2.5, np.std([1, 2, 3, 4], ddof=1), 1, 1.75, 2.5, 3.25, 4)
    assert_rows_equal(
        describe_numeric(df, df.columns),
        [
            ("typed", *expected_stats),
            ("text", *expected_stats),
            ("lone", 1, 7, None, 7, 7, 7, 7, 7),
            ("none", 0, *[None] * 7),
        ],
    )


def test_describe_text_breaks_mode_ties_by_smallest_value(spark):
    rows = [("b", "😀", None), ("a", "￥", None), ("b", None, None)]
    df = make_df(spark, rows, "plain string, tied string, none string")
    assert_rows_equal(
        describe_text(text_value_counts(df, df.columns), df.columns),
        [("plain", 3, 2, "b", 2), ("tied", 2, 2, "￥", 1), ("none", 0, 0, None, None)],
    )
