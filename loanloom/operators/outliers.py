"""IQR, MAD and z-score outlier detection, over a whole table or per group.

Statistics ignore nulls, and a null is never an outlier. Pass a column that may contain NaN through
``finite`` first.

Quartiles of integer columns such as amounts are multiples of 0.25, which doubles represent exactly.
For a non-integer column, or a threshold such as 2.3, the bounds are computed with exact arithmetic
instead, so that each rule run on its own agrees with ``add_outlier_flags``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loanloom.functions.logic import holds
from loanloom.operators.distribution import Distribution, quantile, value_counts
from loanloom.operators.joins import join_group_statistics
from loanloom.operators.limits import (
    compute_zscore_bounds,
    compute_iqr_bounds,
    is_out_of_range,
    compute_outlier_bounds,
)

# Conventional thresholds, in IQRs, median absolute deviations and standard deviations respectively.
IQR_MULTIPLIER = 1.5
MAD_THRESHOLD = 3.0
Z_THRESHOLD = 1.96

FENCE_COLUMNS = ("lower_fence", "upper_fence")
OUTLIER_FLAG_COLUMNS = ("iqr_outlier", "mad_outlier", "zscore_outlier")


def fence_columns(
    p25: Column, p75: Column, multiplier: float = IQR_MULTIPLIER
) -> dict[str, Column]:
    """Return ``lower_fence`` and ``upper_fence``, ``multiplier`` IQRs beyond the quartiles."""
    margin = (p75 - p25) * multiplier
    return {"lower_fence": p25 - margin, "upper_fence": p75 + margin}


def is_iqr_outlier(value: Column) -> Column:
    """Return true at or beyond the row's fences. With an IQR of 0, every value is an outlier."""
    return holds((value <= F.col("lower_fence")) | (value >= F.col("upper_fence")))


def is_mad_outlier(value: Column, threshold: float = MAD_THRESHOLD) -> Column:
    """Return true if ``value`` is over ``threshold`` MADs from the median, unless ``mad`` is 0."""
    return holds(
        (F.col("mad") > 0) & (F.abs(value - F.col("median")) > F.col("mad") * threshold)
    )


def compute_iqr_fences(
    distribution: Distribution, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute the lower and upper IQR fences for each group of a distribution."""
    return distribution.summarize(
        **fence_columns(quantile(1, 4), quantile(3, 4), multiplier)
    )


def iqr_outliers(
    df: DataFrame,
    column: str,
    keys: Sequence[str] = (),
    multiplier: float = IQR_MULTIPLIER,
) -> DataFrame:
    """Return the rows at or beyond their group's IQR fences, with the fence columns added."""
    distribution = Distribution.of(df, column, keys)
    value = F.col(column)
    if _is_exact_in_doubles(df, column, multiplier):
        bounds_df = compute_iqr_fences(distribution, multiplier)
        is_outlier = is_iqr_outlier(value)
    else:
        bounds_df = compute_iqr_bounds(distribution, multiplier)
        is_outlier = is_out_of_range(value, F.col("iqr_range"))
    return (
        join_group_statistics(df, bounds_df, keys)
        .where(is_outlier)
        .select(*df.columns, *FENCE_COLUMNS)
    )


def replace_mad_outliers(
    df: DataFrame,
    column: str,
    repaired: str,
    keys: Sequence[str] = (),
    threshold: float = MAD_THRESHOLD,
) -> DataFrame:
    """Add ``repaired``, with MAD outliers set to the group median, and a ``replaced`` flag."""
    distribution = Distribution.of(df, column, keys)
    value = F.col(column)
    if _is_exact_in_doubles(df, column, threshold):
        stats_df = distribution.summarize_with_mad()
        is_outlier = is_mad_outlier(value, threshold)
    else:
        bounds_df = compute_default_bounds(distribution, threshold)
        stats_df = bounds_df.select(*keys, "median", "mad_range")
        is_outlier = is_out_of_range(value, F.col("mad_range"))
    return join_group_statistics(df, stats_df, keys).select(
        *df.columns,
        F.when(is_outlier, F.col("median")).otherwise(value).alias(repaired),
        is_outlier.alias("replaced"),
    )


def zscore_outliers(
    df: DataFrame, column: str, keys: Sequence[str] = (), threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return the rows whose absolute z-score exceeds ``threshold``, with a ``z_score`` column.

    Uses the population standard deviation. The comparison is exact: a value on the bound is not an
    outlier, regardless of partitioning.
    """
    bounds_df = compute_zscore_bounds(value_counts(df, column, keys), keys, threshold)
    value = F.col(column)
    z_score = F.try_divide(value - F.col("mean"), F.col("std")).alias("z_score")
    is_outlier = (value < F.col("lowest")) | (value > F.col("highest"))
    return (
        join_group_statistics(df, bounds_df, keys)
        .where(is_outlier)
        .select(*df.columns, z_score)
    )


def compute_default_bounds(
    distribution: Distribution, threshold: float = MAD_THRESHOLD
) -> DataFrame:
    """Run ``compute_outlier_bounds`` with the defaults; ``threshold`` overrides the MAD rule's."""
    return compute_outlier_bounds(distribution, IQR_MULTIPLIER, threshold, Z_THRESHOLD)


def outlier_flags(value: Column, bounds: Column) -> dict[str, Column]:
    """Return one flag per rule, given a struct of the ``compute_default_bounds`` columns."""
    return {
        flag: is_out_of_range(value, bounds[flag.replace("outlier", "range")])
        for flag in OUTLIER_FLAG_COLUMNS
    }


def add_outlier_flags(
    df: DataFrame, column: str, distribution: Distribution
) -> DataFrame:
    """Add one flag per rule, comparing ``column`` to its group's exact ``distribution`` bounds."""
    keys = distribution.keys
    bounds_df = compute_default_bounds(distribution)
    flags = outlier_flags(F.col(column), F.struct(*bounds_df.drop(*keys).columns))
    return (
        join_group_statistics(df, bounds_df, keys)
        .withColumns(flags)
        .select(*df.columns, *OUTLIER_FLAG_COLUMNS)
    )


def _is_exact_in_doubles(df: DataFrame, column: str, threshold: float) -> bool:
    """Return whether a rule is exact in double precision, assuming values below 10**13."""
    return (
        isinstance(df.select(column).schema[0].dataType, IntegralType)
        and threshold % 0.5 == 0
    )
