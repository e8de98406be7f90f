"""Exact per-group bounds for each outlier rule.

Spark aggregates each group's power sums and the required order statistics into one row. A UDF then
computes the bounds with exact rational arithmetic. A range is a struct of the ``lowest`` and
``highest`` non-outlier values, or null if the rule flags no values.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.logic import holds, all_not_null
from loanloom.operators.distribution import VALUE, WEIGHT, Distribution
from loanloom.operators.exact import (
    Grid,
    Moments,
    as_written,
    nearest_double,
    power_sums,
)
from loanloom.operators.joins import join_group_statistics
from loanloom.operators.ranking import OrderedGroups
from loanloom.workspace import checkpoint, ship_package


def is_out_of_range(value: Column, bounds: Column) -> Column:
    """Return true if ``value`` is outside ``bounds``, and false if either is null."""
    return holds((value < bounds["lowest"]) | (value > bounds["highest"]))


def compute_zscore_bounds(
    counts_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Compute each group's ``mean``, ``std`` and z-score bounds (``lowest`` and ``highest``)."""
    _validate_thresholds(threshold)
    grid = Grid.of(counts_df.schema[VALUE].dataType)

    def compute_bounds(sums: list) -> tuple:
        moments = Moments.from_sums(sums)
        return (
            moments.mean,
            moments.std,
            *grid.within(*moments.reach(threshold, grid.step)),
        )

    schema = f"mean double, std double, lowest {grid.kind}, highest {grid.kind}"
    return _apply_per_group(
        _filter_nonempty_groups(power_sums(counts_df, keys)),
        keys,
        compute_bounds,
        schema,
    )


def compute_iqr_bounds(distribution: Distribution, multiplier: float) -> DataFrame:
    """Compute each group's ``iqr_range`` and its two fences, rounded to the nearest double."""
    _validate_thresholds(multiplier)
    grid = Grid.of(distribution.counts.schema[VALUE].dataType)

    def compute_bounds(count: int, neighbours: list) -> tuple:
        fences = _exact_fences(_exact_quartiles(count, neighbours), multiplier)
        return *map(nearest_double, fences), grid.within(*fences, strictly=True)

    stats_df = distribution.summarize(
        _count=F.sum(WEIGHT), around=_quartile_neighbours(1, 2, 3)
    )
    schema = f"lower_fence double, upper_fence double, iqr_range {_range_type(grid)}"
    return _apply_per_group(
        stats_df.where(all_not_null("_count")),
        distribution.keys,
        compute_bounds,
        schema,
    )


def compute_outlier_bounds(
    distribution: Distribution,
    multiplier: float,
    mad_threshold: float,
    z_threshold: float,
) -> DataFrame:
    """Compute each group's ``median``, ``iqr_range``, ``mad_range`` and ``zscore_range``."""
    _validate_thresholds(multiplier, mad_threshold, z_threshold)
    keys = distribution.keys
    counts_df = distribution.counts
    grid = Grid.of(counts_df.schema[VALUE].dataType)

    def compute_bounds(sums: list, neighbours: list, mad_values: list) -> tuple:
        moments = Moments.from_sums(sums)
        quartiles = _exact_quartiles(moments.count, neighbours)
        median = quartiles[1]
        mad = sum(abs(Fraction(value) - median) for value in mad_values) / 2
        max_deviation = mad * as_written(mad_threshold)
        return (
            float(median),
            grid.within(*_exact_fences(quartiles, multiplier), strictly=True),
            (
                grid.within(median - max_deviation, median + max_deviation)
                if mad
                else None
            ),
            grid.within(*moments.reach(z_threshold, grid.step)),
        )

    neighbours_df = checkpoint(
        distribution.summarize(around=_quartile_neighbours(1, 2, 3))
    )
    joined_df = join_group_statistics(
        counts_df.select(*keys, VALUE, WEIGHT), neighbours_df, keys
    )
    stats_df = power_sums(counts_df, keys)
    for extra_stats_df in (
        neighbours_df,
        _find_mad_values(joined_df.where(all_not_null(VALUE)), keys, grid),
    ):
        stats_df = stats_df.unionByName(extra_stats_df, allowMissingColumns=True)
    agg_exprs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in ("sums", "around", "distant")
    )
    range_type = _range_type(grid)
    schema = f"median double, iqr_range {range_type}, mad_range {range_type}, zscore_range {range_type}"
    return _apply_per_group(
        _filter_nonempty_groups(stats_df.groupBy(*keys).agg(*agg_exprs)),
        keys,
        compute_bounds,
        schema,
    )


def _quartile_neighbours(*quartiles: int) -> Column:
    """Return an aggregate of the values at the floor and ceiling of each quartile's rank."""
    ranks = (
        f"((overall_weight - 1) * {k} + {offset}) div 4"
        for k in quartiles
        for offset in (0, 3)
    )
    in_rank_range = f"BETWEEN running_weight - {WEIGHT} AND running_weight - 1"
    return F.array(
        *(F.expr(f"max(if({rank} {in_rank_range}, {VALUE}, NULL))") for rank in ranks)
    )


def _find_mad_values(df: DataFrame, keys: Sequence[str], grid: Grid) -> DataFrame:
    """Return, as ``distant``, the two middle values by absolute deviation from the median.

    No value lies between the median's two neighbours, so the distance from the nearer one gives the
    same ordering. A difference of doubles plus its rounding error is exact (Knuth's two-sum).
    """
    value = F.col(VALUE)
    median_low = F.col("around")[2]
    median_high = F.col("around")[3]
    data_type = "decimal(20)" if grid.kind == "bigint" else "double"
    a = F.when(value >= median_high, value).otherwise(median_low).cast(data_type)
    b = -F.when(value >= median_high, median_high).otherwise(value).cast(data_type)
    rounded_sum = a + b
    error = (a - (rounded_sum - (rounded_sum - a))) + (b - (rounded_sum - a))
    distances_df = df.withColumns({"_distance": rounded_sum, "_error": error})
    ordered_groups = OrderedGroups.of(
        distances_df.drop("around"), keys, ["_distance", "_error", VALUE]
    )
    return Distribution(keys, ordered_groups).summarize(distant=_quartile_neighbours(2))


def _exact_quartiles(count: int, neighbours: Sequence[float]) -> list[Fraction]:
    return [
        _interpolate(*neighbours[2 * k - 2 : 2 * k], Fraction((count - 1) * k % 4, 4))
        for k in (1, 2, 3)
    ]


def _exact_fences(
    quartiles: Sequence[Fraction], multiplier: float
) -> tuple[Fraction, Fraction]:
    p25, _, p75 = quartiles
    margin = (p75 - p25) * as_written(multiplier)
    return p25 - margin, p75 + margin


def _interpolate(lower: float, upper: float, fraction: Fraction) -> Fraction:
    return Fraction(lower) + (Fraction(upper) - Fraction(lower)) * fraction


def _range_type(grid: Grid) -> str:
    return f"struct<lowest {grid.kind}, highest {grid.kind}>"


def _filter_nonempty_groups(stats_df: DataFrame) -> DataFrame:
    return stats_df.where(F.size("sums") > 0)


def _apply_per_group(
    stats_df: DataFrame, keys: Sequence[str], func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` as a UDF to the non-key columns of each group's row."""
    ship_package(stats_df.sparkSession)
    bounds = F.udf(func, schema, useArrow=False)(*stats_df.drop(*keys).columns).alias(
        "limits"
    )
    return stats_df.select(*keys, bounds).select(*keys, "limits.*")


def _validate_thresholds(*thresholds: float) -> None:
    if not all(0 <= threshold < float("inf") for threshold in thresholds):
        raise ValueError(
            f"thresholds must be finite and not negative, but got {thresholds}"
        )
