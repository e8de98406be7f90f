"""Exact quantiles and moments of a column, overall or per group.

Spark's ``percentile`` collects all distinct values of a group in one buffer. This module first
aggregates rows into value counts, then computes a large group's cumulative counts in slices, so
neither a hot value nor a group with billions of distinct values overloads a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import join_group_statistics
from loanloom.operators.ranking import OrderedGroups

VALUE = "value"
WEIGHT = "weight"


def value_counts(
    df: DataFrame,
    value: Column | str,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the row count (or summed ``weight``) for each group and non-null value."""
    values_df = df.select(*keys, value, weight or F.lit(1)).toDF(*keys, VALUE, WEIGHT)
    # Drop null values by filtering on the aggregated weight. A filter on the value would be pushed
    # below the aggregation, where it would evaluate a parsed or derived value a second time.
    total_weight = F.sum(F.when(F.col(VALUE).isNotNull(), F.col(WEIGHT))).alias(WEIGHT)
    return (
        values_df.groupBy(*keys, VALUE)
        .agg(total_weight)
        .where(F.col(WEIGHT).isNotNull())
    )


@dataclass(frozen=True)
class Distribution:
    """Ordered value counts that can be summarized with this module's aggregate expressions."""

    keys: Sequence[str]
    groups: OrderedGroups

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value: Column | str,
        keys: Sequence[str] = (),
        weight: str | None = None,
    ) -> "Distribution":
        """Build a distribution from the non-null values of a column."""
        return cls.from_counts(value_counts(df, value, keys, weight), keys)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, keys: Sequence[str] = ()
    ) -> "Distribution":
        """Build a distribution from a DataFrame of ``keys``, ``value`` and ``weight``.

        The input may include extra columns for the summary to sum, and a null value with weight 0.
        """
        return cls(keys, OrderedGroups.of(counts_df, keys, [VALUE]))

    @property
    def counts(self) -> DataFrame:
        """The value counts. Reading them does not rescan the source."""
        return self.groups.rows

    def cumulative(self) -> DataFrame:
        """Return the value counts with ``running_weight`` and the group's ``overall_weight``."""
        weighted_value = F.zeroifnull(F.col(VALUE).cast("double") * F.col(WEIGHT))
        return self.groups.running_sums(weight=F.col(WEIGHT), mass=weighted_value)

    def summarize(self, **aggregates: Column) -> DataFrame:
        """Return one row per group, with a column for each named aggregate."""
        agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
        return self.cumulative().groupBy(*self.keys).agg(*agg_exprs)

    def summarize_with_mad(self, **aggregates: Column) -> DataFrame:
        """Like ``summarize``, plus ``median`` and ``mad`` (unscaled median absolute deviation)."""
        summary_df = self.summarize(median=median(), **aggregates)

        def to_absolute_deviations(counts_df: DataFrame) -> DataFrame:
            joined_df = join_group_statistics(counts_df, summary_df, self.keys)
            return joined_df.withColumn(VALUE, F.abs(F.col(VALUE) - F.col("median")))

        deviations = Distribution(
            self.keys, self.groups.transform(to_absolute_deviations)
        )
        passthrough_aggs = {name: F.max(name) for name in ("median", *aggregates)}
        return deviations.summarize(mad=median(), **passthrough_aggs)


def quantile(numerator: int, denominator: int) -> Column:
    """Return the linearly interpolated ``numerator / denominator`` quantile.

    The position is computed with integer arithmetic. With a double such as 0.7, rounding error
    could put it just below the correct row, which would move that row's value into the next bin.
    """
    position = f"(overall_weight - 1) * {numerator}"
    lower = (
        f"min(if(running_weight * {denominator} > {position}, double({VALUE}), NULL))"
    )
    upper = f"min(if((running_weight - 1) * {denominator} >= {position}, double({VALUE}), NULL))"
    remainder = f"max({position} % {denominator})"
    return F.expr(f"{lower} + ({upper} - {lower}) * {remainder} / {denominator}")


def median() -> Column:
    """Return the median, averaging the two middle values when the count is even."""
    return quantile(1, 2)


def quartiles() -> dict[str, Column]:
    """Return the ``p25``, ``p50`` and ``p75`` aggregates."""
    return {"p25": quantile(1, 4), "p50": median(), "p75": quantile(3, 4)}


def mean() -> Column:
    """Return the arithmetic mean."""
    return F.max(_group_mean())


def stddev(sample: bool) -> Column:
    """Return the sample (null for fewer than two values) or population standard deviation."""
    deviation = F.col(VALUE) - _group_mean()
    return F.sqrt(
        F.try_divide(
            F.sum(deviation * deviation * F.col(WEIGHT)), F.sum(WEIGHT) - int(sample)
        )
    )


def _group_mean() -> Column:
    return F.try_divide("overall_mass", "overall_weight")
