"""Pivoting, unpivoting, group percentages and stack offsets for pre-aggregated data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.numbers import percent_of, round_percent, sum_or_zero

COLUMN_NAME = "column_name"


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_col: str,
    keep: Sequence[str] = (),
    data_type: str = "string",
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value_col``, retaining the ``keep`` columns.

    Values are cast to ``data_type``.
    """
    cast_cols = [F.col(name).cast(data_type).alias(name) for name in columns]
    return df.select(*keep, *cast_cols).unpivot(
        list(keep), list(columns), COLUMN_NAME, value_col
    )


def sum_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column, keeping the column names."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.drop(*keys).columns)
    )


def crosstab(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    measure: str,
    names_by_value: Mapping[object, str],
) -> DataFrame:
    """Sum ``measure`` into one row per ``index`` and one column per entry of ``names_by_value``.

    Missing combinations are null, not 0. This takes one shuffle, whereas ``pivot`` takes two.
    """
    if not names_by_value:
        return df.select(*index).distinct()
    sums = (
        F.sum(F.when(F.col(column) == value, F.col(measure)))
        for value in names_by_value
    )
    return df.groupBy(*index).agg(*sums).toDF(*index, *names_by_value.values())


def add_group_percentages(
    df: DataFrame, keys: Sequence[str], **measures: str
) -> DataFrame:
    """Add, for each ``name=measure``, the row's rounded percentage of its group's total."""
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            name: round_percent(percent_of(F.col(measure), F.sum(measure).over(window)))
            for name, measure in measures.items()
        }
    )


def add_stack_offsets(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    measure: str,
    series: Sequence[object],
) -> DataFrame:
    """Return one row per ``index`` and value in ``series``, with a ``stack_offset`` column.

    The offset is the sum of ``measure`` over the preceding series values. A missing combination has
    a null measure and adds nothing to later offsets.
    """
    layers = [
        F.struct(
            F.lit(value).alias(column),
            F.sum(F.when(F.col(column) == value, F.col(measure))).alias(measure),
            sum_or_zero(
                F.when(F.col(column).isin(*series[:position]), F.col(measure))
            ).alias("stack_offset"),
        )
        for position, value in enumerate(series)
    ]
    stacked_df = df.groupBy(*index).agg(F.array(*layers).alias("layers"))
    return stacked_df.select(*index, F.inline("layers"))
