"""Summary statistics for multiple columns in one pass, with one row per ``column_name``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numbers import finite, parse_number
from loanloom.operators.distribution import (
    VALUE,
    WEIGHT,
    Distribution,
    stddev,
    mean,
    quartiles,
    value_counts,
)
from loanloom.operators.reshape import COLUMN_NAME, unpivot_columns


def numeric_value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return value counts of the finite numbers in ``columns``, keyed by ``column_name``.

    String columns are parsed once per distinct value rather than once per row.
    """
    dtypes = dict(df.dtypes)
    string_cols = [name for name in columns if dtypes[name] == "string"]
    numeric_cols = [name for name in columns if dtypes[name] != "string"]
    weight_cols = [weight] if weight else []
    count_dfs = []
    for names, dtype, to_number in (
        (string_cols, "string", parse_number),
        (numeric_cols, "double", finite),
    ):
        if names:
            unpivoted_df = unpivot_columns(df, names, VALUE, weight_cols, dtype)
            raw_counts_df = value_counts(unpivoted_df, VALUE, [COLUMN_NAME], weight)
            count_dfs.append(
                value_counts(
                    raw_counts_df, to_number(F.col(VALUE)), [COLUMN_NAME], WEIGHT
                )
            )
    return reduce(DataFrame.union, count_dfs)


def describe_numeric(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of the finite values."""
    counts_df = _add_placeholder_rows(
        numeric_value_counts(df, columns, weight), columns
    )
    return Distribution.from_counts(counts_df, [COLUMN_NAME]).summarize(
        value_count=F.sum(WEIGHT),
        mean=mean(),
        std=stddev(sample=True),
        min_value=F.min(VALUE),
        **quartiles(),
        max_value=F.max(VALUE),
    )


def text_value_counts(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return value counts of ``columns``, keyed by ``column_name``."""
    unpivoted_df = unpivot_columns(df, columns, VALUE, keep=[weight] if weight else [])
    return value_counts(unpivoted_df, VALUE, [COLUMN_NAME], weight)


def describe_text(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``summarize_value_counts`` per column to the output of ``text_value_counts``."""
    return summarize_value_counts(
        _add_placeholder_rows(counts_df, columns), [COLUMN_NAME]
    )


def summarize_value_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count, distinct count and mode per group. Ties go to the smallest value."""
    sort_key = F.struct((-F.col(WEIGHT)).alias("rarity"), VALUE)
    summary_df = counts_df.groupBy(*keys).agg(
        F.sum(WEIGHT).alias("value_count"),
        F.count(VALUE).alias("unique_count"),
        F.min(F.when(F.col(VALUE).isNotNull(), sort_key)).alias("top"),
    )
    mode_cols = {"top_value": F.col("top")[VALUE], "top_count": -F.col("top.rarity")}
    return summary_df.withColumns(mode_cols).drop("top")


def _add_placeholder_rows(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero-weight row per column, so that columns without values appear in the summary."""
    placeholders_df = counts_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias(COLUMN_NAME), F.lit(0).alias(WEIGHT)
    )
    return counts_df.unionByName(placeholders_df, allowMissingColumns=True)
