"""Duplicate detection, deduplication and latest-version selection. Comparisons are null-safe."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import Lookup, SparseLookup
from loanloom.settings import (
    GROUP_ROWS_PER_TASK,
    KEY_ROWS_PER_TASK,
    get_shuffle_partitions,
)
from loanloom.workspace import checkpoint

_LOAD_BUCKETS = 1024


def aggregate_per_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Group and aggregate by nearly unique keys, bounding the number of keys per task.

    Map-side aggregation would hold every key of a split in memory without shrinking the shuffle,
    so rows are repartitioned first, with a partition count based on the row count. Only skewed
    hash buckets are aggregated before the shuffle, which keeps hot keys from overloading one task.
    """
    spark = df.sparkSession
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_LOAD_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    max_rows = max(1, KEY_ROWS_PER_TASK.get(spark))
    if total_rows <= max_rows:
        return df.groupBy(*keys).agg(*aggregates)
    is_skewed = bucket.isin(
        [
            n
            for n, size in bucket_sizes.items()
            if size > total_rows / _LOAD_BUCKETS + max_rows
        ]
    )
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(total_rows / max_rows)
    )
    unskewed_df = (
        df.where(~is_skewed)
        .repartition(num_partitions, *keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return unskewed_df.union(df.where(is_skewed).groupBy(*keys).agg(*aggregates))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row, with their ``row_count``."""
    counts_df = aggregate_per_key(df, keys, F.count("*").alias("row_count"))
    return counts_df.where(F.col("row_count") > 1)


def deduplicate_with_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows with a ``copies`` count and a ``key_conflict`` flag.

    ``key_conflict`` is true if a different row has the same key. Duplicate keys are found first
    from the key columns alone, so only their rows need a full comparison.
    """
    joined_df = SparseLookup(checkpoint(duplicate_keys(df, keys)), keys).attach(df)
    key_count = F.col("row_count")
    unique_df = joined_df.where(key_count.isNull()).select(
        *df.columns, F.lit(1), F.lit(False)
    )
    deduplicated_df = (
        joined_df.where(key_count.isNotNull())
        .groupBy(*df.columns, key_count)
        .agg(F.count("*").alias("copies"))
        .select(
            *df.columns, "copies", (F.col("copies") < key_count).alias("key_conflict")
        )
    )
    return deduplicated_df.union(unique_df)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its value in ``count_col``, spreading large counts across tasks."""
    num_copies = F.col(count_col)
    max_rows = max(1, GROUP_ROWS_PER_TASK.get(df.sparkSession))
    remaining_copies = F.explode(F.sequence(num_copies, F.lit(1), F.lit(-max_rows)))
    split_df = df.where(num_copies > max_rows).withColumn(count_col, remaining_copies)
    chunks_df = df.where(num_copies <= max_rows).union(
        split_df.repartition(get_shuffle_partitions(df.sparkSession))
    )
    repeat_array = F.array_repeat(
        F.lit(True), F.least(num_copies, F.lit(max_rows)).cast("int")
    )
    return chunks_df.withColumn(count_col, F.explode(repeat_array)).drop(count_col)


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing_df``. Keys must be unique.

    ``df`` is used as the lookup side of the join, so that a small batch never triggers a shuffle
    of a large history.
    """
    matched_keys_df = Lookup(df.select(*keys), keys).matching(existing_df.select(*keys))
    return Lookup(checkpoint(matched_keys_df), keys).unmatched(df)


def newest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row for each key, ordered by the ``version`` columns with nulls lowest.

    The ``summed`` columns are instead summed over all rows of the key. Because this is an
    aggregation, each task shuffles one candidate per key regardless of how many versions it holds.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *summed)]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version)).alias("winner"),
        *(F.sum(name).alias(name) for name in summed),
    )
    return latest_df.select(
        *(f"winner.{name}" if name in value_cols else name for name in df.columns)
    )
