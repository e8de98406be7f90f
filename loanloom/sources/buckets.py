"""Hash-bucketed storage for selective key lookups without a full table scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import Lookup

BUCKET = "key_bucket"
_NUM_BUCKETS = 2**14


def in_buckets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash bucket of ``keys`` and cluster by it so each bucket is written contiguously."""
    return (
        rows.withColumn(BUCKET, _bucket(keys))
        .repartition(BUCKET)
        .sortWithinPartitions(BUCKET)
    )


def lookup_by_keys(bucketed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a table written with ``in_buckets`` to the keys in ``keys_df``, which must be unique.

    Predicate pushdown skips Parquet row groups with no matching bucket. The remaining rows are
    not shuffled as long as ``keys_df`` can be broadcast.
    """
    keys = keys_df.columns
    buckets = keys_df.agg(F.collect_set(_bucket(keys))).first()[0]
    if len(buckets) < _NUM_BUCKETS // 2:
        bucketed_df = bucketed_df.where(
            f"{BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})"
        )
    return Lookup(keys_df, keys).matching(bucketed_df.drop(BUCKET))


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.hash(*keys), F.lit(_NUM_BUCKETS))
