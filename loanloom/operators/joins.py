"""Null-safe equi-joins that mitigate data skew from hot keys."""

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from loanloom.operators.bloom import BLOCK_BYTES, BloomFilter
from loanloom.settings import BROADCAST_BYTES, get_shuffle_partitions
from loanloom.workspace import checkpoint, scratch_table

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 16
_BUCKETS_PER_TASK = 16
_RANKS_PER_DOUBLING = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns.

    Spark chooses the join strategy, so use this on inputs that are already aggregated. Use
    ``Lookup`` when the join keys may be skewed.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Suffix non-key columns present on both sides: ``_x`` on the left, ``_y`` on the right."""
    shared = {name.lower() for name in left.columns} & {
        name.lower() for name in right.columns
    }
    overlapping = shared - {key.lower() for key in keys}

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(
            *(n + suffix if n.lower() in overlapping else n for n in df.columns)
        )

    return (
        (add_suffix(left, "_x"), add_suffix(right, "_y"))
        if overlapping
        else (left, right)
    )


class _Buckets(NamedTuple):
    """Hash buckets of the join keys, counted to detect hot keys without shuffling the keys.

    Keys are cast to the common ``types`` of both sides before hashing, because the same value
    hashes differently as an int and as a long.
    """

    keys: tuple[str, ...]
    types: tuple[DataType, ...]
    tasks: int

    @classmethod
    def between(
        cls, rows: DataFrame, table: DataFrame, keys: Sequence[str]
    ) -> "_Buckets":
        common_schema = rows.select(*keys).union(table.select(*keys)).schema
        types = tuple(field.dataType for field in common_schema)
        return cls(tuple(keys), types, get_shuffle_partitions(rows.sparkSession))

    def key_hash(self) -> Column:
        return F.xxhash64(
            *(F.col(key).cast(dtype) for key, dtype in zip(self.keys, self.types))
        )

    def number(self) -> Column:
        return self.number_of(self.key_hash())

    def number_of(self, key_hash: Column) -> Column:
        return F.pmod(key_hash, F.lit(self.tasks * _BUCKETS_PER_TASK))


class SkewProfile:
    """The key skew of one side of a join, computed lazily and cached.

    The profile affects only how a join is partitioned, never its result, so it can be reused for
    any join of these rows, or a subset of them, on the same keys.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._measured: dict[_Buckets, dict[int, int]] = {}

    def parts(self, buckets: _Buckets) -> dict[int, int]:
        """Return the salt count for each bucket with over half the average rows per task."""
        if buckets not in self._measured:
            bucket_sizes = self._loads(buckets).collect()
            max_rows = max(
                1, sum(size for _, size in bucket_sizes) / (2 * buckets.tasks)
            )
            salt_counts = {
                bucket: math.ceil(size / max_rows)
                for bucket, size in bucket_sizes
                if size > max_rows
            }
            self._measured[buckets] = salt_counts
        return self._measured[buckets]

    def _loads(self, buckets: _Buckets) -> DataFrame:
        return self._rows.groupBy(buckets.number()).count()


class _PrecountedSkewProfile(SkewProfile):
    """A skew profile built from a precomputed ``count`` per ``_key_hash`` to avoid a rescan."""

    def _loads(self, buckets: _Buckets) -> DataFrame:
        return self._rows.groupBy(buckets.number_of(F.col("_key_hash"))).sum("count")


class Lookup:
    """A lookup table joined on ``keys``, with a strategy chosen by table size and key skew.

    The table size is estimated once. A table within ``BROADCAST_BYTES`` is broadcast, so the other
    side is never shuffled. Otherwise both sides are shuffled, and hot keys on either side are
    salted in proportion to their row counts. The table is read more than once, so use ``stored``
    if it is expensive to compute.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = table
        self.keys = list(keys)
        self._crowding = SkewProfile(table)

    @classmethod
    def stored(
        cls,
        table: DataFrame,
        keys: Sequence[str],
        materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    ) -> Self:
        """Build a lookup by materializing ``table`` and estimating its size in the same pass."""
        observation = Observation()
        size_bytes = F.sum(_row_bytes(table)).alias("bytes")
        lookup = cls(materialize(table.observe(observation, size_bytes)), keys)
        lookup._fits_broadcast = (observation.get["bytes"] or 0) <= BROADCAST_BYTES.get(
            table.sparkSession
        )
        return lookup

    def attach(
        self, rows: DataFrame, skew_profile: SkewProfile | None = None
    ) -> DataFrame:
        """Left join ``rows`` to the table, adding its non-key columns with one row per match.

        Pass the same ``skew_profile`` to several joins of the same rows to profile them only once.
        """
        return self._marked(rows, skew_profile).drop("_matched")

    def matching(self, rows: DataFrame) -> DataFrame:
        """Inner join ``rows`` to the table: like ``attach``, but drop unmatched rows."""
        return self._marked(rows).where(F.col("_matched").isNotNull()).drop("_matched")

    def unmatched(self, rows: DataFrame) -> DataFrame:
        """Anti join ``rows`` to the table, returning those whose key is not in it."""
        return self._marked(rows).where(F.col("_matched").isNull()).select(rows.columns)

    @cached_property
    def _fits_broadcast(self) -> bool:
        return _estimate_size_bytes(self.table) <= BROADCAST_BYTES.get(
            self.table.sparkSession
        )

    def _marked(
        self, rows: DataFrame, skew_profile: SkewProfile | None = None
    ) -> DataFrame:
        table = self.table.withColumn("_matched", F.lit(True))
        if self._fits_broadcast:
            return null_safe_join(rows, F.broadcast(table), self.keys)
        return self._large_join(rows, table, skew_profile)

    def _large_join(
        self, rows: DataFrame, table: DataFrame, skew_profile: SkewProfile | None
    ) -> DataFrame:
        buckets = _Buckets.between(rows, table, self.keys)
        row_salt_counts = (skew_profile or SkewProfile(rows)).parts(buckets)
        table_salt_counts = self._crowding.parts(buckets)
        if not row_salt_counts and not table_salt_counts:
            return null_safe_join(rows, table, self.keys)
        return _salted_join(rows, table, buckets, row_salt_counts, table_salt_counts)


class SkewedLookup(Lookup):
    """A ``Lookup`` for rows dominated by a few hot keys, such as loans from large lenders.

    If the table is too large to broadcast, the subset that matches the most rows per byte is
    broadcast, and only rows with the remaining keys are shuffled. The rows are read several times.
    """

    def _large_join(
        self, rows: DataFrame, table: DataFrame, skew_profile: SkewProfile | None
    ) -> DataFrame:
        if BROADCAST_BYTES.get(rows.sparkSession) <= 0:
            return super()._large_join(rows, table, skew_profile)
        key_hash = _Buckets.between(rows, table, self.keys).key_hash()
        hot_hashes_df, remaining_skew = self._popular_hashes(rows, key_hash)

        def filter_keys(df: DataFrame, how: str) -> DataFrame:
            return df.join(
                F.broadcast(hot_hashes_df), key_hash == F.col("_key_hash"), how
            )

        hot_joined_df = null_safe_join(
            filter_keys(rows, "semi"),
            F.broadcast(filter_keys(table, "semi")),
            self.keys,
        )
        return hot_joined_df.union(
            super()._large_join(
                filter_keys(rows, "anti"), filter_keys(table, "anti"), remaining_skew
            )
        )

    def _popular_hashes(
        self, rows: DataFrame, key_hash: Column
    ) -> tuple[DataFrame, SkewProfile]:
        """Return the key hashes with the most rows per byte, up to the broadcast limit.

        Also return a skew profile of the remaining keys, built from the same counts.
        """
        hash_col = key_hash.alias("_key_hash")
        sizes_df = self.table.groupBy(hash_col).agg(
            F.sum(_row_bytes(self.table)).alias("bytes")
        )
        cost = (F.zeroifnull("bytes") + _ROW_OVERHEAD_BYTES).alias("bytes")
        rank = F.floor(F.log2(F.col("count") / cost) * _RANKS_PER_DOUBLING).alias(
            "rank"
        )
        key_stats_df = (
            rows.groupBy(hash_col).count().join(sizes_df, "_key_hash", "left")
        )
        ranked_df = scratch_table(key_stats_df.select("_key_hash", "count", cost, rank))

        remaining_bytes = BROADCAST_BYTES.get(rows.sparkSession)
        is_hot = F.lit(False)
        for min_rank, size_bytes in sorted(
            ranked_df.groupBy("rank").sum("bytes").collect(), reverse=True
        ):
            if (remaining_bytes := remaining_bytes - size_bytes) < 0:
                break
            is_hot = F.col("rank") >= min_rank
        return ranked_df.where(is_hot).select("_key_hash"), _PrecountedSkewProfile(
            ranked_df.where(~is_hot)
        )


class SparseLookup(Lookup):
    """A ``Lookup`` with a low match rate, such as stored loans against an incoming batch's keys.

    If the table is too large to broadcast, a Bloom filter is broadcast instead, and only the rows
    that pass it are shuffled for the exact join. The rows are read several times.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        super().__init__(table, keys)
        self._filters: dict[_Buckets, BloomFilter] = {}

    def unmatched_apart(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the result of ``unmatched``, split into unshuffled and shuffled rows."""
        if self._fits_broadcast:
            return self.unmatched(rows), rows.limit(0)
        candidates_df, unmatched_df = self._split(rows)
        table = self.table.withColumn("_matched", F.lit(True))
        joined_df = super()._large_join(candidates_df, table, None)
        return unmatched_df, joined_df.where(F.col("_matched").isNull()).select(
            rows.columns
        )

    def _large_join(
        self, rows: DataFrame, table: DataFrame, skew_profile: SkewProfile | None
    ) -> DataFrame:
        candidates_df, unmatched_df = self._split(rows)
        joined_df = super()._large_join(candidates_df, table, None)
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)

    def _split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        max_bytes = BROADCAST_BYTES.get(rows.sparkSession)
        if max_bytes < BLOCK_BYTES:
            return rows, rows.limit(0)
        buckets = _Buckets.between(rows, self.table, self.keys)
        if buckets not in self._filters:
            self._filters[buckets] = BloomFilter(
                self.table, buckets.key_hash(), max_bytes
            )
        return self._filters[buckets].split(rows)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` as a hash table, using row data, not file sizes."""
    return df.agg(F.sum(_row_bytes(df))).first()[0] or 0


def _row_bytes(df: DataFrame) -> Column:
    size = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = value.cast("string")
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        size += F.coalesce(F.octet_length(value), F.lit(0))
    return size


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    buckets: _Buckets,
    row_salt_counts: dict[int, int],
    table_salt_counts: dict[int, int],
) -> DataFrame:
    """Left join with each skewed bucket split across all pairs of row salt and table salt.

    Each side has at most two skewed buckets per task, which bounds the broadcast size. With many
    buckets per task, only a small fraction of each side is replicated across salts.
    """
    keys = list(buckets.keys)
    skewed_buckets = sorted(row_salt_counts | table_salt_counts)
    rows, table = (df.withColumn("_bucket", buckets.number()) for df in (rows, table))
    salt_counts = {
        "_bucket": skewed_buckets,
        "_row_parts": [row_salt_counts.get(bucket, 1) for bucket in skewed_buckets],
        "_table_parts": [table_salt_counts.get(bucket, 1) for bucket in skewed_buckets],
    }
    salt_counts_df = rows.sparkSession.createDataFrame(pa.table(salt_counts))

    def add_salts(df: DataFrame, row_salt: Column, table_salt: Column) -> DataFrame:
        salt_cols = row_salt.alias("_row_salt"), table_salt.alias("_table_salt")
        return df.join(F.broadcast(salt_counts_df), "_bucket", "left").select(
            "*", *salt_cols
        )

    rows = add_salts(
        rows, _deterministic_salt(rows, "_row_parts"), _explode_salts("_table_parts")
    )
    table = add_salts(
        table, _explode_salts("_row_parts"), _deterministic_salt(table, "_table_parts")
    )
    if table_salt_counts:
        # Only table salt 0 emits unmatched rows, so it needs a placeholder for other salts' keys.
        placeholders_df = (
            table.where(F.col("_table_salt") > 0).select(*keys, "_row_salt").distinct()
        )
        placeholders_df = placeholders_df.withColumns(
            {"_table_salt": F.lit(0), "_matched": F.lit(False)}
        )
        table = table.unionByName(placeholders_df, allowMissingColumns=True)

    salt_cols = ["_row_salt", "_table_salt"]
    joined_df = null_safe_join(
        rows.drop(*salt_counts_df.columns),
        table.drop(*salt_counts_df.columns),
        keys + salt_cols,
    )
    return joined_df.where(F.coalesce("_matched", F.col("_table_salt") == 0)).drop(
        *salt_cols
    )


def _deterministic_salt(df: DataFrame, salt_count_col: str) -> Column:
    """Return a salt that, unlike a random one, is stable across task retries.

    Hashing the integer columns, such as IDs and amounts, spreads a hot key within a partition
    without reading wide columns. The partition ID separates identical rows in different partitions.
    """
    integer_cols = (
        f"`{f.name}`" for f in df.schema if isinstance(f.dataType, IntegralType)
    )
    return F.pmod(
        F.xxhash64(F.spark_partition_id(), *integer_cols),
        F.greatest(salt_count_col, F.lit(1)),
    )


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.greatest(salt_count_col, F.lit(1)) - 1))


def join_group_statistics(
    rows: DataFrame,
    stats_df: DataFrame,
    keys: Sequence[str],
    lookup_cls: type[Lookup] = Lookup,
) -> DataFrame:
    """Join each row to its group's statistics. ``stats_df`` must have at most one row per group.

    With no keys, the whole table is one group and its statistics are added as literals.
    """
    if conflicting_cols := sorted(
        set(rows.columns) & set(stats_df.columns) - set(keys)
    ):
        raise ValueError(
            f"rename the columns {conflicting_cols}: their names are needed for statistics"
        )
    if keys:
        return lookup_cls(checkpoint(stats_df), keys).attach(rows)
    values = stats_df.first() or dict.fromkeys(stats_df.columns)
    return rows.withColumns(
        {
            field.name: typed_literal(values[field.name], field.dataType)
            for field in stats_df.schema
        }
    )


def typed_literal(value: object, data_type: DataType) -> Column:
    """Convert a collected value, which may be a struct or null, to a literal of ``data_type``."""
    if value is not None and isinstance(data_type, StructType):
        return F.struct(
            *(typed_literal(value[f.name], f.dataType).alias(f.name) for f in data_type)
        )
    return F.lit(value).cast(data_type)
