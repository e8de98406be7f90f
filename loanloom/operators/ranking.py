"""Top-k selection, ranking and running sums that avoid sorting a large group in a single task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loanloom.operators.joins import null_safe_join
from loanloom.settings import GROUP_ROWS_PER_TASK, get_shuffle_partitions
from loanloom.workspace import checkpoint

SortOrder = Sequence[Column | str]

_SLICE = "_slice"
# Constant grouping key, used to treat the whole table as one group.
_WHOLE = "_whole"


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int, rank_col: str
) -> DataFrame:
    """Return each group's first ``k`` rows, numbered from 1 in ``rank_col``. Ties add no rows.

    Spark applies limits of up to 1000 rows (``spark.sql.optimizer.windowGroupLimitThreshold``)
    within each task before the shuffle, so even a large group shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def top_k_overall(
    df: DataFrame, name_col: str, score_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` names by score, ranked from 1 in ``rank_col``. Names break ties."""
    top_df = df.orderBy(F.desc(score_col), name_col).limit(k)
    sorted_names = F.sort_array(
        F.collect_list(F.struct(-F.col(score_col), name_col))
    ).getField(name_col)
    ranked_df = top_df.agg(sorted_names.alias("names")).select(
        F.posexplode("names").alias(rank_col, name_col)
    )
    return ranked_df.select(name_col, (F.col(rank_col) + 1).alias(rank_col))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` for running sums in ``order``. Create instances with ``of``.

    If any group exceeds ``GROUP_ROWS_PER_TASK`` rows, all rows are range-partitioned evenly so that
    the group spans multiple tasks. A running sum is then the sum within a partition plus an offset
    from the group's earlier partitions. Rows that tie on ``keys`` and ``order`` share a partition,
    so aggregate them first.
    """

    placed: DataFrame
    keys: Sequence[str]
    order: SortOrder

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: SortOrder
    ) -> "OrderedGroups":
        """Checkpoint ``df`` and check its group sizes. With no keys, all rows form one group."""
        groups = cls(
            checkpoint(df.withColumn(_WHOLE, F.lit(True))),
            list(keys) or [_WHOLE],
            order,
        )
        group_sizes_df = groups.placed.groupBy(*groups.keys).count()
        all_groups_fit = group_sizes_df.where(
            F.col("count") > GROUP_ROWS_PER_TASK.get(df.sparkSession)
        ).isEmpty()
        return groups if all_groups_fit else groups._sliced()

    @property
    def rows(self) -> DataFrame:
        """The input rows without the internal helper columns."""
        return self.placed.drop(_WHOLE, _SLICE)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "OrderedGroups":
        """Apply ``func``, which must only add or replace columns, without recounting the groups."""
        groups = replace(self, placed=func(self.placed))
        return groups._sliced() if self._is_sliced else groups

    def running_sums(self, **measures: Column) -> DataFrame:
        """Add ``running_<name>`` and the group total ``overall_<name>`` for each measure."""
        partition_cols = [_SLICE, *self.keys] if self._is_sliced else self.keys
        sums = {
            f"{prefix}_{name}": F.sum(measure).over(frame)
            for prefix, frame in _window_frames(partition_cols, self.order).items()
            for name, measure in measures.items()
        }
        if not self._is_sliced:
            return self.placed.withColumns(sums).drop(_WHOLE)

        partitioned_df = self.placed.repartitionById(
            get_shuffle_partitions(self.placed.sparkSession), _SLICE
        )
        joined_df = null_safe_join(
            partitioned_df, F.broadcast(self._carried(measures)), partition_cols
        )
        totals = (
            (local_sum + F.zeroifnull(f"carried_{name}")).alias(name)
            for name, local_sum in sums.items()
        )
        return joined_df.select(*self.rows.columns, *totals)

    @property
    def _is_sliced(self) -> bool:
        return _SLICE in self.placed.columns

    def _sliced(self) -> "OrderedGroups":
        """Range-partition the rows and checkpoint, as Spark resamples the bounds on every run."""
        partitioned_df = self.placed.repartitionByRange(*self.keys, *self.order)
        return replace(
            self,
            placed=checkpoint(
                partitioned_df.withColumn(_SLICE, F.spark_partition_id())
            ),
        )

    def _carried(self, measures: Mapping[str, Column]) -> DataFrame:
        """Compute the offsets contributed by a group's other partitions.

        The result has at most two rows per partition, for its first and last groups.
        """
        subtotals_df = self.placed.groupBy(_SLICE, *self.keys).agg(
            *(F.sum(measure).alias(name) for name, measure in measures.items())
        )
        offsets = [
            (F.sum(name).over(frame) - F.col(name)).alias(f"carried_{prefix}_{name}")
            for prefix, frame in _window_frames(self.keys, [_SLICE]).items()
            for name in measures
        ]
        is_split = F.count("*").over(Window.partitionBy(*self.keys)) > 1
        return subtotals_df.select(
            _SLICE, *self.keys, *offsets, is_split.alias("_split")
        ).where("_split")


def _window_frames(keys: Sequence[str], order: SortOrder) -> dict[str, WindowSpec]:
    window = Window.partitionBy(*keys).orderBy(*order)
    return {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "overall": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }


def add_global_row_number(
    df: DataFrame, order: SortOrder, row_number_col: str
) -> DataFrame:
    """Sort all rows and number them consecutively from 1, using a single shuffle.

    The output partitions are ordered, so writing the result produces sorted files.
    """
    # Large runs of tied rows must span partitions, so the source partition is the last sort key.
    # Set the partition count by row count, or Spark would coalesce them again by compressed size.
    spark = df.sparkSession
    num_partitions = min(
        df.count() // max(1, GROUP_ROWS_PER_TASK.get(spark)) + 1,
        get_shuffle_partitions(spark),
    )
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(num_partitions, *order, "_source")
    helper_cols = {
        _WHOLE: F.lit(True),
        _SLICE: F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(
        partitioned_df.drop("_source")
        .sortWithinPartitions(*order)
        .withColumns(helper_cols)
    )

    partition_stats_df = sorted_df.groupBy(_WHOLE, _SLICE).agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last_serial")
    )
    last_row_number = F.sum("rows").over(Window.partitionBy(_WHOLE).orderBy(_SLICE))
    offsets_df = partition_stats_df.select(
        _SLICE, (last_row_number - F.col("last_serial")).alias("_shift")
    )
    return sorted_df.join(F.broadcast(offsets_df), _SLICE).select(
        (F.col("_serial") + F.col("_shift")).alias(row_number_col), *df.columns
    )
