"""Iterative z-score trimming (sigma clipping), repeated per group until convergence.

Trimming can take a hundred passes, so it operates on value counts instead of rows, sorted into
blocks of at most ``GROUP_ROWS_PER_TASK`` values. A group's retained values always form a contiguous
range, so a pass needs only the sums of the blocks inside that range and the value counts of the two
boundary blocks. A task runs passes until a bound moves into another block; a single-block group
converges in one round. All sums are exact integers, so the result is independent of block size.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.operators.distribution import VALUE, WEIGHT, value_counts
from loanloom.operators.exact import Moments
from loanloom.operators.joins import Lookup
from loanloom.operators.outliers import Z_THRESHOLD
from loanloom.operators.ranking import OrderedGroups
from loanloom.settings import GROUP_ROWS_PER_TASK
from loanloom.workspace import ScratchSpace, scratch_table, ship_package

# A converged group has a summary. Until then, its state holds the bounds and the boundary blocks.
_STATE_SCHEMA = (
    "passes int, low long, high long, edges array<long>, summary struct<"
    "kept_count long, removed_count long, min_kept long, max_kept long, mean double, std double>"
)


def trim_outliers_iteratively(
    df: DataFrame, column: str, keys: Sequence[str], threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Trim an integer column per group, returning summary statistics and the ``passes`` count."""
    if threshold < 1:
        raise ValueError(
            "a threshold below one standard deviation can remove every value"
        )
    ship_package(df.sparkSession)
    schema = StructType([*df.select(*keys).schema, *StructType.fromDDL(_STATE_SCHEMA)])

    def trim_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_run_trim_passes(group, threshold)], to_arrow_schema(schema)
        )

    with ScratchSpace(df.sparkSession) as scratch:
        blocks_df = scratch.table(_build_blocks(value_counts(df, column, keys), keys))
        initial_state = {
            "passes": F.lit(0),
            "low": F.lit(-(2**63)),
            "high": F.lit(2**63 - 1),
        }
        first_block_counts = {"counts": F.when(F.col("block") == 0, F.col("counts"))}
        pending_df, converged_dfs = (
            blocks_df.withColumns(initial_state | first_block_counts),
            [],
        )
        while True:
            states_df = scratch.table(
                pending_df.groupBy(*keys).applyInArrow(trim_group, schema)
            )
            converged_dfs.append(states_df.where(F.col("summary").isNotNull()))
            boundary_ids = (
                states_df.select(F.explode("edges"))
                .agg(F.collect_set("col"))
                .first()[0]
            )
            if not boundary_ids:
                result_df = reduce(DataFrame.union, converged_dfs)
                return scratch_table(result_df.select(*keys, "passes", "summary.*"))
            unconverged_lookup = Lookup(
                states_df.where(F.col("summary").isNull()).drop("summary"), keys
            )
            is_boundary = F.array_contains("edges", F.col("block"))
            boundary_df = unconverged_lookup.matching(
                blocks_df.where(F.col("block").isin(boundary_ids))
            ).where(is_boundary)
            sums_only_df = unconverged_lookup.matching(blocks_df.drop("counts")).where(
                ~is_boundary
            )
            pending_df = boundary_df.unionByName(sums_only_df, allowMissingColumns=True)


def _build_blocks(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build blocks with ``counts``, ``first`` and ``last`` values, and string-encoded ``sums``."""

    @F.udf("array<string>", useArrow=True)
    def exact_sums(pairs: list[tuple[int, int]]) -> list[str]:
        return [
            str(sum(weight * value**power for value, weight in pairs))
            for power in range(3)
        ]

    block_size = max(1, GROUP_ROWS_PER_TASK.get(counts_df.sparkSession))
    ranked_df = OrderedGroups.of(counts_df, keys, [VALUE]).running_sums(values=F.lit(1))
    return (
        ranked_df.groupBy(
            *keys, F.floor((F.col("running_values") - 1) / block_size).alias("block")
        )
        .agg(
            F.min(VALUE).alias("first"),
            F.max(VALUE).alias("last"),
            F.sort_array(F.collect_list(F.struct(VALUE, WEIGHT))).alias("counts"),
        )
        .withColumn("sums", exact_sums("counts"))
        .sortWithinPartitions("block")
    )


class _Block:
    """A contiguous range of a group's values. Without counts, it cannot be partially trimmed."""

    def __init__(self, row: dict) -> None:
        self.number = row["block"]
        self.first = row["first"]
        self.last = row["last"]
        self.sums = [int(encoded_sum) for encoded_sum in row["sums"]]
        pairs = [(pair[VALUE], pair[WEIGHT]) for pair in row["counts"] or ()]
        self._values = [value for value, _ in pairs]
        self._running = [
            [0, *accumulate(w * x**power for x, w in pairs)] for power in range(3)
        ]

    def within(self, low: int, high: int) -> tuple[int, ...] | None:
        """Return the min, max, count, sum and sum of squares of the values in ``[low, high]``.

        The range must overlap the block. Return None for a partial overlap if counts aren't loaded.
        """
        if low <= self.first and self.last <= high:
            return self.first, self.last, *self.sums
        if not self._values:
            return None
        start = bisect_left(self._values, low)
        stop = bisect_right(self._values, high)
        sums = (prefix_sums[stop] - prefix_sums[start] for prefix_sums in self._running)
        return self._values[start], self._values[stop - 1], *sums


def _run_trim_passes(group: pa.Table, threshold: float) -> dict[str, object]:
    """Run trim passes until the group converges or needs the value counts of other blocks."""
    rows = group.sort_by("block").to_pylist()
    blocks = [_Block(row) for row in rows]
    total_count = sum(block.sums[0] for block in blocks)
    passes, low, high = (rows[0][name] for name in ("passes", "low", "high"))
    while True:
        blocks = [
            block for block in blocks if low <= block.last and block.first <= high
        ]
        block_stats = [block.within(low, high) for block in blocks]
        if None in block_stats:
            state_update = {
                "low": low,
                "high": high,
                "edges": [blocks[0].number, blocks[-1].number],
            }
            break
        min_value = block_stats[0][0]
        max_value = block_stats[-1][1]
        moments = Moments(*map(sum, list(zip(*block_stats))[2:]))
        low, high = moments.reach(threshold)
        low, high = max(min_value, low), min(max_value, high)
        if (low, high) == (min_value, max_value):
            summary = (
                moments.count,
                total_count - moments.count,
                min_value,
                max_value,
                moments.mean,
                moments.std,
            )
            state_update = {"edges": None, "summary": summary}
            break
        passes += 1
    return rows[0] | state_update | {"passes": passes}
