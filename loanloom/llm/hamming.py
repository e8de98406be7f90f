"""Cluster 64-bit fingerprints by Hamming distance, using an inverted index of their bytes.

Fingerprints that differ in at most d bits match in at least 8 - d of their 8 byte positions. Each
fingerprint is therefore indexed by (position, byte). Pairs that share at least that many posting
lists become candidates, and their exact distance is then verified.

A single global index would have posting lists of N / 256 entries, so it is sharded by prefix
filtering (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012): the first k bytes that a
close pair shares lie within the first d + k positions. A fingerprint is assigned to one shard per
combination of k such positions, where it starts with an overlap count of k and is indexed by its
later bytes. k grows with N to keep shards small and does not affect the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import split_by_size, run_start_mask, expand_ranges
from loanloom.operators.components import connected_components
from loanloom.operators.joins import Lookup, null_safe_join
from loanloom.workspace import ScratchSpace, scratch_table, ship_package

PART_SIZE = 256

_BYTES = 8
_PAIRS_PER_STEP = 2**19


def cluster_by_hamming_distance(
    fingerprints: DataFrame, max_distance: int, part_size: int = PART_SIZE
) -> DataFrame:
    """Assign each distinct ``fingerprint`` a ``group`` identifying its connected component.

    Fingerprints within ``max_distance`` bits of each other are connected. Skewed shards with more
    than ``part_size`` entries, typically caused by many near-duplicates, are salted into partitions
    that are searched independently. This first pass merges most of the near-duplicates. A second
    pass compares the partitions in tiles, skipping only pairs already known to be connected or too
    far apart.
    """
    if not 0 <= max_distance < _BYTES:
        raise ValueError("only distances of 0 to 7 bits guarantee a shared byte")
    ship_package(fingerprints.sparkSession)
    index = _ByteIndex.sized_for(fingerprints.count(), max_distance, part_size)
    with ScratchSpace(fingerprints.sparkSession) as scratch:
        singletons = fingerprints.select(
            "fingerprint", F.col("fingerprint").alias("group")
        )
        entries = index.entries(singletons)
        shard_sizes = entries.groupBy("shard").agg(F.count("*").alias("size"))
        skewed_shards = Lookup(
            scratch.table(shard_sizes.where(F.col("size") > part_size)), ["shard"]
        )
        salt = _salt_column(F.ceil(F.coalesce("size", F.lit(1)) / part_size))
        groups = _merge(singletons, index.links(skewed_shards.attach(entries), salt))
        if skewed_shards.table.isEmpty():
            return groups

        large_groups = Lookup(_find_large_groups(groups, part_size, scratch), ["group"])
        skewed_entries = large_groups.attach(
            skewed_shards.matching(index.entries(groups))
        )
        tiled = _tiles(scratch.table(skewed_entries), max_distance, part_size, scratch)
        edges = scratch.table(index.links(tiled, F.col("tile")))
        return groups if edges.isEmpty() else _merge(groups, edges)


def _salt_column(num_salts: Column) -> Column:
    """Return a per-shard salt, so a fingerprint is compared with different neighbours in each."""
    return F.pmod(F.xxhash64("shard", "fingerprint"), num_salts)


def _merge(groups: DataFrame, edges: DataFrame) -> DataFrame:
    merged = Lookup(
        connected_components(edges).toDF("group", "merged"), ["group"]
    ).attach(groups)
    return scratch_table(
        merged.select("fingerprint", F.coalesce("merged", "group").alias("group"))
    )


def _find_large_groups(
    groups: DataFrame, part_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return groups with at least ``part_size`` members.

    ``pivot`` is the bitwise majority of the members, ``radius`` is their maximum distance from it,
    and ``mass`` is a copy of the group ID.
    """
    sizes = groups.groupBy("group").count().where(F.col("count") >= part_size)
    members = Lookup(scratch.table(sizes.select("group")), ["group"]).matching(groups)
    bits = members.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
    majority = F.expr(
        "if(avg(getbit(fingerprint, bit)) > 0.5, shiftleft(1L, bit), 0) AS value"
    )
    majority_bits = bits.groupBy("group", "bit").agg(majority)
    pivots = scratch.table(
        majority_bits.groupBy("group").agg(F.bit_or("value").alias("pivot"))
    )
    with_pivot = (
        Lookup(pivots, ["group"]).matching(groups).withColumn("mass", F.col("group"))
    )
    radii = with_pivot.groupBy("group", "mass", "pivot").agg(
        F.max(_distance_to_pivot()).alias("radius")
    )
    return scratch.table(radii)


def _distance_to_pivot() -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("pivot")))


def _tiles(
    entries: DataFrame, max_distance: int, part_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Replicate entries so that any pair in a shard that could add an edge shares a tile.

    Each shard is split into blocks: one per large group (``mass``), plus one with a null ``mass``
    for all other entries. A large group is never compared with itself. By the triangle inequality,
    it can also skip entries further than ``radius + max_distance`` from its pivot.
    """
    blocks = entries.select(
        "shard", F.col("mass").alias("rival"), "pivot", "radius"
    ).distinct()
    paired = Lookup(scratch.table(blocks), ["shard"]).matching(
        entries.drop("pivot", "radius")
    )
    block, other_block = F.col("mass"), F.col("rival")
    in_range = ~other_block.eqNullSafe(block) & (
        _distance_to_pivot() <= F.col("radius") + max_distance
    )
    candidates = paired.where(other_block.isNull() | in_range)
    join_keys = ["shard", "mass", "rival"]

    salt_counts = scratch.table(
        candidates.groupBy(join_keys).agg(F.ceil(F.count("*") / part_size).alias("own"))
    )
    grid_sizes = null_safe_join(
        salt_counts,
        salt_counts.toDF("shard", "rival", "mass", "theirs"),
        join_keys,
        "inner",
    )
    tiled = Lookup(scratch.table(grid_sizes), join_keys).matching(candidates)
    tiled = tiled.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("theirs") - 1))
    )
    tile_coords = F.xxhash64(block, _salt_column(F.col("own"))), F.xxhash64(
        other_block, "partner"
    )
    return tiled.withColumn("tile", F.sort_array(F.array(*tile_coords)))


@dataclass(frozen=True)
class _ByteIndex:
    """Inverted index for a given ``max_distance``, sharded on ``shard_bytes`` byte positions."""

    max_distance: int
    shard_bytes: int

    @classmethod
    def sized_for(cls, count: int, max_distance: int, part_size: int) -> "_ByteIndex":
        max_shard_bytes = _BYTES - max_distance
        candidates = (
            k for k in range(1, max_shard_bytes) if count / 256**k <= part_size / 4
        )
        return cls(max_distance, next(candidates, max_shard_bytes))

    @property
    def _min_shared(self) -> int:
        return _BYTES - self.max_distance

    @property
    def _head_start(self) -> int:
        """Initial overlap count within a shard, capped so pairs must still share a posting list."""
        return min(self.shard_bytes, self._min_shared - 1)

    def entries(self, groups: DataFrame) -> DataFrame:
        """Return one row per fingerprint and shard, with the first byte position to index."""
        shards = []
        for positions in combinations(
            range(self.max_distance + self.shard_bytes), self.shard_bytes
        ):
            mask_bytes = bytes(
                0xFF * (position in positions) for position in range(_BYTES)
            )
            mask = int.from_bytes(mask_bytes, "little", signed=True)
            shard = F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
            first_position = (
                positions[self._head_start - 1] + 1 if self._head_start else 0
            )
            shards.append(
                F.struct(
                    shard.alias("shard"), F.lit(first_position).alias("first_position")
                )
            )
        return groups.select("fingerprint", "group", F.inline(F.array(*shards)))

    def links(self, entries: DataFrame, part: Column) -> DataFrame:
        """Return edges between groups that connect all close entries in each shard and ``part``."""
        cell = F.xxhash64("shard", part).alias("cell")
        cells = entries.select(cell, "first_position", "fingerprint", "group")
        partitioned = cells.repartition("cell").sortWithinPartitions("cell", "group")
        return partitioned.mapInArrow(self._search, "a long, b long")

    def _search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, first_position, fingerprint, group in _rebatch_by_cell(batches):
            left, right, overlap = _count_candidate_pairs(
                cell, first_position, fingerprint, group
            )
            is_candidate = overlap + self._head_start >= self._min_shared
            left = left[is_candidate]
            right = right[is_candidate]
            distance = np.bitwise_count(
                (fingerprint[left] ^ fingerprint[right]).view(np.uint64)
            )
            is_match = distance <= self.max_distance
            if is_match.any():
                yield pa.record_batch(
                    _to_star_edges(group[left[is_match]], group[right[is_match]]),
                    ["a", "b"],
                )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted entries to bound the pairs per batch, without splitting a cell.

    Each yielded array has one row per input column.
    """
    buffer = np.empty((4, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, np.vstack([column.to_numpy() for column in batch.columns])]
        )
        starts = np.flatnonzero(run_start_mask(buffer[0]))
        for cell_slice in split_by_size(np.diff(starts) ** 2, _PAIRS_PER_STEP):
            yield buffer[:, starts[cell_slice.start] : starts[cell_slice.stop]]
        buffer = buffer[:, starts.max(initial=0) :]
    if buffer.size:
        yield buffer


def _count_candidate_pairs(
    cell: np.ndarray,
    first_position: np.ndarray,
    fingerprint: np.ndarray,
    group: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return entry pairs from different groups that share posting lists, with overlap counts."""
    cell_id = np.cumsum(run_start_mask(cell))
    packed_pairs = []
    for position in range(_BYTES):
        entry_idx = np.flatnonzero(first_position <= position)
        posting_keys = (
            cell_id[entry_idx] << 8 | (fingerprint[entry_idx] >> 8 * position) & 0xFF
        )
        order = np.argsort(posting_keys, kind="stable")
        entry_idx = entry_idx[order]
        is_list_start = run_start_mask(posting_keys[order])
        is_group_start = is_list_start | run_start_mask(group[entry_idx])
        left, right = expand_ranges(_run_ends(is_group_start), _run_ends(is_list_start))
        packed_pairs.append(entry_idx[left] * len(cell) + entry_idx[right])
    pairs, overlap = np.unique(np.concatenate(packed_pairs), return_counts=True)
    return *np.divmod(pairs, len(cell)), overlap


def _to_star_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce the graph to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    a, b = np.split(endpoints, 2)
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        a, b = root[a], root[b]
    is_leaf = root != np.arange(len(nodes))
    return [nodes[is_leaf], nodes[root[is_leaf]]]


def _run_ends(is_start: np.ndarray) -> np.ndarray:
    return np.append(np.flatnonzero(is_start), len(is_start))[np.cumsum(is_start)]
