"""K-means clustering of embeddings, in integer arithmetic so results do not depend on partitioning.

The vectors are materialized once, along with their distances to a few fixed pivots. Each iteration
is one scan of that table, in which the pivots prune most centroids if clusters are well separated.
Vectors are never shuffled: each task emits one partial sum per cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.llm.batches import prepare_tasks
from loanloom.llm.pivots import (
    NearestCentroids,
    choose_pivots,
    nearest_centroids,
    pivot_distances,
)
from loanloom.workspace import ScratchSpace, scratch_table

# Centroids are collected to the driver and broadcast, so cap them at this many values (32 MB).
MAX_COMPONENTS = 2**22

_BOUNDS_PER_STEP = 2**19
_ASSIGNMENT_SCHEMA = "cluster int, distance long, measured int"


@dataclass(frozen=True)
class Clustering:
    """The result of ``KMeans.fit``.

    ``assignments`` has each valid row's ``vec_id``, ``cluster``, squared ``distance``, and the
    number of centroid distances computed for it (``measured``). ``clusters`` has one row per
    ``cluster``, including empty ones, with its ``centroid``, ``size``, sum of squared distances
    (``cluster_inertia``), and the overall ``inertia``. Sums that overflow 64 bits are null.
    """

    assignments: DataFrame
    clusters: DataFrame


@dataclass(frozen=True)
class KMeans:
    """Runs ``rounds`` iterations of Lloyd's algorithm on vectors quantized as ``floor(scale * x)``.

    The number of ``pivots`` affects performance only, never the result.
    """

    clusters: int = 40
    rounds: int = 5
    dimensions: int = 64
    scale: int = 256
    seed: int = 2
    pivots: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.clusters, self.dimensions, self.scale, self.pivots) < 1
            or self.rounds < 0
        ):
            raise ValueError(f"sizes must be positive: {self}")
        if self.clusters * (self.dimensions + self.pivots) > MAX_COMPONENTS:
            raise ValueError(
                f"the centroids would hold more than {MAX_COMPONENTS} numbers"
            )

    def fit(self, embeddings: DataFrame) -> Clustering:
        """Cluster rows of ``vec_id`` and ``embedding``; other columns are ignored.

        Vectors that are null, have the wrong length, or contain a null, NaN or inf are dropped.
        If squared distances could overflow 64 bits, the job fails and asks for a smaller scale.
        The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, with
        null ids last and ties broken by vector; too few vectors result in fewer clusters. Each
        iteration sets a centroid to the floor of its cluster's mean, unless the cluster is empty.
        Distance ties go to the lowest cluster index, and duplicate rows are counted separately.
        """
        spark = embeddings.sparkSession
        prepare_tasks(spark)
        vectors = self._quantized(embeddings)
        centroids = self._first_centroids(vectors)
        pivots = choose_pivots(centroids, self.pivots)

        @F.arrow_udf("array<double>")
        def compute_pivot_distances(list_array: pa.Array) -> pa.Array:
            return _to_list_array(pivot_distances(_to_matrix(list_array), pivots))

        def broadcast_centroids(current_centroids: np.ndarray) -> Broadcast:
            return spark.sparkContext.broadcast((current_centroids, pivots))

        with ScratchSpace(spark) as scratch:
            indexed_vectors = scratch.table(
                vectors.withColumn("to_pivots", compute_pivot_distances("vector"))
            )
            for _ in range(self.rounds):
                centroids = _moved(indexed_vectors, broadcast_centroids(centroids))
            schema = StructType(
                [
                    indexed_vectors.schema["vec_id"],
                    *StructType.fromDDL(_ASSIGNMENT_SCHEMA),
                ]
            )
            assignments = scratch_table(
                indexed_vectors.mapInArrow(
                    partial(_assign_clusters, broadcast_centroids(centroids)), schema
                )
            )
        return Clustering(assignments, _summarize_clusters(assignments, centroids))

    def _quantized(self, embeddings: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        all_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
        max_abs = math.isqrt((2**63 - 1) // self.dimensions) // 2
        overflow_error = F.raise_error(
            f"scaled components must be within ±{max_abs}; lower the scale"
        )
        scaled = F.transform(values, lambda x: x * self.scale)
        quantized = F.transform(
            scaled,
            lambda x: F.floor(F.when(F.abs(x) > max_abs, overflow_error).otherwise(x)),
        )
        valid_df = embeddings.where(
            (F.array_size(values) == self.dimensions) & all_finite
        )
        return valid_df.select(
            F.col("vec_id").alias("vec_id"), quantized.alias("vector")
        )

    def _first_centroids(self, vectors: DataFrame) -> np.ndarray:
        sample_key = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), F.col("vec_id").cast("string")), 256
        )
        candidates = vectors.withColumn("lot", sample_key).orderBy(
            F.asc_nulls_last("lot"), "vector"
        )
        sampled_vectors = [row.vector for row in candidates.take(self.clusters)]
        return np.array(sampled_vectors, np.int64).reshape(-1, self.dimensions)


def _moved(indexed_vectors: DataFrame, shared: Broadcast) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    partial_sums = indexed_vectors.drop("vec_id").mapInArrow(
        partial(_compute_partial_sums, shared), "cell long, total long, n long"
    )
    cell_sums = partial_sums.groupBy("cell").agg(F.sum("total"), F.sum("n")).toArrow()
    cell_idx, totals, counts = (column.to_numpy() for column in cell_sums.columns)
    centroids = shared.value[0].copy()
    centroids.flat[cell_idx] = totals // counts
    shared.destroy()
    return centroids


def _search_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, NearestCentroids]]:
    centroids, pivots = shared.value
    if not len(centroids):
        return
    centroid_pivot_dists = pivot_distances(centroids, pivots)
    chunk_size = _BOUNDS_PER_STEP // len(centroids) + 1
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch[start : start + chunk_size]
            vectors = _to_matrix(chunk["vector"])
            vector_pivot_dists = _to_matrix(chunk["to_pivots"])
            yield chunk, vectors, nearest_centroids(
                vectors, vector_pivot_dists, centroids, centroid_pivot_dists
            )


def _compute_partial_sums(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sum and count for each cell (one component of one centroid)."""
    totals = np.zeros_like(shared.value[0])
    sizes = np.zeros(len(totals), np.int64)
    for _, vectors, nearest in _search_batches(shared, batches):
        np.add.at(totals, nearest.cluster, vectors)
        sizes += np.bincount(nearest.cluster, minlength=len(sizes))
    counts = np.repeat(sizes, totals.shape[1])
    cell_idx = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": cell_idx, "total": totals.ravel()[cell_idx], "n": counts[cell_idx]}
    )


def _assign_clusters(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk, _, nearest in _search_batches(shared, batches):
        yield pa.record_batch({"vec_id": chunk["vec_id"], **nearest._asdict()})


def _summarize_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    distance_sum = F.sum(F.col("distance").cast("decimal(28)"))
    totals = assignments.groupBy("cluster").agg(F.count("*"), distance_sum).collect()
    sizes = [0] * len(centroids)
    inertias = [0] * len(centroids)
    for cluster, size, inertia in totals:
        sizes[cluster], inertias[cluster] = size, int(inertia)

    def to_int64_or_null(values: list[int]) -> pa.Array:
        return pa.array(
            [value if value < 2**63 else None for value in values], pa.int64()
        )

    clusters = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "centroid": _to_list_array(centroids),
        "size": to_int64_or_null(sizes),
        "cluster_inertia": to_int64_or_null(inertias),
        "inertia": to_int64_or_null([sum(inertias)] * len(centroids)),
    }
    return assignments.sparkSession.createDataFrame(pa.table(clusters))


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
