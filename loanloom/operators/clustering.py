"""k-means clustering from a given initial assignment.

MLlib's DataFrame k-means uses random initialization. Starting from a meaningful assignment makes
the result reproducible, and the within-cluster variance never exceeds that of the initial one.
"""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.errors import ConvergenceError

Centroid = Mapping[str, float]


def refine_clusters(
    points: DataFrame,
    scales: Mapping[str, float],
    start: Column,
    k: int,
    tolerance: float = 0.01,
) -> Column:
    """Run k-means from ``start`` and return an expression for each point's cluster, 1 to ``k``.

    ``scales`` maps each feature to the divisor applied to its distances. Iteration stops when at
    most a ``tolerance`` fraction of the points is closer to another centroid. Each iteration
    aggregates ``points``, so checkpoint them first. Raises ``ConvergenceError`` if the assignments
    cycle, which only rounding error can cause.
    """
    cluster = start
    centroids, _ = _step(points, scales, cluster, cluster)
    visit_counts = Counter()
    while centroids:
        # Summation order is nondeterministic, so round the centroids before comparing them.
        state = frozenset(
            (n, x, f"{centroids[n][x]:.12g}") for n in centroids for x in scales
        )
        visit_counts[state] += 1
        # Allow a second visit, since it may be the iteration that confirms convergence.
        if visit_counts[state] > 2:
            raise ConvergenceError(
                "the clusters keep trading the same points; raise the tolerance"
            )
        empty_ids = [
            cluster_id for cluster_id in range(1, k + 1) if cluster_id not in centroids
        ]
        new_centroid = empty_ids and _find_farthest_point(points, centroids, scales)
        if new_centroid:
            centroids[empty_ids[0]] = new_centroid
        nearest = _nearest_cluster(centroids, scales)
        centroids, moved_fraction = _step(points, scales, nearest, cluster)
        if moved_fraction <= tolerance and not new_centroid:
            break
        cluster = nearest
    return cluster


def _step(
    points: DataFrame,
    scales: Mapping[str, float],
    cluster: Column,
    previous_cluster: Column,
) -> tuple[dict[int, Centroid], float]:
    """Return the centroid of each cluster and the fraction of points that changed cluster."""
    rows = (
        points.select(
            *scales, cluster.alias("_cluster"), previous_cluster.alias("_previous")
        )
        .groupBy("_cluster")
        .agg(
            F.count("*").alias("_size"),
            F.count_if(F.col("_cluster") != F.col("_previous")).alias("_moved"),
            *(F.avg(name).alias(name) for name in scales),
        )
        .collect()
    )
    moved_fraction = sum(row["_moved"] for row in rows) / max(
        1, sum(row["_size"] for row in rows)
    )
    return {row["_cluster"]: row.asDict() for row in rows}, moved_fraction


def _squared_distances(
    centroids: Mapping[int, Centroid], scales: Mapping[str, float]
) -> Column:
    """Return an array of a point's squared distances to the centroids, ordered by cluster id."""

    def build_distance_sql(centroid: Centroid) -> str:
        diffs = (
            f"(`{name}` - {centroid[name]!r}D) / {scale!r}D"
            for name, scale in scales.items()
        )
        return " + ".join(f"power({diff}, 2)" for diff in diffs) or "0D"

    return F.array(
        *(
            F.expr(build_distance_sql(centroids[cluster_id]))
            for cluster_id in sorted(centroids)
        )
    )


def _nearest_cluster(
    centroids: Mapping[int, Centroid], scales: Mapping[str, float]
) -> Column:
    distances = _squared_distances(centroids, scales)
    position = F.array_position(distances, F.array_min(distances)).cast("int")
    return F.element_at(F.lit(sorted(centroids)), position)


def _find_farthest_point(
    points: DataFrame, centroids: Mapping[int, Centroid], scales: Mapping[str, float]
) -> Centroid | None:
    """Return the point farthest from its nearest centroid, used to reseed an empty cluster.

    Returns None if every point coincides with a centroid.
    """
    distances_df = points.select(
        *scales, F.array_min(_squared_distances(centroids, scales)).alias("_distance")
    )
    point = distances_df.orderBy(F.desc("_distance"), *scales).first()
    return point.asDict() if point["_distance"] > 1e-18 else None
