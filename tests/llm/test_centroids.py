"""Tests for k-means with pivot-based pruning against a brute-force reference."""

import math
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanloom.llm.centroids import KMeans
from loanloom.llm.pivots import choose_pivots, nearest_centroids, pivot_distances
from loanloom.llm.plans import embedding_clusters
from loanloom.llm.tables import CORPUS_TABLES, read_corpus
from tests.comparing import assert_rows_equal
from tests.llm.made_up import table

EMBEDDINGS_SCHEMA = CORPUS_TABLES["embeddings"]


def pairwise_squared_distances(vectors, centroids):
    return ((vectors[:, None] - centroids) ** 2).sum(axis=2)


def reference_clusters(rows, num_clusters, num_iterations, dimensions):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in values])
        for vec_id, values in rows
        if len(values or ()) == dimensions
        and None not in values
        and np.isfinite(values).all()
    ]
    sort_keys = {
        n: "last" if n is None else sha256(f"2:{n}".encode()).hexdigest()
        for n, _ in valid_rows
    }
    vectors = np.array([vector for _, vector in valid_rows])
    centroids = np.array(
        [v for _, v in sorted((sort_keys[n], v) for n, v in valid_rows)[:num_clusters]]
    )
    for _ in range(num_iterations):
        labels = pairwise_squared_distances(vectors, centroids).argmin(axis=1)
        for label in set(labels):
            centroids[label] = (
                vectors[labels == label].sum(axis=0) // (labels == label).sum()
            )
    distances = pairwise_squared_distances(vectors, centroids)
    labels = distances.argmin(axis=1)
    min_distances = distances.min(axis=1)
    for (vec_id, _), label, distance in zip(valid_rows, labels, min_distances):
        digest = sha256(",".join(map(str, centroids[label])).encode()).hexdigest()
        yield vec_id, label, distance, min_distances[
            labels == label
        ].sum(), min_distances.sum(), digest


def search(vectors, centroids, num_pivots):
    pivots = choose_pivots(centroids, num_pivots)
    distance_matrices = (
        pivot_distances(points, pivots) for points in (vectors, centroids)
    )
    return nearest_centroids(
        vectors, next(distance_matrices), centroids, next(distance_matrices)
    )


@settings(deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 4),
    st.integers(1, 12),
    st.sampled_from([1, 7, 10**8]),
)
def test_pruning_preserves_first_nearest_centroid(seed, dimensions, pivots, unit):
    points = np.random.default_rng(seed).integers(-3, 4, (70, dimensions)) * unit
    result = search(points, points[:9], pivots)
    distances = pairwise_squared_distances(points, points[:9])
    assert np.array_equal(result.cluster, distances.argmin(axis=1))
    assert np.array_equal(result.distance, distances.min(axis=1))


def test_prunes_most_centroids_for_well_separated_clusters():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-200, 200, (40, 64))
    vectors = np.repeat(centroids, 25, axis=0) + rng.integers(-10, 10, (1000, 64))
    assert search(vectors, centroids, 16).measured.mean() < 2


def test_embedding_clusters_matches_brute_force(spark, small_dir):
    rows = read_corpus(spark, small_dir, "embeddings").collect()
    assert_rows_equal(
        embedding_clusters(spark, small_dir), reference_clusters(rows, 40, 5, 64)
    )


@pytest.mark.parametrize("clusters", [7, 500])
def test_handles_ties_duplicates_and_invalid_vectors(spark, tmp_path, clusters):
    points = (np.random.default_rng(2).integers(-5, 5, (60, 2)) / 512).tolist()
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = list(enumerate([*points, *[points[0]] * 30, *invalid_vectors]))
    rows += [rows[1], (1, [3.0, 3.0]), (None, [-2.0, 0.5])]
    table(spark, rows, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = embedding_clusters(
        spark, str(tmp_path), clusters, rounds=2, dimensions=2
    )
    assert_rows_equal(result_df, reference_clusters(rows, clusters, 2, 2))


def test_empty_cluster_keeps_centroid_and_extra_columns_are_ignored(spark):
    conflicting_columns = dict.fromkeys(
        ("vector", "cluster", "to_pivots", "lot"), F.lit("mine")
    )
    df = table(spark, [(1, [-0.5]), (2, [-0.5])], EMBEDDINGS_SCHEMA).withColumns(
        conflicting_columns
    )
    model = KMeans(clusters=2, rounds=1, dimensions=1, scale=3).fit(df)
    assert_rows_equal(model.clusters, [(0, [-2], 2, 0, 0), (1, [-2], 0, 0, 0)])


def test_empty_input_produces_no_clusters(spark):
    model = KMeans(rounds=1).fit(table(spark, [], EMBEDDINGS_SCHEMA))
    assert model.assignments.isEmpty() and model.clusters.isEmpty()


def test_rejects_inputs_that_would_overflow(spark):
    with pytest.raises(Exception, match="lower the scale"):
        KMeans(dimensions=1).fit(table(spark, [(1, [1e30])], EMBEDDINGS_SCHEMA))
    with pytest.raises(ValueError, match="more than"):
        KMeans(clusters=10**6)
