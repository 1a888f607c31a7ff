"""Clusters against a plain search that compares every pair in full."""

import hashlib

import numpy as np
import pytest

from quarry.llm.clustering import cluster_vectors, embedding_clusters, nearest, walsh

SCHEMA = "vec_id bigint, embedding array<double>, cluster string"


def plain_search(points, centroids):
    every = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, c)) for c in centroids] for p in points]
    return [row.index(min(row)) for row in every], [min(row) for row in every]


def plain_clusters(vectors, k, rounds):
    kept = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), p, i) for i, p in vectors)
    centroids = [p for _, p, _ in kept[:k]]
    points = [p for _, p, _ in kept]
    for _ in range(rounds):
        best, _ = plain_search(points, centroids)
        for c in range(len(centroids)):
            own = [p for p, b in zip(points, best) if b == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]
    best, distances = plain_search(points, centroids)
    return sorted((i, b, d) for (_, _, i), b, d in zip(kept, best, distances)), centroids


@pytest.mark.parametrize("spread,kind", [(3, np.int64), (2000, np.int64), (10 ** 9, object)])
def test_progressive_search_equals_full_comparison(spread, kind):
    rng = np.random.default_rng(5)
    points = rng.integers(-spread, spread, (400, 64)).astype(kind)
    centroids = np.concatenate([points[:20], points[:5], rng.integers(-spread, spread, (15, 64)).astype(kind)])
    best, distances = nearest(points, centroids)
    assert (best.tolist(), distances.tolist()) == plain_search(points, centroids)


def test_transform_keeps_distances_and_starts_with_the_sum():
    a, b = np.random.default_rng(1).integers(-99, 99, (2, 1, 64))
    assert ((walsh(a) - walsh(b)) ** 2).sum() == 64 * ((a - b) ** 2).sum()
    assert walsh(a)[0, 0] == a.sum()


def test_clusters_equal_plain_kmeans_and_unusable_vectors_are_left_out(spark):
    rng = np.random.default_rng(7)
    whole = rng.integers(-30, 30, (300, 64)) + rng.integers(-2, 3, (300, 1)) * 40
    whole[50:60] = whole[0]
    rows = [(i, [(float(v) + 0.5) / 256 for v in p], "own") for i, p in enumerate(whole)]
    odd = [(900, None, ""), (901, [], ""), (902, [0.0] * 63, ""), (903, [0.0] * 63 + [None], ""),
           (904, [0.0] * 63 + [float("nan")], ""), (905, [float("inf")] * 64, "")]
    assigned, centroids = cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), k=12)
    want, centres = plain_clusters([(i, p.tolist()) for i, p in enumerate(whole)], 12, 5)
    assert sorted(map(tuple, assigned.collect())) == want and centroids == centres


def test_few_or_no_vectors_and_null_ids(spark):
    some = spark.createDataFrame([(None, [1.0] * 64, ""), (1, [2.0] * 64, ""), (1, [2.0] * 64, "")], SCHEMA)
    assert sorted(r.distance for r in cluster_vectors(some)[0].collect()) == [0, 0, 0]
    assigned, centroids = cluster_vectors(some.limit(0))
    assert assigned.count() == 0 and centroids == []


def test_embeddings_of_the_tables(spark, sf_dir):
    rows = embedding_clusters(spark, sf_dir).collect()
    per_cluster = {r.cluster: r.cluster_inertia for r in rows}
    assert sum(r.distance for r in rows) == rows[0].inertia == sum(per_cluster.values())
