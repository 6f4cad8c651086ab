"""Clusters against plain distances to every centroid."""

import hashlib

import numpy as np
import pytest

from chartwise.llm.centroid_clusters import SortedCentroids, cluster_vectors, embedding_clusters
from llm_data import DATA

SCHEMA = "vec_id long, embedding array<float>, cluster int, parts string"


def nearest(vectors, centroids):
    distances = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def expected(ids, vectors, clusters=8, rounds=10, seed=3):
    order = sorted(range(len(ids)), key=lambda k: (hashlib.sha256(f"{seed}:{ids[k]}".encode()).hexdigest(), vectors[k].tolist()))
    centroids = vectors[order[:clusters]].copy()
    for _ in range(rounds):
        cluster, _ = nearest(vectors, centroids)
        for k in np.unique(cluster):
            centroids[k] = vectors[cluster == k].sum(axis=0) // (cluster == k).sum()
    cluster, distance = nearest(vectors, centroids)
    return sorted((i, int(c), int(d), int(distance[cluster == c].sum()), int(distance.sum()),
                   hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for i, c, d in zip(ids, cluster, distance))


@pytest.mark.parametrize("count,size,spread", [(1, 3, 5), (8, 64, 300), (40, 2, 10), (300, 5, 3), (7, 1, 2)])
def test_walk_finds_the_nearest_centroid_and_ties(count, size, spread):
    draw = np.random.default_rng(count)
    centroids, vectors = draw.integers(-spread, spread, (count, size)), draw.integers(-spread, spread, (500, size))
    found = SortedCentroids(centroids).nearest(vectors)
    for a, b in zip(found, nearest(vectors, centroids)):
        assert a.tolist() == b.tolist()


def test_clusters_of_the_table(spark):
    rows = spark.read.parquet(f"{DATA}/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors = np.floor(1024 * np.array([r.embedding for r in rows], float)).astype(np.int64)
    found = sorted(map(tuple, embedding_clusters(spark, DATA).collect()))
    assert found == expected([r.vec_id for r in rows], vectors)


def test_unusable_rows_are_left_out_and_repeats_stay(spark):
    draw = np.random.default_rng(1)
    good = [draw.normal(size=4).astype(np.float32).tolist() for _ in range(5)]
    rows = [(k, v) for k, v in enumerate(good)] + [(2, good[2]), (2, good[0])]
    bad = [(90, None), (91, []), (92, [1.0] * 3), (93, [1.0, None, 1.0, 1.0]), (94, [float("nan")] * 4), (95, [float("inf")] * 4)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + bad], SCHEMA)
    found = sorted(map(tuple, cluster_vectors(table, clusters=3, dimensions=4).collect()))
    vectors = np.floor(1024 * np.array([v for _, v in rows], np.float32).astype(float)).astype(np.int64)
    assert found == expected([i for i, _ in rows], vectors, clusters=3)
    few = cluster_vectors(table.limit(2), clusters=8, dimensions=4).collect()
    assert len(few) == 2 and all(r.distance == 0 for r in few)
    assert cluster_vectors(table.limit(0)).count() == 0


def test_null_ids_and_huge_components_have_a_place(spark):
    table = spark.createDataFrame([(None, [1e30, 0.0], 1, "x"), (1, [-1e30, 0.0], 1, "x"), (None, [0.0, 0.0], 1, "x")], SCHEMA)
    assert sorted(r.distance for r in cluster_vectors(table, clusters=1, rounds=0, dimensions=2).collect()) == \
        [0, 1 << 54, 1 << 56]
