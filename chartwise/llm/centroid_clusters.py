"""Vectors grouped around centroids, the nearest one found by the threshold algorithm.

The centroids' values are sorted in each dimension. From a vector's own value
the lists are walked outward, nearest entry first, all dimensions in step.
Every centroid met is measured exactly. One that was not met yet is at least
as far as the next entries of all lists together, so the walk ends when that
sum exceeds the best exact distance.

Components are whole numbers, so distances, sums and centroids are exact and
the same on any cluster layout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .words import frame

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
SEED = 3
#: A component x becomes floor(SCALE * x), kept within LIMIT so that a squared distance fits 64 bits.
SCALE = 1024
LIMIT = 1 << 27
#: Numbers that one step of the walk may hold at a time.
STEP_NUMBERS = 1 << 21
#: Farther than any two components.
FAR = 1 << 28


def whole_numbers(embeddings: pa.ListArray, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with exactly ``dimensions`` finite components, and those components as whole numbers."""
    rows = np.flatnonzero(embeddings.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dimensions)
    values = embeddings.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float)
    values = values.reshape(len(rows), dimensions)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], np.clip(np.floor(SCALE * values[finite]), -LIMIT, LIMIT).astype(np.int64)


class SortedCentroids:
    """Centroids (one a row) with their numbers sorted by value in each dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.numbers = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.numbers, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each vector's nearest centroid (ties: the smaller) and the squared distance."""
        count, size = self.centroids.shape
        rows = max(1, STEP_NUMBERS // (size * min(count, size)))
        parts = [self._nearest(vectors[k:k + rows]) for k in range(0, len(vectors), rows)]
        if not parts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return tuple(np.concatenate(p) for p in zip(*parts))

    def _nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count, size = self.centroids.shape
        dimension = np.arange(size)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        chosen = np.full(len(vectors), count)
        # Place of the next entry on either side of the vector's own value.
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in dimension], axis=1)
        below = above - 1
        walking, met = np.arange(len(vectors)), np.zeros((len(vectors), count), bool)
        for _ in range(count):
            own = vectors[walking]
            down = np.where(below >= 0, own - self.values[np.maximum(below, 0), dimension], FAR)
            up = np.where(above < count, self.values[np.minimum(above, count - 1), dimension] - own, FAR)
            on = (np.minimum(down, up) ** 2).sum(axis=1) <= best[walking]
            walking, met, below, above, down, up = (x[on] for x in (walking, met, below, above, down, up))
            if not len(walking):
                break
            lower = down <= up
            seen = np.zeros_like(met)
            seen[np.arange(len(walking))[:, None], self.numbers[np.where(lower, below, above), dimension]] = True
            row, number = np.nonzero(seen & ~met)
            met |= seen
            exact = np.full(met.shape, np.iinfo(np.int64).max)
            exact[row, number] = ((vectors[walking[row]] - self.centroids[number]) ** 2).sum(axis=1)
            near = exact.argmin(axis=1)
            distance = exact[np.arange(len(walking)), near]
            better = (distance < best[walking]) | ((distance == best[walking]) & (near < chosen[walking]))
            best[walking[better]], chosen[walking[better]] = distance[better], near[better]
            below, above = below - lower, above + ~lower
        return chosen, best


def kept_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and whole-number components of the usable rows, stored once for all rounds."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = whole_numbers(batch["embedding"], dimensions)
            cuts = np.arange(len(rows) + 1, dtype=np.int32) * dimensions
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].take(pa.array(rows)),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(parts.ravel().astype(np.int32)))],
                ["vec_id", "parts"])

    return materialize(vectors.select("vec_id", "embedding").mapInArrow(convert, "vec_id long, parts array<int>"))


def first_centroids(kept: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The ``clusters`` vectors whose hashed ids come first; equal ids by their components."""
    dice = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = kept.orderBy(dice.asc_nulls_last(), "parts").limit(clusters).collect()
    return np.array([r.parts for r in rows], np.int64)


def _parts(batch: pa.RecordBatch) -> np.ndarray:
    return batch["parts"].flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def cluster_totals(kept: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """For each cluster with members: their number, their summed distance, and the sum of each component.

    Tasks send one row for each cluster, so a cluster of any size is cheap.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SortedCentroids(centroids)
        totals = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
        for batch in batches:
            parts = _parts(batch)
            cluster, distance = index.nearest(parts)
            for k in np.unique(cluster):
                own = cluster == k
                totals[k] += np.concatenate(([own.sum(), distance[own].sum()], parts[own].sum(axis=0)))
        full = np.flatnonzero(totals[:, 0])
        yield frame(cluster=full, totals=list(totals[full]))

    sums = (kept.select("parts").mapInArrow(add, "cluster long, totals array<long>")
            .select("cluster", F.posexplode("totals").alias("place", "value"))
            .groupBy("cluster", "place").agg(F.sum("value").alias("value")))
    found: dict[int, list[int]] = {}
    for row in sums.orderBy("cluster", "place").collect():
        found.setdefault(row.cluster, []).append(row.value)
    return found


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    dimensions: int = DIMENSIONS) -> DataFrame:
    """Cluster of each vector after ``rounds`` rounds of moving every centroid to its members' mean.

    ``vectors`` needs ``vec_id`` and ``embedding``. Rows whose embedding is
    null, of another size, or holds a null or non-finite component are left
    out. Repeated rows are vectors of their own. With fewer vectors than
    ``clusters`` each starts a cluster; an empty table gives no row. A
    cluster without members keeps its centroid.

    Columns: ``vec_id``, ``cluster``, ``distance`` (squared), the distances
    summed over the cluster and over all (``cluster_inertia``, ``inertia``),
    and ``centroid_sha256`` of the centroid's components joined by commas.
    """
    kept = kept_vectors(vectors, dimensions)
    centroids = first_centroids(kept, clusters, seed).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        for k, (count, _, *sums) in cluster_totals(kept, centroids).items():
            centroids[k] = [total // count for total in sums]
    totals = cluster_totals(kept, centroids) if len(centroids) else {}
    inertia = sum(t[1] for t in totals.values())
    # One row for each cluster.
    summary = kept.sparkSession.createDataFrame(
        [(k, t[1], inertia, hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
         for k, t in totals.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SortedCentroids(centroids)
        for batch in batches:
            cluster, distance = index.nearest(_parts(batch))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    placed = kept.mapInArrow(assign, "vec_id long, cluster int, distance long")
    return placed.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every usable vector of the embeddings table."""
    return cluster_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
