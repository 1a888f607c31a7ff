"""Exact k-means over integer vectors, with a progressive search for the nearest centroid.

Vectors and centroids are taken through the Walsh-Hadamard transform, which keeps
integers exact and multiplies every squared distance by the number of components.
Its coefficients are compared from coarse to fine: what has been summed so far is a
lower bound of the distance, so a centroid whose sum exceeds the distance of a
known one can't be the nearest and is dropped.  Those that stay are compared in
all coefficients, ties included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import slices
from quarry.session import fresh_dir
from quarry.sources.files import write_table
from quarry.sources.tables import read_table

# Up to this size of a component, sums of squared coefficients fit in 64 bits.
LARGEST_SMALL = 1 << 24


def walsh(x: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of the rows of ``x``, those with the fewest sign changes first."""
    def transform(v: np.ndarray) -> np.ndarray:
        half = 1
        while half < v.shape[1]:
            pairs = v.reshape(len(v), -1, 2, half)
            a, b = pairs[:, :, 0], pairs[:, :, 1]
            v = np.stack([a + b, a - b], axis=2).reshape(len(v), -1)
            half *= 2
        return v

    waves = transform(np.eye(x.shape[1], dtype=np.int64))
    changes = np.count_nonzero(np.diff(waves, axis=0), axis=0)
    return transform(x)[:, np.argsort(changes)]


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the nearest centroid of every point, the lowest number at a tie."""
    dims, everyone = points.shape[1], np.arange(len(points))
    p, c = walsh(points), walsh(centroids)
    seen = max(1, dims // 8)
    sums = ((p[:, None, :seen] - c[None, :, :seen]) ** 2).sum(axis=2)
    bound = ((p - c[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    row, col = np.nonzero(sums <= bound[:, None])
    so_far = sums[row, col]
    while seen < dims:
        so_far = so_far + ((p[row, seen:2 * seen] - c[col, seen:2 * seen]) ** 2).sum(axis=1)
        alive = so_far <= bound[row]
        row, col, so_far = row[alive], col[alive], so_far[alive]
        seen *= 2
    distances = np.repeat(bound[:, None] + 1, len(centroids), axis=1)
    distances[row, col] = so_far
    best = distances.argmin(axis=1)
    return best, distances[everyone, best] // dims


def _points(column: pa.Array, dims: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
    return flat if np.abs(flat).max(initial=0) <= LARGEST_SMALL else flat.astype(object)


def cluster_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 40,
                    rounds: int = 5, seed: int = 2, dims: int = 64, scale: int = 256
                    ) -> tuple[DataFrame, list[list[int]]]:
    """k-means clusters of vectors: a stored table (id, cluster, distance) and the final centroids.

    A component x counts as the integer floor(scale * x).  Vectors without exactly
    ``dims`` components (a power of two), or with a null or non-finite one, are left
    out.  The first centroids are the vectors whose ids have the smallest seeded
    SHA-256 hashes, fewer if there are fewer vectors; a null id counts as an empty
    one.  Each of the ``rounds`` moves every non-empty centroid to the rounded-down
    mean of its vectors.  All arithmetic is exact, so results don't depend on
    partitioning; squared distances beyond 64 bits are an error.

    Each task sums its vectors per cluster, so only k sums a task are shuffled, and
    only the k centroids pass through the driver.
    """
    spark = vectors.sparkSession
    x = F.col(vector_col).cast("array<double>")
    usable = (F.size(x) == dims) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    kept = write_table(vectors.where(usable).select(F.col(id_col).alias("id"), F.transform(
        x, lambda v: F.floor(v * scale)).alias("point")), fresh_dir(spark, "vectors"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = [r.point for r in kept.orderBy(draw, "point").limit(k).select("point").collect()]

    def searched(batches: Iterator[pa.RecordBatch], centres: list[list[int]]) -> Iterator[tuple]:
        wide = max((abs(v) for c in centres for v in c), default=0) > LARGEST_SMALL
        fixed = np.array(centres, dtype=object if wide else np.int64)
        for batch in (piece for whole in batches for piece in slices(whole, 1024)):
            points = _points(batch.column("point"), dims)
            yield batch, points, *nearest(points, fixed)

    for _ in range(rounds if centroids else 0):
        def sums(batches: Iterator[pa.RecordBatch], centres=centroids) -> Iterator[pa.RecordBatch]:
            counts, totals = np.zeros(len(centres), np.int64), np.zeros((len(centres), dims), object)
            for _, points, best, _ in searched(batches, centres):
                counts += np.bincount(best, minlength=len(centres))
                for cluster in np.unique(best):
                    totals[cluster] += points[best == cluster].sum(axis=0)
            for cluster in np.flatnonzero(counts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(dims, cluster, np.int32)), pa.array(np.arange(dims, dtype=np.int32)),
                     pa.array([int(v) for v in totals[cluster]], pa.decimal128(38)),
                     pa.array(np.full(dims, counts[cluster]))], names=["cluster", "at", "total", "n"])

        moved = kept.select("point").mapInArrow(sums, "cluster int, at int, total decimal(38,0), n bigint")
        means = [list(c) for c in centroids]
        for r in moved.groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            means[r.cluster][r.at] = int(r.total) // r.n
        centroids = means

    def assign(batches: Iterator[pa.RecordBatch], centres=centroids) -> Iterator[pa.RecordBatch]:
        for batch, _, best, distance in searched(batches, centres):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(best.astype(np.int32)),
                                              pa.array(distance.tolist(), pa.int64())], names=["id", "cluster", "distance"])

    id_type = kept.schema["id"].dataType.simpleString()
    return write_table(kept.mapInArrow(assign, f"id {id_type}, cluster int, distance bigint"),
                       fresh_dir(spark, "clusters")), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of its cluster and of all, and its centroid's digest."""
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    centres = spark.createDataFrame(list(enumerate(centroids)), "cluster int, centroid array<bigint>")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    described = centres.join(inertia, "cluster").select(
        "cluster", "cluster_inertia", F.lit(total).cast("bigint").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(described), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
