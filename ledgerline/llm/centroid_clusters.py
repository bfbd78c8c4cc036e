"""Clusters of vectors around centroids, in exact integer arithmetic.

Components become small integers, so that few different values occur in a dimension.  In every round
each batch of vectors tabulates the squared difference of every occurring value to every centroid;
distances are then sums of table rows, and no multiplication is done per vector.  Tasks return sums per
cluster, and only the centroids (clusters x dimensions numbers) pass the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import scratch_location

#: Components must stay below this after scaling, so that squared distances fit 64 bits.
LARGEST = 1 << 27


def integer_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``components`` as integers, rounded down after scaling.

    Vectors that are null, of another length, or have a null or non-finite component are left out.
    A component of ``LARGEST`` or more stops the job.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(values, lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale).cast("int"))
                        .otherwise(F.raise_error("a vector component is too large to cluster").cast("int")))
    return vectors.filter((F.size(values) == dimensions) & finite).select("vec_id", whole.alias("components"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id; equal ids go by their components, null ids last."""
    chosen = (vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
                              .asc_nulls_last(), "components").limit(clusters).collect())
    return np.array([row.components for row in chosen], np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smaller among equals, and its squared distance."""
    distances = np.zeros((len(vectors), len(centroids)), np.int64)
    for column, centres in zip(vectors.T, centroids.T):
        occurring, place = np.unique(column, return_inverse=True)
        distances += ((occurring[:, None] - centres) ** 2)[place]
    cluster = distances.argmin(1)
    return cluster, distances[np.arange(len(vectors)), cluster]


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("components").flatten().to_numpy().reshape(-1, dimensions).astype(np.int64)


def _sums(centroids: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each task: component sums of every cluster, and its size under the dimension behind the last."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters, dimensions = centroids.shape
        total = np.zeros((clusters, dimensions + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                vectors = np.pad(_matrix(batch, dimensions), ((0, 0), (0, 1)), constant_values=1)
                cluster, _ = nearest(vectors[:, :-1], centroids)
                order = np.argsort(cluster, kind="stable")
                there, starts = np.unique(cluster[order], return_index=True)
                total[there] += np.add.reduceat(vectors[order], starts)
        cluster, dimension = np.nonzero(total)
        yield pa.record_batch([pa.array(cluster, pa.int32()), pa.array(dimension, pa.int32()),
                               pa.array(total[cluster, dimension], pa.int64())], ["cluster", "dimension", "total"])
    return run


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; those without vectors stay."""
    sums = (vectors.select("components").mapInArrow(_sums(centroids), "cluster int, dimension int, total bigint")
            .groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(20)")).alias("total")).collect())
    dimensions = centroids.shape[1]
    sizes = {row.cluster: int(row.total) for row in sums if row.dimension == dimensions}
    moved = centroids.copy()
    moved[list(sizes)] = 0
    for row in sums:
        if row.dimension < dimensions:
            moved[row.cluster, row.dimension] = int(row.total) // sizes[row.cluster]
    return moved


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch, centroids.shape[1]), centroids)
            yield pa.record_batch([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                  ["vec_id", "cluster", "distance"])
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, cluster int, distance bigint")


def centroid_clusters(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64,
                      scale: int = 256, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Every usable vector with its cluster and squared distance, and the final centroids.

    Centroids start at vectors chosen by hash.  With fewer vectors than ``clusters`` there are as many
    centroids as vectors; without any, no rows come back.  Equal vectors share a cluster.
    """
    spark = vectors.sparkSession
    stored = scratch_location(spark, "integer-vectors")
    integer_vectors(vectors, dimensions, scale).write.parquet(stored)
    whole = spark.read.parquet(stored)
    centroids = first_centroids(whole, clusters, seed).reshape(-1, dimensions)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved_centroids(whole, centroids)
    return assign(whole, centroids), centroids


def cluster_report(vectors: DataFrame) -> DataFrame:
    """Clusters of all vectors with the summed distances of each cluster and of all, and centroid digests."""
    assigned, centroids = centroid_clusters(vectors)
    assigned = assigned.checkpoint()
    sums = {r.cluster: r.total for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = vectors.sparkSession.createDataFrame(
        [(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(of_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
