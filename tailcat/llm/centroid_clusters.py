"""Centroid clustering of vectors in whole numbers, with Ptolemaic bounds.

Vectors are scaled to integers, so distances, sums and centroids are exact and do not
depend on how the rows are dealt. A few pivots are fixed, and every vector keeps its
distances to them. For two pivots p and q, Ptolemy's inequality bounds the distance of a
vector v and a centroid c from below by |d(v,p) d(c,q) - d(v,q) d(c,p)| / d(p,q), which
needs no component of v. The bound is rounded down; only centroids that it cannot rule
out are measured.

The vectors are stored once. Every round reads them and sends back one sum per centroid
and component of each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.llm._tables import stored
from tailcat.sources.tables import read_table

# Covers the rounding of the pivot distances and of the products and quotients made from them.
ROUNDING = 1e-13


class Pivots:
    """Fixed pivot pairs and the bounds that follow from distances to them."""

    def __init__(self, vectors: np.ndarray):
        different = np.unique(vectors, axis=0)
        pairs = len(different) // 2
        self.left, self.right = different[:pairs], different[pairs:2 * pairs]
        self.apart = np.sqrt(((self.left - self.right).astype(np.float64) ** 2).sum(axis=1))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Distances to the left pivots, then to the right ones."""
        return np.concatenate([np.sqrt(((vectors - p) ** 2).sum(axis=1, dtype=np.int64, keepdims=True).astype(np.float64))
                               for side in (self.left, self.right) for p in side] or [np.zeros((len(vectors), 0))], axis=1)

    def squared_bounds(self, near: np.ndarray, centroid: np.ndarray) -> np.ndarray:
        """For each vector with pivot distances ``near`` a number that its squared distance to ``centroid`` never undercuts."""
        pairs = len(self.left)
        own = self.distances(centroid[None])[0]
        a, b = near[:, :pairs] * own[pairs:], near[:, pairs:] * own[:pairs]
        bound = np.maximum((np.abs(a - b) - ROUNDING * (a + b)) / self.apart, 0).max(axis=1, initial=0)
        return bound * bound * (1 - ROUNDING)


def nearest_centroids(vectors: np.ndarray, near: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """Number of, and exact squared distance to, the nearest centroid of each vector; ties go to the smaller number."""
    bounds = np.stack([pivots.squared_bounds(near, c) for c in centroids], axis=1)
    label = bounds.argmin(axis=1)
    least = ((vectors - centroids[label]) ** 2).sum(axis=1)
    guess = label.copy()
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bounds[:, number] <= least) & (guess != number))
        distance = ((vectors[open_] - centroid) ** 2).sum(axis=1)
        better = (distance < least[open_]) | ((distance == least[open_]) & (number < label[open_]))
        least[open_[better]], label[open_[better]] = distance[better], number
    return label, least


def scaled_vectors(vectors: DataFrame, width: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) with components floor(scale * x), of the rows that hold ``width`` finite numbers."""
    vector = F.col(vector_col).cast("array<double>")
    # Squared distances stay below 2**63 within this range.
    limit = int((2**61 / width) ** 0.5) / scale
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    return (vectors.where((F.size(vector) == width) & usable)
            .select(F.col(id_col).alias("id"), F.transform(vector, lambda x: F.floor(x * scale)).alias("vector")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _with_pivot_distances(pivots: Pivots, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pivots.distances(_matrix(batch.column("vector"), width))
            packed = pa.array([row.tobytes() for row in near], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, packed], names=["id", "vector", "near"])
    return run


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = _matrix(batch.column("vector"), centroids.shape[1])
    near = np.frombuffer(b"".join(batch.column("near").to_pylist()), np.float64).reshape(len(vectors), -1)
    return vectors, *nearest_centroids(vectors, near, centroids, pivots)


def _sums(centroids: np.ndarray, pivots: Pivots):
    """Per task: the number of vectors (place -1) and the sum of each component, by cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, width = centroids.shape
        total = np.zeros((k, width + 1), dtype=np.int64)
        for batch in batches:
            vectors, label, _ = _assigned(batch, centroids, pivots)
            total[:, 0] += np.bincount(label, minlength=k)
            np.add.at(total[:, 1:], label, vectors)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(k), width + 1)), pa.array(np.tile(np.arange(-1, width), k)),
            pa.array(total.ravel())], names=["cluster", "place", "total"])
    return run


def _labels(centroids: np.ndarray, pivots: Pivots):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, label, distance = _assigned(batch, centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(label.astype(np.int32)), pa.array(distance)],
                                             names=["id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, start_order: Column, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Assign every vector to one of ``k`` centroids that are moved to their means ``rounds`` times.

    Centroids start as the ``k`` vectors that come first in ``start_order``, an expression
    over the column ``id`` (equal ones by their components). Means are rounded down in every
    component; a centroid without vectors stays. Returns the table (id, cluster, squared
    distance in scaled units) and the final centroids.

    Rows whose vector is null, of another width, or holds null or non-finite numbers, or
    numbers too large for an exact squared distance in 64 bits, take no part. Repeated rows
    count each; with fewer than ``k`` rows there are fewer clusters, and an empty table gives none.
    """
    scaled = scaled_vectors(vectors, width, scale, id_col, vector_col)
    starts = scaled.orderBy(start_order.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in starts], dtype=np.int64).reshape(-1, width)
    id_type = scaled.schema["id"].dataType.simpleString()
    result = f"id {id_type}, cluster int, distance bigint"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], result), centroids
    pivots = Pivots(centroids)
    kept = stored(scaled.mapInArrow(_with_pivot_distances(pivots, width), f"id {id_type}, vector array<bigint>, near binary"), "vectors")
    for _ in range(rounds):
        parts = kept.mapInArrow(_sums(centroids, pivots), "cluster bigint, place bigint, total bigint")
        # k * (width + 1) rows, whatever the number of vectors.
        sums = {(r["cluster"], r["place"]): int(r["total"]) for r in
                parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
        centroids = np.array([[sums[c, i] // sums[c, -1] for i in range(width)] if sums.get((c, -1)) else old.tolist()
                              for c, old in enumerate(centroids)], dtype=np.int64)
    return kept.mapInArrow(_labels(centroids, pivots), result), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of ``embeddings``: each vector's cluster and distance, and the inertia and digest of the cluster."""
    seeded = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    labels, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"), seeded)
    labels = stored(labels, "vector_clusters")
    inertia = {r["cluster"]: int(r["inertia"]) for r in
               labels.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    clusters = spark.createDataFrame(
        [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in enumerate(digests)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return labels.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
