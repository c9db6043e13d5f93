"""Clusters of vectors around centroids, in whole numbers so that every run gives the same result."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quorum.session import reliable_checkpoint


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, vector array<int>``: components times ``scale``, rounded down.

    Vectors of another length or with a component that is NULL, not finite or too large for exact
    distances in 64 bits are left out.
    """
    reach = 2.0 ** ((62 - math.ceil(math.log2(dimensions))) // 2 - 1)
    parts = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(F.when(F.abs(x) < reach / scale, x * scale)))
    found = vectors.select("vec_id", parts.alias("vector")).where((F.size("vector") == dimensions) & F.forall("vector", lambda x: x.isNotNull()))
    return found.select("vec_id", F.col("vector").cast("array<int>").alias("vector"))


class Bisectors:
    """The planes halfway between each two of the centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids**2).sum(axis=1)
        self.normals = 2 * (centroids[None, :] - centroids[:, None])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """The nearest centroid of each point, the smaller number where two are equally near.

        Each centroid challenges the best one so far: the sign of one linear form says which side
        of their plane the point is on.
        """
        best = np.zeros(len(points), np.int64)
        for other in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", points, self.normals[best, other]) - self.thresholds[best, other]
            best[side > 0] = other
        return best


def points_of(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; centroids without vectors stay.

    A task sends one sum per centroid, whatever the number of its vectors.
    """
    (size, dimensions), planes = centroids.shape, Bisectors(centroids)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums = np.zeros(size, np.int64), np.zeros((size, dimensions), np.int64)
        for batch in batches:
            points = points_of(batch.column(0), dimensions)
            own = planes.nearest(points)
            count += np.bincount(own, minlength=size)
            np.add.at(sums, own, points)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(count), pa.array(sums.tolist(), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    sums = vectors.select("vector").mapInArrow(add, "cluster int, n bigint, sums array<bigint>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(dimensions)]).alias("sums"))
    moved = centroids.copy()
    for row in sums.where("n > 0").collect():  # one row per centroid
        moved[row["cluster"]] = [int(x) // row["n"] for x in row["sums"]]
    return moved


def cluster_vectors(vectors: DataFrame, *, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Assigns each vector to the nearest of ``clusters`` centroids after ``rounds`` rounds.

    ``vectors`` has ``vec_id`` and ``embedding``. The first centroids are the vectors whose ids
    have the smallest SHA-256 together with ``seed``; each round assigns all vectors and moves the
    centroids to their means. Returns ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid``: the squared distance to the centroid, its sums over the cluster and over all
    vectors, and the centroid's components. Components are whole numbers: ``scale`` times the
    value, rounded down. ``whole_vectors`` tells which vectors are left out. Fewer vectors than
    ``clusters`` are a centroid each; repeated rows count as often as they occur.
    """
    points = reliable_checkpoint(whole_vectors(vectors, dimensions, scale))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = points.orderBy(drawn, "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds):
        before, centroids = centroids, moved_centroids(points, centroids)
        if (before == centroids).all():
            break
    planes = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = planes.nearest(vectors := points_of(batch.column(1), dimensions))
            distance = ((vectors - centroids[own]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = reliable_checkpoint(points.mapInArrow(assign, f"vec_id {points.schema['vec_id'].dataType.simpleString()}, cluster int, distance bigint"))
    inertia = {row["cluster"]: int(row["total"]) for row in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    named = points.sparkSession.createDataFrame([(i, total, sum(inertia.values()), centroids[i].tolist()) for i, total in inertia.items()],
                                                "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")  # one row per centroid
